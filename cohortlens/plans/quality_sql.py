"""Expected-result SQL for the data-quality jobs (DuckDB, over views named like the tables)."""

from cohortlens.plans.feature_sql import COMBINED_DATASET_SQL, ENROLMENT_FEATURES_SQL, combined_sql
from cohortlens.sources.tables import TABLE_TYPES

_WIDTH = {"bigint": 8, "double": 8, "int": 4}


def _profile(name: str) -> str:
    cols = TABLE_TYPES[name]
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c, _ in cols)
    size = " + ".join(f"coalesce(sum(strlen({c})), 0)" if kind == "string"
                      else f"{_WIDTH[kind]} * count({c})" for c, kind in cols)
    n = len(cols)
    return (f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, {n} AS column_count, "
            f"round_even(100.0 * CAST({nulls} AS DOUBLE) / (count(*) * {n}) * 100, 0) / 100 AS missing_pct, "
            f"round_even(CAST({size} AS DOUBLE) / 1048576.0 * 100, 0) / 100 AS size_mib FROM {name}")


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t) for t in TABLE_TYPES)

LOAD_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, true AS loaded, CAST(count(*) AS BIGINT) AS row_count, "
    f"{len(cols)} AS column_count FROM {t}" for t, cols in TABLE_TYPES.items())

_FEATURE_TYPES = [
    ("passed_course", "INT"), ("enrolment_instance_id", "STRING"), ("date_registration", "INT"),
    ("gender", "INT"), ("age_band", "INT"), ("region", "STRING"), ("imd_band", "INT"),
    ("highest_education", "INT"), ("disability", "INT"), ("studied_credits", "INT"),
    ("num_of_prev_attempts", "INT"), ("sum_click", "BIGINT"), ("days_clicked", "BIGINT"),
    ("has_early_assessment", "INT"), ("early_weighted_avg_score", "DOUBLE"),
    ("early_failed_assessment", "INT"), ("code_module", "STRING"), ("code_presentation", "STRING"),
]

COLUMN_INFO_SQL = f"WITH features AS MATERIALIZED ({ENROLMENT_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count FROM features" for i, (c, t) in enumerate(_FEATURE_TYPES))


def _key_check(name: str, key: list[str]) -> str:
    k = ", ".join(key)
    any_null = " OR ".join(f"{c} IS NULL" for c in key)
    cols = ", ".join(c for c, _ in TABLE_TYPES[name])
    return f"""SELECT '{name}' AS table_name, '{",".join(key)}' AS key_columns,
       CAST((SELECT count(*) FROM {name}) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {k} FROM {name} WHERE NOT ({any_null}))) AS BIGINT)
           AS distinct_keys,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {name} WHERE NOT ({any_null}) GROUP BY {k}
                                   HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM {name} WHERE NOT ({any_null}))
            - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {name} WHERE NOT ({any_null}))) AS BIGINT)
           AS surplus_rows,
       CAST((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name}))
            AS BIGINT) AS exact_repeat_rows,
       CAST((SELECT count(*) FROM {name} WHERE {any_null}) AS BIGINT) AS null_key_rows"""


_K = ["id_student", "code_module", "code_presentation"]
_C = ["code_module", "code_presentation"]

KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_key_check(n, k) for n, k in [
    ("courses", _C), ("assessments", ["id_assessment"]), ("vle", ["id_site"]),
    ("student_info", _K), ("student_registration", _K)])


def _orphans(child: str, parent: str, name: str, key: list[str]) -> str:
    cond = " AND ".join(f"p.{c} = x.{c}" for c in key)
    return (f"SELECT '{child}->{parent}:{name}' AS relation, CAST(count(*) AS BIGINT) AS child_rows, "
            f"CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {cond})) AS BIGINT) "
            f"AS orphan_rows FROM {child} x")


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(_orphans(*r) for r in [
    ("student_vle", "courses", "course", _C), ("student_vle", "vle", "id_site", ["id_site"]),
    ("student_vle", "student_info", "enrolment", _K),
    ("student_assessment", "assessments", "id_assessment", ["id_assessment"]),
    ("student_registration", "student_info", "enrolment", _K),
    ("student_info", "student_registration", "enrolment", _K),
    ("student_info", "courses", "course", _C)])

_COMBINED = ["code_module", "code_presentation", "id_student", "gender", "region", "highest_education",
             "imd_band", "age_band", "num_of_prev_attempts", "studied_credits", "disability",
             "final_result", "date_registration", "date_unregistration", "module_presentation_length",
             "early_cutoff", "sum_click", "days_clicked", "early_weighted_avg_score",
             "early_failed_assessment", "enrolment_instance_id", "has_early_assessment", "passed_course"]
_FILLED = {"sum_click", "days_clicked", "early_failed_assessment"}

MISSING_SUMMARY_SQL = f"WITH combined AS MATERIALIZED ({combined_sql(0.25)})\n" + "\nUNION ALL\n".join(
    [f"SELECT 'before_fill' AS stage, '{c}' AS column_name, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_count FROM combined" for c in _COMBINED]
    + [f"SELECT 'after_fill' AS stage, '{c}' AS column_name, "
       f"CAST(count(*) FILTER (WHERE date_registration IS NOT NULL AND "
       f"{'coalesce(' + c + ', 0)' if c in _FILLED else c} IS NULL) AS BIGINT) AS missing_count FROM combined"
       for c in _COMBINED])

COMBINED_DATASET_EXPORT_SQL = COMBINED_DATASET_SQL

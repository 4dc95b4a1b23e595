"""Expected-result SQL for the report jobs (DuckDB, over views named like the tables).

Every statement starts from the shared feature-table definition, so the reports are
checked end to end from the source tables.
"""

from cohortlens.plans.feature_sql import ENROLMENT_CONTEXT_SQL, ENROLMENT_FEATURES_SQL

FEATURES = f"WITH features AS MATERIALIZED ({ENROLMENT_FEATURES_SQL})\n"


def _rate(cond: str) -> str:
    share = f"CAST(count(*) FILTER (WHERE {cond}) AS DOUBLE) / CAST(count(*) AS DOUBLE)"
    return f"round_even({share} * 100, 0) / 100"


def _rates_sql(factor: str) -> str:
    return f"""{FEATURES}
SELECT {factor}, {_rate('passed_course = 0')} AS fail_rate, {_rate('passed_course = 1')} AS pass_rate
FROM features WHERE passed_course IS NOT NULL AND {factor} IS NOT NULL
GROUP BY {factor}
"""


OUTCOME_BY_EARLY_FAILURE_SQL = _rates_sql("early_failed_assessment")
OUTCOME_BY_PREV_ATTEMPTS_SQL = _rates_sql("num_of_prev_attempts")
OUTCOME_BY_IMD_BAND_SQL = _rates_sql("imd_band")
OUTCOME_BY_MODULE_SQL = _rates_sql("code_module")
OUTCOME_BY_PRESENTATION_SQL = _rates_sql("code_presentation")
OUTCOME_BY_ASSESSMENT_PRESENCE_SQL = _rates_sql("has_early_assessment")

_EDGES = """
edges AS (
  SELECT quantile_cont(sum_click, 0.0) AS e0, quantile_cont(sum_click, 0.25) AS e1,
         quantile_cont(sum_click, 0.5) AS e2, quantile_cont(sum_click, 0.75) AS e3,
         quantile_cont(sum_click, 1.0) AS e4
  FROM features),
binned AS (
  SELECT f.*, CASE WHEN sum_click >= e0 AND sum_click <= e1 THEN 'Q1'
                   WHEN sum_click > e1 AND sum_click <= e2 THEN 'Q2'
                   WHEN sum_click > e2 AND sum_click <= e3 THEN 'Q3'
                   WHEN sum_click > e3 AND sum_click <= e4 THEN 'Q4' END AS click_bin
  FROM features f, edges)"""

CLICK_QUARTILE_EDGES_SQL = FEATURES + "\nUNION ALL\n".join(
    f"SELECT CAST({q} AS DOUBLE) AS quantile, CAST(quantile_cont(sum_click, {q}) AS DOUBLE) AS edge FROM features"
    for q in ["0.0", "0.25", "0.5", "0.75", "1.0"])

CLICK_QUARTILES_SQL = f"""{FEATURES}, {_EDGES.strip()}
SELECT enrolment_instance_id, passed_course, sum_click, click_bin FROM binned
"""

OUTCOME_BY_CLICK_QUARTILE_SQL = f"""{FEATURES}, {_EDGES.strip()}
SELECT click_bin, {_rate('passed_course = 0')} AS fail_rate, {_rate('passed_course = 1')} AS pass_rate
FROM binned WHERE passed_course IS NOT NULL AND click_bin IS NOT NULL
GROUP BY click_bin
"""


def _stacked(source: str, factors: list[str], counts: bool) -> str:
    parts = []
    for f in factors:
        n = "CAST(count(*) AS BIGINT) AS enrolments, " if counts else ""
        parts.append(f"""SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, {n}
       {_rate('passed_course = 0')} AS fail_rate, {_rate('passed_course = 1')} AS pass_rate
FROM {source} WHERE passed_course IS NOT NULL AND {f} IS NOT NULL GROUP BY {f}""")
    return "\nUNION ALL\n".join(parts)


RISK_FACTOR_REPORT_SQL = f"""{FEATURES}, {_EDGES.strip()}
{_stacked('binned', ['early_failed_assessment', 'num_of_prev_attempts', 'click_bin', 'imd_band',
                     'code_module', 'code_presentation'], False)}
"""

OUTCOME_BY_DEMOGRAPHICS_SQL = f"""{FEATURES}
{_stacked('features', ['gender', 'age_band', 'highest_education', 'disability', 'region'], True)}
"""

OUTCOME_CLASS_BALANCE_SQL = f"""{FEATURES}
SELECT code_module, CAST(count(*) FILTER (WHERE passed_course = 0) AS BIGINT) AS fail_count,
       CAST(count(*) FILTER (WHERE passed_course = 1) AS BIGINT) AS pass_count
FROM features WHERE passed_course IS NOT NULL GROUP BY code_module
"""

_NUMERIC = ["passed_course", "date_registration", "gender", "age_band", "imd_band", "highest_education",
            "disability", "studied_credits", "num_of_prev_attempts", "sum_click", "days_clicked",
            "has_early_assessment", "early_weighted_avg_score", "early_failed_assessment"]


def _corr_sql(columns: list[str], source: str) -> str:
    aggs, rows = [], []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            if i == j:
                aggs.append(f"CASE WHEN regr_sxx({x}, {x}) > 0 THEN 1.0 END AS r_{i}_{j}")
            else:
                sxy, sxx, syy = f"regr_sxy({y}, {x})", f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})"
                aggs.append(f"CASE WHEN {sxx} * {syy} > 0 "
                            f"THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END AS r_{i}_{j}")
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            rows.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(r_{min(i, j)}_{max(i, j)} AS DOUBLE) AS r "
                        f"FROM agg")
    return f", agg AS (SELECT {', '.join(aggs)} FROM {source})\n" + "\nUNION ALL\n".join(rows)


NUMERIC_CORRELATION_MATRIX_SQL = FEATURES + _corr_sql(_NUMERIC, "features")

_KEY = ["early_weighted_avg_score", "sum_click", "days_clicked", "date_registration"]


def _pair_sql() -> str:
    ranges = ", ".join(f"min(CAST({v} AS DOUBLE)) AS lo_{i}, max(CAST({v} AS DOUBLE)) AS hi_{i}"
                       for i, v in enumerate(_KEY))

    def binexpr(i: int, v: str) -> str:
        return (f"CASE WHEN {v} IS NULL THEN NULL WHEN hi_{i} = lo_{i} THEN 1 ELSE "
                f"CAST(least(floor(20.0 * (CAST({v} AS DOUBLE) - lo_{i}) / (hi_{i} - lo_{i})) + 1, 20) AS INTEGER) END")
    binned = ", ".join(f"{binexpr(i, v)} AS b_{i}" for i, v in enumerate(_KEY))
    parts = []
    for i, x in enumerate(_KEY):
        for j in range(i + 1, len(_KEY)):
            y = _KEY[j]
            parts.append(f"SELECT '{x}' AS x_var, '{y}' AS y_var, passed_course, b_{i} AS x_bin, b_{j} AS y_bin, "
                         f"CAST(count(*) AS BIGINT) AS n FROM binned WHERE b_{i} IS NOT NULL AND b_{j} IS NOT NULL "
                         f"GROUP BY passed_course, b_{i}, b_{j}")
    return (f"{FEATURES}, labelled AS (SELECT * FROM features WHERE passed_course IS NOT NULL),\n"
            f"ranges AS (SELECT {ranges} FROM labelled),\n"
            f"binned AS (SELECT passed_course, {binned} FROM labelled, ranges)\n" + "\nUNION ALL\n".join(parts))


PAIR_DISTRIBUTION_SQL = _pair_sql()


def _long_key() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{v}' AS variable, passed_course, CAST({v} AS DOUBLE) AS x FROM features "
        f"WHERE passed_course IS NOT NULL AND {v} IS NOT NULL" for v in _KEY)


CLASS_DENSITY_SQL = f"""{FEATURES}, long AS ({_long_key()}),
stats AS (
  SELECT variable, passed_course, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi
  FROM long GROUP BY variable, passed_course),
tot AS (SELECT variable, sum(n) AS total FROM stats GROUP BY variable),
bw AS (
  SELECT s.*, t.total, s.sd * pow(CAST(s.n AS DOUBLE), -0.2) AS h FROM stats s JOIN tot t USING (variable)),
grid AS (
  SELECT variable, passed_course, n, total, h, CAST(p.range AS INTEGER) AS point,
         (lo - 3.0 * h) + CAST(p.range AS DOUBLE) * ((hi - lo + 6.0 * h) / 199.0) AS gx
  FROM bw, range(200) p WHERE n >= 2 AND h > 0)
SELECT g.variable, CAST(g.passed_course AS INTEGER) AS passed_course, g.point, g.gx AS x,
       (CAST(g.n AS DOUBLE) / g.total) * (sum(exp(-0.5 * ((g.gx - l.x) / g.h) * ((g.gx - l.x) / g.h)))
        * (1.0 / sqrt(2.0 * pi()))) / (g.n * g.h) AS density
FROM grid g JOIN long l ON l.variable = g.variable AND l.passed_course = g.passed_course
GROUP BY g.variable, g.passed_course, g.point, g.gx, g.n, g.total, g.h
"""

FEATURE_MEANS_BY_OUTCOME_SQL = FEATURES + "\nUNION ALL\n".join(
    f"""SELECT CAST(passed_course AS INTEGER) AS passed_course, '{v}' AS variable,
       CAST(count({v}) AS BIGINT) AS n, avg(CAST({v} AS DOUBLE)) AS mean,
       stddev_samp(CAST({v} AS DOUBLE)) AS stddev, min(CAST({v} AS DOUBLE)) AS min_value,
       max(CAST({v} AS DOUBLE)) AS max_value
FROM features WHERE passed_course IS NOT NULL GROUP BY passed_course""" for v in _KEY)

COURSE_OUTCOME_SUMMARY_SQL = f"""{FEATURES}
SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS enrolments,
       CAST(count(passed_course) AS BIGINT) AS labelled,
       CASE WHEN count(passed_course) = 0 THEN NULL ELSE
            CAST(count(*) FILTER (WHERE passed_course = 1) AS DOUBLE) / count(passed_course) END AS pass_rate,
       avg(sum_click) AS mean_sum_click, avg(days_clicked) AS mean_days_clicked,
       CAST(count(*) FILTER (WHERE early_failed_assessment = 1) AS DOUBLE) / count(*) AS share_early_failed,
       avg(early_weighted_avg_score) AS mean_early_score
FROM features GROUP BY code_module, code_presentation
"""

CUTOFF_ATTRITION_SQL = f"""
WITH ctx AS ({ENROLMENT_CONTEXT_SQL}),
flagged AS (
  SELECT *, date_unregistration IS NOT NULL AND (early_cutoff IS NULL OR date_unregistration < early_cutoff)
            AS withdrew FROM ctx)
SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS context_rows,
       CAST(count(*) FILTER (WHERE withdrew) AS BIGINT) AS withdrew_before_cutoff,
       CAST(count(*) FILTER (WHERE NOT withdrew AND date_registration IS NULL) AS BIGINT) AS missing_registration,
       CAST(count(*) FILTER (WHERE NOT withdrew AND date_registration IS NOT NULL) AS BIGINT) AS feature_rows
FROM flagged GROUP BY code_module, code_presentation
"""

CLICK_CUTOFF_REDUCTION_SQL = """
SELECT v.code_module, v.code_presentation, CAST(count(*) AS BIGINT) AS click_rows,
       CAST(count(*) FILTER (WHERE v.date <= CAST(0.25 AS DOUBLE) * c.module_presentation_length) AS BIGINT)
           AS early_rows,
       CAST(count(*) - count(*) FILTER (WHERE v.date <= CAST(0.25 AS DOUBLE) * c.module_presentation_length)
            AS BIGINT) AS removed_rows
FROM student_vle v
LEFT JOIN courses c ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation
GROUP BY v.code_module, v.code_presentation
"""

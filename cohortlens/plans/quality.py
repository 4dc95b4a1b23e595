"""Data-quality jobs: loading report, table profiles, key and reference checks, missing values, export.

The feature job silently multiplies rows on repeated keys and drops rows whose
references find nothing; these jobs make both visible before anyone trusts a
feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import COURSE_KEY, ENROLMENT_KEY
from cohortlens.operators import features as fops
from cohortlens.operators import profile
from cohortlens.plans.features import feature_frame, feature_inputs, missing_report
from cohortlens.session import new_output_dir
from cohortlens.sources.csv import MISSING_TOKENS, import_course_tables, read_csv, write_csv
from cohortlens.sources.tables import COURSE_TABLES, catalog_report, read_tables

# Assumed key of each table whose key the feature job relies on.
ASSUMED_KEYS = [
    ("courses", COURSE_KEY),
    ("assessments", ["id_assessment"]),
    ("vle", ["id_site"]),
    ("student_info", ENROLMENT_KEY),
    ("student_registration", ENROLMENT_KEY),
]

# Every reference the feature job follows: (child, parent, key name, key columns).
REFERENCES = [
    ("student_vle", "courses", "course", COURSE_KEY),
    ("student_vle", "vle", "id_site", ["id_site"]),
    ("student_vle", "student_info", "enrolment", ENROLMENT_KEY),
    ("student_assessment", "assessments", "id_assessment", ["id_assessment"]),
    ("student_registration", "student_info", "enrolment", ENROLMENT_KEY),
    ("student_info", "student_registration", "enrolment", ENROLMENT_KEY),
    ("student_info", "courses", "course", COURSE_KEY),
]

# Types of the combined enrolment table, used to read its CSV export back by header name.
COMBINED_TYPES = [
    ("code_module", "string"), ("code_presentation", "string"), ("id_student", "bigint"),
    ("gender", "int"), ("region", "string"), ("highest_education", "int"), ("imd_band", "int"),
    ("age_band", "int"), ("num_of_prev_attempts", "int"), ("studied_credits", "int"),
    ("disability", "int"), ("final_result", "string"), ("date_registration", "int"),
    ("date_unregistration", "int"), ("module_presentation_length", "int"), ("early_cutoff", "double"),
    ("sum_click", "bigint"), ("days_clicked", "bigint"), ("early_weighted_avg_score", "double"),
    ("early_failed_assessment", "int"), ("enrolment_instance_id", "string"),
    ("has_early_assessment", "int"), ("passed_course", "int"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the seven course tables loaded, with row and column counts (missing ones reported)."""
    return catalog_report(spark, folder, COURSE_TABLES)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, percentage of missing cells and logical size of each course table."""
    tables = read_tables(spark, folder, COURSE_TABLES)
    return _union([profile.table_profile(name, df) for name, df in tables.items()])


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-NULL count of every column of the feature table."""
    return profile.column_info(feature_frame(spark, folder))


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys, surplus rows, exact repeats and NULL key parts of the keyed tables."""
    tables = read_tables(spark, folder, [name for name, _ in ASSUMED_KEYS])
    return _union([profile.key_integrity(name, tables[name], key) for name, key in ASSUMED_KEYS])


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each followed reference that find no parent row."""
    tables = read_tables(spark, folder, COURSE_TABLES)
    followed: dict[str, list] = {}
    for child, parent, name, key in REFERENCES:
        followed.setdefault(child, []).append((f"{child}->{parent}:{name}", tables[parent], key))
    return _union([profile.orphan_references(tables[child], references) for child, references in followed.items()])


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the combined table before and after filling."""
    combined = fops.combined_enrolments(feature_inputs(spark, folder))
    return missing_report(combined)


def combined_dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the filled combined enrolment table as header CSV files and return them read back."""
    filled = fops.fill_features(fops.combined_enrolments(feature_inputs(spark, folder)))
    path = new_output_dir(spark, "combined_dataset")
    write_csv(filled.select(*fops.COMBINED_COLUMNS), path)
    return read_csv(spark, path, COMBINED_TYPES, tokens=[""])  # the export writes no other mark for NULL


def export_and_read_back(df: DataFrame, types: list[tuple[str, str]], name: str,
                         tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Write ``df`` as header CSV to a new shared folder and read it back typed by header name.

    Text that is one of ``tokens``, such as ``NA``, comes back as NULL.
    """
    path = new_output_dir(df.sparkSession, name)
    write_csv(df, path)
    return read_csv(df.sparkSession, path, types, tokens=tokens)


def csv_import_report(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Import the seven published CSV files and tell, by file and column, what was missing and what was rejected."""
    return import_course_tables(spark, csv_folder, new_output_dir(spark, "course_tables"))


def csv_round_trip_mismatches(original: DataFrame, restored: DataFrame) -> DataFrame:
    """Rows present a different number of times in the two frames (empty after a faithful round trip)."""
    cols = original.columns
    a = original.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    b = restored.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_b"))
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    joined = a.join(b, cond, "full_outer")
    return joined.where(~F.coalesce(F.col("_a"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_b"), F.lit(0))))

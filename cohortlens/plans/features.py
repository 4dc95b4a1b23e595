"""Feature jobs: ``job(spark, folder) -> DataFrame`` over the course tables in ``folder``.

These jobs build the early-warning feature table and its intermediate steps.
``enrolment_features`` is the flagship: it writes the feature table (and a report
of missing values before and after filling) to the shared folder and returns the
written table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import COURSE_KEY, ENROLMENT_KEY
from cohortlens.operators import features as ops
from cohortlens.operators.profile import staged_missing_counts
from cohortlens.session import new_output_dir, write_parquet
from cohortlens.sources.csv import import_course_tables
from cohortlens.sources.tables import read_tables

log = logging.getLogger(__name__)

FEATURE_INPUTS = ["student_info", "student_registration", "courses", "student_vle",
                  "student_assessment", "assessments"]
SWEEP_FRACTIONS = [0.10, 0.25, 0.50]


def feature_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six tables the feature job reads."""
    return read_tables(spark, folder, FEATURE_INPUTS)


def course_cutoffs(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION) -> DataFrame:
    """Each course run with its early-warning cutoff day (fraction of its length, unrounded)."""
    courses = read_tables(spark, folder, ["courses"])["courses"]
    return ops.course_cutoffs(courses, fraction)


def early_click_records(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION) -> DataFrame:
    """Click records on or before their course run's cutoff day."""
    t = read_tables(spark, folder, ["student_vle", "courses"])
    return ops.early_click_records(t["student_vle"], t["courses"], fraction)


def submission_context(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION) -> DataFrame:
    """Every submission with its assessment's run, type, due day, weight and the run's cutoff."""
    t = read_tables(spark, folder, ["student_assessment", "assessments", "courses"])
    return ops.submission_context(t["student_assessment"], t["assessments"],
                                  ops.cutoff_table(t["courses"], fraction))


def early_submissions(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION,
                      pass_mark: float = ops.DEFAULT_PASS_MARK) -> DataFrame:
    """Scored, non-exam submissions by the cutoff with fail flag and weighted score."""
    t = read_tables(spark, folder, ["student_assessment", "assessments", "courses"])
    return ops.early_work(t["student_assessment"], t["assessments"],
                          ops.cutoff_table(t["courses"], fraction), pass_mark)


def engagement_features(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION) -> DataFrame:
    """Total early clicks and distinct early active days per enrolment with early records."""
    t = read_tables(spark, folder, ["student_vle", "courses"])
    clicks = ops.early_clicks(t["student_vle"], ops.cutoff_table(t["courses"], fraction))
    return ops.engagement_features(clicks)


def assessment_features(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION,
                        pass_mark: float = ops.DEFAULT_PASS_MARK) -> DataFrame:
    """Early weighted average score and early fail flag per enrolment with early work."""
    t = read_tables(spark, folder, ["student_assessment", "assessments", "courses"])
    work = ops.early_work(t["student_assessment"], t["assessments"],
                          ops.cutoff_table(t["courses"], fraction), pass_mark)
    return ops.assessment_features(work)


def enrolment_context(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION) -> DataFrame:
    """Every student_info row with registration days, course length and cutoff."""
    t = read_tables(spark, folder, ["student_info", "student_registration", "courses"])
    ctx = ops.enrolment_context(t["student_info"], t["student_registration"],
                                ops.cutoff_table(t["courses"], fraction))
    return ctx.select(*COURSE_KEY, "id_student", "final_result", "date_registration",
                      "date_unregistration", "module_presentation_length", "early_cutoff")


def active_enrolments(spark: SparkSession, folder: str, fraction: float = ops.DEFAULT_FRACTION) -> DataFrame:
    """Enrolment rows still registered at the cutoff day."""
    return ops.active_enrolments(enrolment_context(spark, folder, fraction))


def encoded_student_info(spark: SparkSession, folder: str) -> DataFrame:
    """student_info's demographic and outcome text as the feature table's integer codes."""
    si = read_tables(spark, folder, ["student_info"])["student_info"]
    return ops.encode_student_info(si).select(
        *ENROLMENT_KEY, "gender", "disability", "age_band", "highest_education", "imd_band", "passed_course")


# The two stages of the combined table whose missing values are reported.
def _fill_stages() -> dict:
    filled = {c: F.coalesce(F.col(c), F.lit(0)) for c in ["sum_click", "days_clicked", "early_failed_assessment"]}
    return {
        "before_fill": (F.lit(True), {}),
        "after_fill": (F.col("date_registration").isNotNull(), filled),
    }


def missing_report(combined: DataFrame) -> DataFrame:
    """Missing counts per column of the combined table before and after the registration filter and filling."""
    return staged_missing_counts(combined, _fill_stages(), ops.COMBINED_COLUMNS)


def build_feature_table(spark: SparkSession, folder: str, out_dir: str | None = None,
                        fraction: float = ops.DEFAULT_FRACTION,
                        pass_mark: float = ops.DEFAULT_PASS_MARK) -> dict[str, DataFrame]:
    """Build and write the combined table, its missing-value report and the feature table.

    The combined (unfilled) table is written once; the report and the feature table
    are both derived from the written copy, so the fact tables are scanned once.
    Returns the three written tables read back, keyed ``combined``, ``missing`` and
    ``features``.
    """
    out_dir = out_dir or new_output_dir(spark, "enrolment_features")
    combined = write_parquet(ops.combined_enrolments(feature_inputs(spark, folder), fraction, pass_mark),
                             f"{out_dir}/combined")
    missing = write_parquet(missing_report(combined).coalesce(1), f"{out_dir}/missing_summary")
    for row in missing.collect():
        log.info("missing %s %s %d", row.stage, row.column_name, row.missing_count)
    features = write_parquet(ops.feature_projection(ops.fill_features(combined)), f"{out_dir}/features")
    return {"combined": combined, "missing": missing, "features": features}


def enrolment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: write and return the 18-column early-warning feature table at the 25% cutoff."""
    return build_feature_table(spark, folder)["features"]


def feature_frame(spark: SparkSession, folder: str, fraction: float | Sequence[float] = ops.DEFAULT_FRACTION,
                  pass_mark: float = ops.DEFAULT_PASS_MARK) -> DataFrame:
    """The feature table as a lazy plan, for jobs that aggregate it once."""
    return ops.enrolment_feature_frame(feature_inputs(spark, folder), fraction, pass_mark)


def features_from_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """The feature table straight from the seven published CSV files, which are first stored as typed tables."""
    folder = new_output_dir(spark, "course_tables")
    import_course_tables(spark, csv_folder, folder)
    return enrolment_features(spark, folder)


def cutoff_fraction_sweep(spark: SparkSession, folder: str,
                          fractions: Sequence[float] = SWEEP_FRACTIONS) -> DataFrame:
    """Rebuild the feature table at several cutoff fractions in one pass and summarise each."""
    swept = feature_frame(spark, folder, list(fractions))
    return swept.groupBy("fraction").agg(
        F.count(F.lit(1)).cast("bigint").alias("feature_rows"),
        F.count_if(F.col("passed_course") == 1).cast("bigint").alias("passed"),
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.count_if(F.col("sum_click") > 0).cast("bigint").alias("with_clicks"),
        F.count_if(F.col("has_early_assessment") == 1).cast("bigint").alias("with_score"),
        F.count_if(F.col("early_failed_assessment") == 1).cast("bigint").alias("early_failed"),
    ).select(F.col("fraction").cast("double").alias("fraction"), "feature_rows", "passed", "total_clicks",
             "with_clicks", "with_score", "early_failed")

"""Risk-factor and distribution reports over the enrolment feature table.

Jobs that need a single aggregate run straight on the lazy feature plan (one
job from the source tables).  Jobs that need several actions (quartile edges,
then bins) first write the feature table to the shared folder and reuse it, so
the source tables are scanned once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import COURSE_KEY
from cohortlens.functions.expressions import safe_ratio, share
from cohortlens.operators import features as fops
from cohortlens.operators import stats
from cohortlens.operators.joins import sized_broadcast
from cohortlens.operators.tables import numeric_columns
from cohortlens.plans.features import feature_frame
from cohortlens.session import materialize
from cohortlens.sources.tables import read_tables

# Numeric columns of the feature table, in table order.
NUMERIC_COLUMNS = [
    "passed_course", "date_registration", "gender", "age_band", "imd_band", "highest_education",
    "disability", "studied_credits", "num_of_prev_attempts", "sum_click", "days_clicked",
    "has_early_assessment", "early_weighted_avg_score", "early_failed_assessment",
]
# The four key predictors whose distributions are compared between classes.
KEY_PREDICTORS = ["early_weighted_avg_score", "sum_click", "days_clicked", "date_registration"]
# Factors of the risk analysis, in report order.
RISK_FACTORS = ["early_failed_assessment", "num_of_prev_attempts", "click_bin", "imd_band",
                "code_module", "code_presentation"]
DEMOGRAPHIC_FACTORS = ["gender", "age_band", "highest_education", "disability", "region"]


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table written once to the shared folder, for jobs with several actions."""
    return materialize(feature_frame(spark, folder), "features")


def _rates(spark: SparkSession, folder: str, factor: str) -> DataFrame:
    return stats.outcome_rates(feature_frame(spark, folder), factor)


def outcome_by_early_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Fail and pass rates by whether any early assessment was failed."""
    return _rates(spark, folder, "early_failed_assessment")


def outcome_by_prev_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Fail and pass rates per raw number of previous attempts."""
    return _rates(spark, folder, "num_of_prev_attempts")


def outcome_by_imd_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fail and pass rates per encoded deprivation band (-1 unlisted, 10 unknown)."""
    return _rates(spark, folder, "imd_band")


def outcome_by_module(spark: SparkSession, folder: str) -> DataFrame:
    """Fail and pass rates per module code."""
    return _rates(spark, folder, "code_module")


def outcome_by_presentation(spark: SparkSession, folder: str) -> DataFrame:
    """Fail and pass rates per presentation code."""
    return _rates(spark, folder, "code_presentation")


def outcome_by_assessment_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Fail and pass rates with and without a weighted early score."""
    return _rates(spark, folder, "has_early_assessment")


def click_edges(features: DataFrame) -> list[float]:
    """Exact quartile edges of early clicks over all feature rows (fails on a repeated edge)."""
    return stats.quartile_edges(features, "sum_click")


def click_quartile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile edges (0, .25, .5, .75, 1) of early clicks over all feature rows."""
    edges = click_edges(stored_features(spark, folder))
    return spark.createDataFrame(list(zip(stats.QUARTILE_PROBS, [float(e) for e in edges])),
                                 "quantile double, edge double")


def with_click_bins(features: DataFrame) -> DataFrame:
    """Feature rows with ``click_bin`` Q1..Q4 from the exact quartile edges."""
    return features.withColumn("click_bin", stats.bin_by_edges("sum_click", click_edges(features)))


def click_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row with its early-click quartile bin."""
    binned = with_click_bins(stored_features(spark, folder))
    return binned.select("enrolment_instance_id", "passed_course", "sum_click", "click_bin")


def outcome_by_click_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Fail and pass rates per early-click quartile."""
    return stats.outcome_rates(with_click_bins(stored_features(spark, folder)), "click_bin")


def risk_factor_report(spark: SparkSession, folder: str) -> DataFrame:
    """All six outcome-rate tables in one long table, from one stored feature table and one aggregate."""
    binned = with_click_bins(stored_features(spark, folder))
    return stats.stacked_outcome_rates(binned, {f: F.col(f) for f in RISK_FACTORS})


def outcome_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolments and outcome rates per level of each demographic factor."""
    return stats.stacked_outcome_rates(feature_frame(spark, folder),
                                       {f: F.col(f) for f in DEMOGRAPHIC_FACTORS}, with_counts=True)


def outcome_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Failing and passing enrolments per module."""
    return stats.class_counts(feature_frame(spark, folder), "code_module")


def numeric_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of the 14 numeric feature columns."""
    feats = feature_frame(spark, folder)
    return stats.correlation_matrix(feats, numeric_columns(feats))


def pair_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per class, 20 x 20 equal-width bin counts of each pair of the four key predictors."""
    return stats.pair_distribution(stored_features(spark, folder), KEY_PREDICTORS)


def class_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of the four key predictors per class, scaled by class share."""
    return stats.class_density(stored_features(spark, folder), KEY_PREDICTORS)


def feature_means_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread and range of the four key predictors per class."""
    return stats.summary_by_class(feature_frame(spark, folder), KEY_PREDICTORS)


def course_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per course run: kept enrolments, pass rate and mean early engagement and scores."""
    feats = feature_frame(spark, folder)
    labelled = F.count(F.col("passed_course"))
    return feats.groupBy(*COURSE_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        labelled.cast("bigint").alias("labelled"),
        safe_ratio(F.count_if(F.col("passed_course") == 1), labelled).alias("pass_rate"),
        F.avg("sum_click").alias("mean_sum_click"),
        F.avg("days_clicked").alias("mean_days_clicked"),
        share(F.col("early_failed_assessment") == 1).alias("share_early_failed"),
        F.avg("early_weighted_avg_score").alias("mean_early_score"),
    )


def cutoff_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Per course run: rows dropped for early withdrawal or no registration day, and rows kept."""
    t = read_tables(spark, folder, ["student_info", "student_registration", "courses"])
    ctx = fops.enrolment_context(t["student_info"], t["student_registration"], fops.cutoff_table(t["courses"]))
    withdrew = F.col("date_unregistration").isNotNull() & (
        F.col("early_cutoff").isNull() | (F.col("date_unregistration") < F.col("early_cutoff")))
    no_reg = ~withdrew & F.col("date_registration").isNull()
    return ctx.groupBy(*COURSE_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("context_rows"),
        F.count_if(withdrew).cast("bigint").alias("withdrew_before_cutoff"),
        F.count_if(no_reg).cast("bigint").alias("missing_registration"),
        F.count_if(~withdrew & ~no_reg).cast("bigint").alias("feature_rows"),
    )


def click_cutoff_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Per course run in the click log: records kept and removed by the early cutoff."""
    t = read_tables(spark, folder, ["student_vle", "courses"])
    cutoffs = fops.cutoff_table(t["courses"]).drop("module_presentation_length")
    clicks = t["student_vle"].select(*COURSE_KEY, "date").join(sized_broadcast(cutoffs), COURSE_KEY, "left")
    early = F.coalesce(F.col("date") <= F.col("early_cutoff"), F.lit(False))
    return clicks.groupBy(*COURSE_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("click_rows"),
        F.count_if(early).cast("bigint").alias("early_rows"),
    ).withColumn("removed_rows", (F.col("click_rows") - F.col("early_rows")).cast("bigint"))


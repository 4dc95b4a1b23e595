"""Which kinds of early engagement go with passing: resource types and submission timing.

Both reports join early activity to the enrolment rows the feature job keeps (so
repeated enrolment rows count as in the feature table) and compare pass rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import ENROLMENT_KEY
from cohortlens.functions.expressions import round_half_even, safe_ratio, share
from cohortlens.operators import features as fops
from cohortlens.operators.joins import sized_broadcast
from cohortlens.plans.features import feature_inputs
from cohortlens.sources.tables import read_tables


def _kept_rows(tables: dict[str, DataFrame], cutoffs) -> DataFrame:
    ctx = fops.enrolment_context(tables["student_info"], tables["student_registration"], cutoffs)
    rows = fops.active_enrolments(ctx).where(F.col("date_registration").isNotNull())
    return rows.select(*ENROLMENT_KEY, "date_registration", "early_cutoff",
                       fops.encoded_columns()["passed_course"].alias("passed_course"))


def early_activity_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity type: kept enrolments that used it early, their pass rate and mean early clicks on it.

    Clicks on resources missing from ``vle`` have no type and are left out.
    """
    tables = feature_inputs(spark, folder)
    vle = read_tables(spark, folder, ["vle"])["vle"].select("id_site", "activity_type")
    cutoffs = fops.prepare_cutoffs(fops.cutoff_table(tables["courses"]))
    clicks = fops.early_clicks(tables["student_vle"], cutoffs).join(sized_broadcast(vle), "id_site")
    per_type = clicks.groupBy(*ENROLMENT_KEY, "activity_type").agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).alias("type_clicks"))
    joined = _kept_rows(tables, cutoffs).join(per_type, ENROLMENT_KEY)
    labelled = F.count(F.col("passed_course"))
    return joined.groupBy("activity_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        labelled.cast("bigint").alias("labelled"),
        safe_ratio(F.count_if(F.col("passed_course") == 1), labelled).alias("pass_rate"),
        F.avg("type_clicks").alias("mean_clicks"))


def timing_level(submitted: str = "date_submitted", due: str = "date") -> F.Column:
    """'before_due', 'on_due' or 'after_due' by submission day against due day; 'no_due_day' without one."""
    s, d = F.col(submitted), F.col(due)
    return (F.when(d.isNull(), F.lit("no_due_day")).when(s < d, F.lit("before_due"))
             .when(s == d, F.lit("on_due")).otherwise(F.lit("after_due")))


def submission_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Per timing of early work against its due day: submissions, enrolments, scores and pass rate."""
    tables = feature_inputs(spark, folder)
    cutoffs = fops.prepare_cutoffs(fops.cutoff_table(tables["courses"]))
    work = fops.early_work(tables["student_assessment"], tables["assessments"], cutoffs)
    due = sized_broadcast(tables["assessments"].select("id_assessment", F.col("date").alias("due_day")))
    timed = work.join(due, "id_assessment").withColumn("timing", timing_level(due="due_day")) \
                .select(*ENROLMENT_KEY, "timing", "score", "failed_assessment")
    joined = timed.join(_kept_rows(tables, cutoffs), ENROLMENT_KEY)
    enrolment = F.struct(*ENROLMENT_KEY)
    return joined.groupBy("timing").agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions"),
        F.countDistinct(*ENROLMENT_KEY).cast("bigint").alias("enrolments"),
        F.avg("score").alias("mean_score"),
        share(F.col("failed_assessment") == 1).alias("fail_share"),
        safe_ratio(F.countDistinct(F.when(F.col("passed_course") == 1, enrolment)),
                   F.countDistinct(F.when(F.col("passed_course").isNotNull(), enrolment))).alias("pass_rate"))


def early_weekly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per week from the course start (up to the cutoff) and outcome class: how many kept
    enrolments were active and their mean clicks, counting inactive enrolments as zero.

    Week ``w`` holds days ``7w`` to ``7w + 6`` (days before the start give negative weeks).
    A week counts only enrolments whose run's cutoff reaches it, since the others could not click in it.
    """
    tables = feature_inputs(spark, folder)
    cutoffs = fops.prepare_cutoffs(fops.cutoff_table(tables["courses"]))
    clicks = fops.early_clicks(tables["student_vle"], cutoffs) \
        .withColumn("week", F.floor(F.col("date") / F.lit(7)).cast("int"))
    per_week = clicks.groupBy(*ENROLMENT_KEY, "week").agg(F.coalesce(F.sum("sum_click"), F.lit(0)).alias("clicks"))
    kept = _kept_rows(tables, cutoffs).where(F.col("passed_course").isNotNull())
    weekly = kept.join(per_week, ENROLMENT_KEY).groupBy("week", "passed_course").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_enrolments"),
        F.sum("clicks").alias("clicks"))
    last_week = F.floor(F.col("early_cutoff") / F.lit(7)).cast("int")
    ends = kept.groupBy(F.col("passed_course").alias("class"), last_week.alias("last_week")) \
               .agg(F.count(F.lit(1)).alias("ending"))
    # ends has at most one row per outcome class and week of a course
    reached = (F.col("class") == F.col("passed_course")) & (F.col("last_week") >= F.col("week"))
    sized = weekly.join(F.broadcast(ends), reached).groupBy("week", "passed_course", "active_enrolments", "clicks") \
                  .agg(F.sum("ending").cast("bigint").alias("enrolments"))
    return sized.select("week", "passed_course", "enrolments", "active_enrolments",
                        safe_ratio("clicks", "enrolments").alias("mean_clicks"))


def longest_silence(days: F.Column, first: F.Column, last: F.Column) -> F.Column:
    """Longest run of days from ``first`` to ``last`` that are missing from the array ``days``."""
    active = F.array_sort(F.filter(days, lambda d: (d >= first) & (d <= last)))
    marks = F.concat(F.array(first - 1), active, F.array(last + 1))
    steps = F.zip_with(F.slice(marks, 2, F.size(marks) - 1), F.slice(marks, 1, F.size(marks) - 1),
                       lambda later, earlier: later - earlier - 1)
    return F.array_max(steps)


def inactivity_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Pass and fail shares by the longest silence in the click log before the cutoff, in whole weeks.

    Silence counts from the course start, or from the registration day if that is later.
    """
    tables = feature_inputs(spark, folder)
    cutoffs = fops.prepare_cutoffs(fops.cutoff_table(tables["courses"]))
    # A set of days is bounded by the length of a course.
    days = fops.early_clicks(tables["student_vle"], cutoffs).groupBy(*ENROLMENT_KEY) \
        .agg(F.collect_set(F.col("date").cast("int")).alias("days"))
    first = F.greatest(F.lit(0), F.col("date_registration")).cast("int")
    rows = (_kept_rows(tables, cutoffs).where(F.col("passed_course").isNotNull())
            .withColumns({"first": first, "last": F.floor("early_cutoff").cast("int")})
            .where(F.col("first") <= F.col("last")).join(days, ENROLMENT_KEY, "left"))
    gap = longest_silence(F.coalesce("days", F.array().cast("array<int>")), F.col("first"), F.col("last"))
    per_gap = rows.groupBy(F.floor(gap / F.lit(7)).cast("int").alias("gap_weeks")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("passed_course") == 1).alias("passed"))
    outcome = F.explode(F.array(
        F.struct(F.lit("Pass (%)").alias("label"), F.col("passed").alias("n")),
        F.struct(F.lit("Fail (%)").alias("label"), (F.col("total") - F.col("passed")).alias("n"))))
    return per_gap.select("gap_weeks", "total", outcome.alias("o")).select(
        "gap_weeks", F.col("o.label").alias("passed_course_label"), F.col("o.n").alias("enrolments"),
        round_half_even(safe_ratio("o.n", "total"), 2).alias("share"))

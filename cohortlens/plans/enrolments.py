"""Jobs on the enrolment records themselves: repair them, and follow when students withdraw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import ENROLMENT_KEY
from cohortlens.functions.expressions import AGE_BANDS, EDUCATION_LEVELS, IMD_BANDS
from cohortlens.operators.joins import sized_broadcast
from cohortlens.plans.features import enrolment_context
from cohortlens.session import new_output_dir, write_parquet
from cohortlens.sources.tables import TABLE_TYPES, read_tables

LEVELS = {
    "gender": ["M", "F"], "disability": ["Y", "N"], "age_band": AGE_BANDS, "highest_education": EDUCATION_LEVELS,
    "imd_band": IMD_BANDS, "final_result": ["Pass", "Distinction", "Fail", "Withdrawn"],
}
INFO_COLUMNS = [c for c, _ in TABLE_TYPES["student_info"]]
REGISTRATION_COLUMNS = [c for c, _ in TABLE_TYPES["student_registration"]]


def unified_level(column: str, levels: list[str]) -> Column:
    """The level that the text equals apart from case, white space and ``%``, else the text."""
    def plain(text: Column) -> Column:
        return F.lower(F.regexp_replace(text, r"(?U)[\s%]", ""))

    found = F.lit(None).cast("string")
    for level in reversed(levels):
        found = F.when(plain(F.col(column)) == plain(F.lit(level)), F.lit(level)).otherwise(found)
    return F.coalesce(found, F.col(column))


def unify_regions(info: DataFrame) -> DataFrame:
    """Give regions that differ in case and outer white space only their most frequent spelling, of several the first."""
    key = F.lower(F.regexp_replace("region", r"(?U)^\s+|\s+$", ""))
    spellings = info.where("region IS NOT NULL").groupBy("region").agg(F.count(F.lit(1)).alias("n")).withColumn("key", key)
    best = spellings.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("n"), "region")).alias("best"))
    renamed = spellings.join(best, "key").where("region != best.region").select("region", F.col("best.region").alias("_region"))
    return info.join(sized_broadcast(renamed), "region", "left").withColumn("region", F.coalesce("_region", "region")).drop("_region")


def clean_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolments with unified levels and one row each, with their registration days.

    Rows that are equal in all columns count once.  An enrolment that still has several rows in either
    table is contradictory: it is left out, and its rows are written to the table ``quarantine`` beside the cleaned one.
    """
    tables = read_tables(spark, folder, ["student_info", "student_registration"])
    out = new_output_dir(spark, "clean_enrolments")
    unified = unify_regions(tables["student_info"].select(*INFO_COLUMNS)).withColumns({c: unified_level(c, levels) for c, levels in LEVELS.items()})
    info = write_parquet(unified.select(*INFO_COLUMNS).distinct(), f"{out}/student_info")
    registration = write_parquet(tables["student_registration"].select(*REGISTRATION_COLUMNS).distinct(), f"{out}/student_registration")
    several = write_parquet(info.select(*ENROLMENT_KEY, F.lit(1).alias("i"), F.lit(0).alias("r")).union(registration.select(*ENROLMENT_KEY, F.lit(0), F.lit(1)))
                            .groupBy(*ENROLMENT_KEY).agg(F.sum("i").alias("i"), F.sum("r").alias("r")).where("i > 1 OR r > 1").select(*ENROLMENT_KEY), f"{out}/contradictory")
    rows = [t.join(several, ENROLMENT_KEY, "left_semi").withColumn("table_name", F.lit(name)) for name, t in (("student_info", info), ("student_registration", registration))]
    write_parquet(rows[0].unionByName(rows[1], allowMissingColumns=True), f"{out}/quarantine")
    kept = info.join(several, ENROLMENT_KEY, "left_anti").join(registration, ENROLMENT_KEY, "left")
    return write_parquet(kept.select(*ENROLMENT_KEY, *[c for c in INFO_COLUMNS if c not in ENROLMENT_KEY], "date_registration", "date_unregistration"), f"{out}/enrolments")


def withdrawal_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per module and day with withdrawals: students enrolled, students withdrawing, and the share still enrolled after it.

    A student is enrolled from the day of registration to that of withdrawal or the run's end, which is no
    withdrawal.  The share is the product of all days' shares that stayed, so runs of different length count alike.
    """
    length, left = F.col("module_presentation_length"), F.col("date_unregistration")
    rows = enrolment_context(spark, folder).where(F.col("date_registration").isNotNull() & length.isNotNull()) \
        .select("code_module", F.col("date_registration").alias("first"), F.least(length, F.coalesce(left, length)).alias("last"), F.coalesce(left <= length, F.lit(False)).alias("withdrew")) \
        .where("first <= last")
    # A student joins on the first day and is gone the day after the last: two small counts per module and day.
    events = rows.select("code_module", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change"), F.lit(0).alias("withdrew")),
        F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("withdrew")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("change"), F.col("withdrew").cast("int").alias("withdrew")))).alias("e"))
    days = events.groupBy("code_module", "e.day").agg(F.sum("e.change").alias("change"), F.sum("e.withdrew").alias("withdrew"))
    so_far = Window.partitionBy("code_module").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    found = days.withColumn("at_risk", F.sum("change").over(so_far)).where("day >= 0 AND withdrew > 0")
    stayed = F.collect_list(1 - F.col("withdrew") / F.col("at_risk")).over(so_far)  # a number per day
    return found.select("code_module", F.col("day").cast("int").alias("day"), F.col("at_risk").cast("bigint").alias("at_risk"), F.col("withdrew").cast("bigint").alias("withdrew"),
                        F.aggregate(stayed, F.lit(1.0), lambda total, share: total * share).alias("retained"))

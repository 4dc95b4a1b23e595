"""Approximate engagement summaries for click logs too large to sort or de-duplicate exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import COURSE_KEY
from cohortlens.operators import sketches
from cohortlens.plans.features import feature_frame
from cohortlens.sources.tables import read_tables

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def approx_click_quartile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile edges of early clicks within a small rank error (exact minimum and maximum)."""
    q = sketches.approx_quantiles(feature_frame(spark, folder), "sum_click", QUARTILES)
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("quantile"), F.col(f"q{i}").alias("edge"))
                               for i, p in enumerate(QUARTILES)]))
    return q.select(rows.alias("r")).select("r.quantile", "r.edge")


def approx_course_click_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per course run: exact enrolment count and approximate median and 90th percentile of early clicks."""
    q = sketches.approx_quantiles(feature_frame(spark, folder), "sum_click", [0.5, 0.9], by=COURSE_KEY)
    return q.select(*COURSE_KEY, F.col("n").alias("enrolments"), F.col("q0").alias("p50"),
                    F.col("q1").alias("p90"))


def approx_site_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per learning resource over the whole click log: exact rows and clicks, approximate distinct students."""
    clicks = read_tables(spark, folder, ["student_vle"])["student_vle"]
    totals = [F.count(F.lit(1)).cast("bigint").alias("click_rows"),
              F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("total_clicks")]
    reach = sketches.approx_distinct_by(clicks, ["id_site"], "id_student", extra=totals)
    return reach.select("id_site", "click_rows", "total_clicks", F.col("approx_distinct").alias("approx_students"))

"""Exact order statistics without a single-task window over all rows.

Global running totals are taken in two levels.  Rows are first reduced to counts
per distinct value; the distinct values are cut into at most ``buckets`` buckets
at approximate quantiles of the distinct values (so clustered values still spread
evenly); running totals are taken over the small table of bucket totals and,
separately, inside each bucket.  No task sees more than about one bucket's share
of the distinct values, and the only table ordered as a whole has at most
``buckets`` rows.  The approximation only places bucket boundaries; every total
is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
# Distinct values per bucket the bucket count aims at (one bucket for small inputs).
VALUES_PER_BUCKET = 1024


def value_counts(df: DataFrame, col: str, weights: dict[str, object] | None = None) -> DataFrame:
    """Distinct non-NULL values of ``col`` as DOUBLE ``v`` with their row count ``c`` (plus weighted sums)."""
    extra = [F.sum(expr).alias(name) for name, expr in (weights or {}).items()]
    return (df.where(F.col(col).isNotNull())
              .groupBy(F.col(col).cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("c"), *extra))


def bucket_splits(counts: DataFrame, buckets: int) -> list[float]:
    """Increasing split points for ``Bucketizer``: approximate quantiles of the distinct values."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.agg(F.percentile_approx("v", probs, 10 * buckets)).first()[0] if probs else []
    inner = sorted({float(c) for c in (cuts or []) if c is not None and math.isfinite(c)})
    return [-math.inf, *inner, math.inf]


def running_totals(counts: DataFrame, sum_cols: Sequence[str], buckets: int = DEFAULT_BUCKETS,
                   distinct: int | None = None, values_per_bucket: int = VALUES_PER_BUCKET) -> DataFrame:
    """Add ``<col>_before`` (total over strictly smaller ``v``) for each count column of ``counts``.

    ``counts`` holds one row per distinct DOUBLE ``v`` (``distinct`` of them, counted if
    not given).  The bucket count grows with the distinct values, about
    ``values_per_bucket`` per bucket up to ``buckets``; boundaries come from one
    approximate-quantile aggregate; bucket offsets from a window over at most
    ``buckets`` rows; in-bucket totals from a window partitioned by bucket.
    """
    distinct = counts.count() if distinct is None else distinct
    wanted = min(buckets, max(1, math.ceil(distinct / values_per_bucket)))
    if wanted == 1:
        keyed = counts.withColumn("_b", F.lit(0))
    else:
        splits = bucket_splits(counts, wanted)
        keyed = Bucketizer(splits=splits, inputCol="v", outputCol="_bd", handleInvalid="keep") \
            .transform(counts).withColumn("_b", F.col("_bd").cast("int")).drop("_bd")
    totals = keyed.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    ordered = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{c}").over(ordered), F.lit(0)).alias(f"_o_{c}")
                                    for c in sum_cols])
    inner = Window.partitionBy("_b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.select("*", *[F.coalesce(F.sum(c).over(inner), F.lit(0)).alias(f"_w_{c}") for c in sum_cols])
    # offsets has at most one row per bucket, a bound fixed by construction
    joined = within.join(F.broadcast(offsets), "_b")
    return joined.select(*counts.columns,
                         *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).cast("bigint").alias(f"{c}_before")
                           for c in sum_cols])


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation as numpy computes it (exact at both ends)."""
    diff = b - a
    return b - diff * (1.0 - t) if t >= 0.5 else a + diff * t


def lower_median(df: DataFrame, col: str) -> float | None:
    """The middle one of the sorted non-NULL values of ``col``, the lower of two."""
    counts = value_counts(df, col).persist()
    try:
        n, distinct = counts.agg(F.sum("c"), F.count(F.lit(1))).first()
        if not n:
            return None
        middle = F.lit((n - 1) // 2)
        ranked = running_totals(counts, ["c"], distinct=distinct)
        return ranked.where((F.col("c_before") <= middle) & (F.col("c_before") + F.col("c") > middle)).first().v
    finally:
        counts.unpersist()


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], buckets: int = DEFAULT_BUCKETS,
                    values_per_bucket: int = VALUES_PER_BUCKET) -> list[float | None]:
    """Linearly interpolated quantiles of the non-NULL values of ``col`` (repeats count).

    The value at zero-based position ``p * (n - 1)`` of the sorted values, interpolated
    between its two neighbours.  Only the handful of values at the needed positions
    reach the driver.
    """
    counts = value_counts(df, col).persist()
    try:
        return _quantiles_of_counts(counts, probs, buckets, values_per_bucket)
    finally:
        counts.unpersist()


def _quantiles_of_counts(counts: DataFrame, probs: Sequence[float], buckets: int,
                         values_per_bucket: int) -> list[float | None]:
    n, distinct = counts.agg(F.sum("c"), F.count(F.lit(1))).first()
    if not n:
        return [None for _ in probs]
    ranked = running_totals(counts, ["c"], buckets, distinct, values_per_bucket)
    positions = sorted({k for p in probs for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    wanted = None
    for k in positions:
        term = (F.col("c_before") <= F.lit(k)) & (F.col("c_before") + F.col("c") > F.lit(k))
        wanted = term if wanted is None else (wanted | term)
    picked = ranked.where(wanted).select("v", "c_before", "c").collect()
    at = {}
    for row in picked:
        for k in positions:
            if row.c_before <= k < row.c_before + row.c:
                at[k] = row.v
    out = []
    for p in probs:
        pos = p * (n - 1)
        f, c = math.floor(pos), math.ceil(pos)
        out.append(at[f] if f == c else _lerp(at[f], at[c], pos - f))
    return out

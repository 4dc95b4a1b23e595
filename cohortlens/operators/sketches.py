"""Approximate statistics for data too large to sort or to de-duplicate exactly.

* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``), which
  merge per task, so a hot group never gathers its rows in one place; with
  ``accuracy`` = 10,000 the rank error is at most n / 10,000.
* Distinct counts use HyperLogLog++ (``approx_count_distinct``), also merged per
  task.  Groups whose estimate is small are recounted exactly, restricted to
  those groups by a semi-join, so small counts are exact while large ones keep
  the sketch's bounded memory.  The sketch table (one row per group) is written to
the shared folder once, so the source is scanned once for the sketch and once,
restricted to the small groups, for the recount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import sized_broadcast
from cohortlens.session import materialize

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
# Groups estimated below this many distinct values are recounted exactly.
EXACT_RECOUNT_BELOW = 1_000


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     by: Sequence[str] | None = None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``col`` (values that occur in the data), overall or per group.

    Probability 0 and 1 are the exact minimum and maximum.  Output columns are
    ``q0, q1, ...`` in the order of ``probs`` plus ``n`` (exact row count).
    """
    inner = [p for p in probs if 0.0 < p < 1.0]
    x = F.col(col)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), F.min(x).alias("_min"), F.max(x).alias("_max")]
    if inner:
        aggs.append(F.percentile_approx(x, list(inner), accuracy).alias("_pq"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    out, k = [], 0
    for i, p in enumerate(probs):
        if p <= 0.0:
            out.append(F.col("_min").cast("double").alias(f"q{i}"))
        elif p >= 1.0:
            out.append(F.col("_max").cast("double").alias(f"q{i}"))
        else:
            out.append(F.col("_pq")[k].cast("double").alias(f"q{i}"))
            k += 1
    return grouped.select(*(by or []), "n", *out)


def approx_distinct_by(df: DataFrame, by: Sequence[str], col: str, rsd: float = DISTINCT_RSD,
                       exact_below: int = EXACT_RECOUNT_BELOW, extra: Sequence | None = None) -> DataFrame:
    """Per group of ``by``: an estimate of distinct ``col`` values, exact for small groups.

    Returns ``by`` columns, any ``extra`` aggregates (computed in the same pass) and
    ``approx_distinct``.  The exact recount touches only groups whose estimate is under
    ``exact_below``; their distinct pairs are bounded by ``exact_below`` per group, so
    the recount never meets a hot group.
    """
    by = list(by)
    # The per-group sketch is small (one row per group) and read twice, so it is written once.
    sketch = materialize(df.groupBy(*by).agg(*(extra or []), F.approx_count_distinct(col, rsd).alias("_est")),
                         "distinct_sketch")
    small = sketch.where(F.col("_est") < F.lit(exact_below)).select(*by)
    exact = (df.join(sized_broadcast(small), by, "left_semi").select(*by, col).where(F.col(col).isNotNull()).distinct()
               .groupBy(*by).agg(F.count(F.lit(1)).alias("_exact")))
    kept = [c for c in sketch.columns if c not in ("_est",)]
    return (sketch.join(exact, by, "left")
                  .select(*kept, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias("approx_distinct")))

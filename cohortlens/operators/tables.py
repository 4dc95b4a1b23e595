"""Generic table operators: type-based column selection, crosstabs and ranked ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.expressions import round_half_even, safe_ratio


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df`` (integers and floating point), in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence | None = None,
             normalize: bool = False, places: int | None = None) -> DataFrame:
    """Counts (or shares within each row) of every observed ``row`` value by ``col`` value.

    Rows missing either value are left out.  ``levels`` fixes the column values (and
    order) of the result; by default the observed values, which are collected (a
    crosstab's columns must be known to build it).  Empty cells are 0.  With
    ``normalize`` each cell is divided by its row total, rounded half to even at
    ``places`` if given.
    """
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    if levels is None:
        levels = sorted(r[0] for r in rows.select(col).distinct().collect())
    counts = rows.groupBy(row).agg(*[F.count_if(F.col(col) == F.lit(v)).alias(str(v)) for v in levels])
    if not normalize:
        return counts.select(row, *[F.col(str(v)).cast("bigint").alias(str(v)) for v in levels])
    total = sum((F.col(str(v)) for v in levels), F.lit(0))
    cells = []
    for v in levels:
        share = safe_ratio(F.col(str(v)), total)
        cells.append((round_half_even(share, places) if places is not None else share).alias(str(v)))
    return counts.select(row, *cells)


def ranked(df: DataFrame, order: Sequence, k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Rows sorted by ``order`` (Columns or names) with a 1-based ``rank``; the first ``k`` if given.

    With ``k`` the planner takes a distributed top-k first, so only ``k`` rows are
    ranked; without it use only on small tables, since ranking every row puts the
    whole table in one ordered partition.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    top = df.orderBy(*order).limit(k) if k is not None else df
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))

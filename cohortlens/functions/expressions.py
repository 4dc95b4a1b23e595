"""Column expressions shared by the feature, report and model jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and run under ANSI mode without raising on NULL or division by zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered level lists used by the encoders; the top age band carries a trailing space.
AGE_BANDS = ["0-35", "35-55", "55<= "]
EDUCATION_LEVELS = [
    "No Formal quals", "Lower Than A Level", "A Level or Equivalent",
    "HE Qualification", "Post Graduate Qualification",
]
IMD_BANDS = [
    "0-10%", "10-20%", "20-30%", "30-40%", "40-50%", "50-60%",
    "60-70%", "70-80%", "80-90%", "90-100%", "Unknown",
]
# Final results that count as passing the course.
PASSING_RESULTS = ["Pass", "Distinction"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cutoff_day(length: str | Column, fraction: float | Column) -> Column:
    """Cutoff day of a course run: ``fraction`` of its length in days, unrounded, as DOUBLE."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return frac * _col(length).cast("double")


def binary_code(c: str | Column, one: str, zero: str) -> Column:
    """1 for text equal to ``one``, 0 for ``zero``, NULL for anything else."""
    c = _col(c)
    return F.when(c == one, F.lit(1)).when(c == zero, F.lit(0)).cast("int")


def ordinal_code(c: str | Column, levels: Sequence[str]) -> Column:
    """Zero-based position of the text in ``levels``; -1 when unlisted or NULL."""
    position = F.array_position(F.array(*[F.lit(v) for v in levels]), _col(c))
    return F.coalesce(position - 1, F.lit(-1)).cast("int")


def fill_missing(c: str | Column, value) -> Column:
    """The value, or ``value`` where it is NULL (a missing category becomes its own level)."""
    return F.coalesce(_col(c), F.lit(value))


def value_labels(c: str | Column, labels: dict) -> Column:
    """Display label of each listed value; NULL for any other value."""
    c = _col(c)
    expr = None
    for value, label in labels.items():
        expr = F.when(c == F.lit(value), F.lit(label)) if expr is None else expr.when(c == F.lit(value), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def member_flag(c: str | Column, values: Sequence[str]) -> Column:
    """1 when the text is one of ``values``, 0 for other text, NULL for NULL."""
    return _col(c).isin(list(values)).cast("int")


def below_flag(c: str | Column, threshold: float) -> Column:
    """1 when the value is below ``threshold``, else 0 (NULL stays NULL)."""
    return (_col(c) < F.lit(threshold)).cast("int")


def presence_flag(c: str | Column) -> Column:
    """1 when the value is present, 0 when NULL."""
    return _col(c).isNotNull().cast("int")


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale by 10^places, round to an integer with ties to even, scale back.

    This is how a double is rounded for display: 0.125, 0.575 and 0.545 give
    0.12, 0.57 and 0.55 (the last two because of their binary values).
    """
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def composite_key(*parts: str | Column, sep: str = "_") -> Column:
    """Join the parts as text with ``sep``; a NULL part is written as ``nan``."""
    return F.concat_ws(sep, *[F.coalesce(_col(p).cast("string"), F.lit("nan")) for p in parts])


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def share(condition: Column, total: Column | None = None) -> Column:
    """Aggregate: share of rows (or of ``total``) where ``condition`` holds."""
    hits = F.count_if(condition)
    return safe_ratio(hits, total if total is not None else F.count(F.lit(1)))

"""Outcome rates, quantile bins, correlations and distribution summaries.

Every statistic is a grouped aggregate (partially aggregated on each task before
its shuffle, so a hot level costs one partial row per task) or a one-row
aggregate reshaped into long form.  Only bin edges and per-variable ranges reach
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import round_half_even, safe_ratio
from cohortlens.operators.ranking import exact_quantiles

QUARTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
QUARTILE_LABELS = ["Q1", "Q2", "Q3", "Q4"]


def outcome_rates(df: DataFrame, factor: str | Column, label: str = "passed_course",
                  places: int = 2, level_name: str | None = None) -> DataFrame:
    """Fail and pass shares of each observed level of ``factor``, rounded half to even.

    Rows with a NULL label or a NULL level are left out; levels without rows are absent.
    """
    level = F.col(factor) if isinstance(factor, str) else factor
    name = level_name or (factor if isinstance(factor, str) else "level")
    rows = df.where(F.col(label).isNotNull() & level.isNotNull())
    counts = rows.groupBy(level.alias(name)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 0).alias("fails"),
        F.count_if(F.col(label) == 1).alias("passes"))
    return counts.select(
        name,
        round_half_even(safe_ratio("fails", "n"), places).alias("fail_rate"),
        round_half_even(safe_ratio("passes", "n"), places).alias("pass_rate"),
    )


def stacked_outcome_rates(df: DataFrame, factors: dict[str, Column], label: str = "passed_course",
                          places: int = 2, with_counts: bool = False) -> DataFrame:
    """Outcome rates of several factors in one pass: (factor, level, [enrolments,] fail_rate, pass_rate).

    Each row is unpivoted into one (factor, level-as-text) pair per factor, then a
    single grouped aggregate computes every table at once.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("factor"), expr.cast("string").alias("level"))
                                for name, expr in factors.items()]))
    long = df.where(F.col(label).isNotNull()).select(F.col(label), pairs.alias("p")) \
             .select(label, "p.factor", "p.level").where(F.col("level").isNotNull())
    counts = long.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 0).alias("fails"),
        F.count_if(F.col(label) == 1).alias("passes"))
    cols = ["factor", "level"]
    if with_counts:
        cols.append(F.col("n").cast("bigint").alias("enrolments"))
    return counts.select(*cols,
                         round_half_even(safe_ratio("fails", "n"), places).alias("fail_rate"),
                         round_half_even(safe_ratio("passes", "n"), places).alias("pass_rate"))


def class_counts(df: DataFrame, by: str, label: str = "passed_course") -> DataFrame:
    """Failing and passing row counts per observed level of ``by`` (labelled rows only)."""
    rows = df.where(F.col(label).isNotNull())
    return rows.groupBy(by).agg(
        F.count_if(F.col(label) == 0).cast("bigint").alias("fail_count"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("pass_count"))


def quartile_edges(df: DataFrame, col: str, probs: Sequence[float] = QUARTILE_PROBS) -> list[float]:
    """Exact interpolated edges at ``probs``; raises when two edges coincide."""
    edges = exact_quantiles(df, col, probs)
    if any(e is None for e in edges):
        raise ValueError(f"no values in {col} to take quantile edges of")
    for a, b in zip(edges, edges[1:]):
        if a == b:
            raise ValueError(f"Bin edges must be unique: edge {a!r} of {col} is repeated")
    return edges


def bin_by_edges(col: str | Column, edges: Sequence[float], labels: Sequence[str] = QUARTILE_LABELS) -> Column:
    """Label of the right-closed bin holding the value; the minimum falls in the first bin."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    expr = F.when((c >= F.lit(edges[0])) & (c <= F.lit(edges[1])), F.lit(labels[0]))
    for i in range(1, len(labels)):
        expr = expr.when((c > F.lit(edges[i])) & (c <= F.lit(edges[i + 1])), F.lit(labels[i]))
    return expr


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pearson_sql(x: str, y: str) -> str:
    """SQL aggregate: Pearson correlation over rows where both are non-NULL; NULL if undefined.

    Built from the centred sums ``regr_sxy``, ``regr_sxx`` and ``regr_syy``, which use
    pairwise deletion; a constant column or fewer than two pairs gives NULL.  Rounding
    noise is clamped to [-1, 1] only where r exists.
    """
    a, b = f"CAST({_quoted(x)} AS DOUBLE)", f"CAST({_quoted(y)} AS DOUBLE)"
    r = f"try_divide(regr_sxy({b}, {a}), sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))"
    return f"CASE WHEN {r} IS NULL THEN NULL ELSE greatest(-1.0D, least(1.0D, {r})) END"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal included, from one scan.

    Each row is unpivoted (pipelined, never stored) into one (pair, x, y) row per
    unordered pair, and the centred sums are aggregated per pair: every task emits
    one partial buffer per pair, and the tiny result is mirrored into both orders.
    Per-row work equals one wide aggregate's, but each aggregate stays small enough
    for whole-stage code generation.
    """
    cols = list(columns)
    pairs = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'x', CAST({_quoted(a)} AS DOUBLE), 'y', CAST({_quoted(cols[j])} AS DOUBLE))"
        for i, a in enumerate(cols) for j in range(i, len(cols)))
    long = df.selectExpr(f"inline(array({pairs}))")
    sums = long.groupBy("i", "j").agg(
        F.expr("regr_sxy(y, x)").alias("sxy"), F.expr("regr_sxx(y, x)").alias("sxx"),
        F.expr("regr_syy(y, x)").alias("syy"),
        # Merged partial sums leave a constant column a tiny variance; its range is exact.
        F.expr("min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL) "
               "AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL)").alias("varies"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    value = F.when(F.col("i") == F.col("j"), F.when(F.col("varies"), F.lit(1.0))) \
             .otherwise(F.when(F.col("varies") & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
    names = F.array(*[F.lit(c) for c in cols])
    a, b = F.element_at(names, F.col("i") + 1), F.element_at(names, F.col("j") + 1)
    both = F.when(F.col("i") == F.col("j"), F.array(F.struct(a.alias("col_a"), b.alias("col_b")))) \
            .otherwise(F.array(F.struct(a.alias("col_a"), b.alias("col_b")),
                               F.struct(b.alias("col_a"), a.alias("col_b"))))
    out = sums.select(F.explode(both).alias("k"), value.cast("double").alias("r"))
    return out.select("k.col_a", "k.col_b", "r")


def variable_ranges(df: DataFrame, variables: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each variable's non-NULL values, from one aggregate."""
    row = df.agg(*[F.min(F.col(v).cast("double")).alias(f"lo{i}") for i, v in enumerate(variables)],
                 *[F.max(F.col(v).cast("double")).alias(f"hi{i}") for i, v in enumerate(variables)]).first()
    return {v: (row[f"lo{i}"], row[f"hi{i}"]) for i, v in enumerate(variables)}


def equal_width_bin(col: str, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width bin of the value on [lo, hi]; the maximum falls in the last bin."""
    v = F.col(col).cast("double")
    if hi is None or lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    raw = F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)) + 1
    # least() skips NULL arguments, so a NULL value needs its own guard
    return F.when(v.isNotNull(), F.least(raw, F.lit(bins))).cast("int")


def pair_distribution(df: DataFrame, variables: Sequence[str], label: str = "passed_course",
                      bins: int = 20) -> DataFrame:
    """Per class, counts on a ``bins`` x ``bins`` grid of equal-width bins for every variable pair."""
    rows = df.where(F.col(label).isNotNull())
    ranges = variable_ranges(rows, variables)
    binned = rows.select(label, *[equal_width_bin(v, *ranges[v], bins).alias(f"b_{v}") for v in variables])
    pairs = []
    for i, x in enumerate(variables):
        for y in variables[i + 1:]:
            pairs.append(F.struct(F.lit(x).alias("x_var"), F.lit(y).alias("y_var"),
                                  F.col(f"b_{x}").alias("x_bin"), F.col(f"b_{y}").alias("y_bin")))
    long = binned.select(label, F.explode(F.array(*pairs)).alias("p")).select(label, "p.*")
    long = long.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy("x_var", "y_var", label, "x_bin", "y_bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def _variable_long(df: DataFrame, variables: Sequence[str], label: str) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x"))
                                for v in variables]))
    return df.select(label, pairs.alias("p")).select(label, "p.variable", "p.x")


def class_density(df: DataFrame, variables: Sequence[str], label: str = "passed_course",
                  points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per variable and class on a ``points`` grid, scaled by class share.

    Bandwidth is Scott's rule (sample standard deviation x n^(-1/5)); the grid runs from
    ``cut`` bandwidths below the class minimum to ``cut`` above its maximum.  Values are
    first reduced to counts per distinct value; each distinct value then meets the
    grid of its own (variable, class) through a broadcast join of the small grid table.
    """
    rows = df.where(F.col(label).isNotNull())
    long = _variable_long(rows, variables, label).where(F.col("x").isNotNull())
    stats = long.groupBy("variable", label).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    totals = stats.groupBy("variable").agg(F.sum("n").alias("total"))
    stats = stats.join(totals, "variable")
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("h", h).where((F.col("n") >= 2) & (F.col("lo") < F.col("hi")))
    start = F.col("lo") - F.lit(cut) * F.col("h")
    step = (F.col("hi") - F.col("lo") + F.lit(2 * cut) * F.col("h")) / F.lit(float(points - 1))
    grid = stats.select("variable", label, "n", "total", "h",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        start.alias("start"), step.alias("step")) \
                .withColumn("gx", F.col("start") + F.col("point").cast("double") * F.col("step"))
    counts = long.groupBy("variable", label, "x").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("gx") - F.col("x")) / F.col("h")
    kernel = F.col("c") * F.exp(F.lit(-0.5) * z * z)
    joined = counts.join(F.broadcast(grid), ["variable", label])
    sums = joined.groupBy("variable", label, "point").agg(
        F.sum(kernel).alias("k"), F.first("gx").alias("x"), F.first("n").alias("n"),
        F.first("total").alias("total"), F.first("h").alias("h"))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    density = (F.col("n") / F.col("total")) * (F.col("k") * norm) / (F.col("n") * F.col("h"))
    return sums.select("variable", F.col(label).cast("int").alias(label), F.col("point").cast("int"),
                       F.col("x").cast("double"), density.cast("double").alias("density"))


def summary_by_class(df: DataFrame, variables: Sequence[str], label: str = "passed_course") -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each variable per class."""
    rows = df.where(F.col(label).isNotNull())
    aggs = []
    for i, v in enumerate(variables):
        x = F.col(v).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    agg = rows.groupBy(label).agg(*aggs)
    cells = [F.struct(F.lit(v).alias("variable"), F.col(f"n{i}").cast("bigint").alias("n"),
                      F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                      F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
             for i, v in enumerate(variables)]
    return agg.select(F.col(label).cast("int").alias(label), F.explode(F.array(*cells)).alias("c")) \
              .select(label, "c.*")

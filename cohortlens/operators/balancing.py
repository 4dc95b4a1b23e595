"""SMOTE oversampling of the minority class without any pairwise search.

A synthetic row lies on the segment between a minority row and one of its near
minority neighbours: ``x + u * (neighbour - x)`` with ``u`` uniform in [0, 1).
Only the ``numeric`` columns are interpolated; every other column, codes included,
is copied from the base row.

Neighbours are found along sorted projections.  The numeric columns are
standardised and projected on a few seeded directions; rows are range-sorted by
each projection, once overall and once within equal ``alike`` columns, and the
rows a few places before and after are candidates.  The closest candidates by
distance become the neighbours, where each differing ``alike`` column counts as
one standard deviation.  Each row meets a fixed number of candidates, and the range sort
splits crowded values, so no group grows with the data.

Identical rows are counted into one row with its number of copies first.  Running
totals of the copies then share out the synthetic rows evenly and exactly: the
classes end up equal for any data, and a minority row without any other to lean
on is repeated as it is.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.sampling import expand_copies

#: Seeded directions; each is sorted once overall and once within equal ``alike`` columns.
DIRECTIONS = 3
#: Places before and after a row, in one sort, whose rows are candidates.
REACH = 3
#: Nearest candidates that a row's synthetic rows take turns with.
NEIGHBOURS = 5
#: Buckets of the running totals; the table of bucket totals has at most this many rows.
TOTAL_BUCKETS = 4096


def _standardised(rows: DataFrame, numeric: Sequence[str]) -> Column:
    """The numeric columns in standard deviations from their mean, as an array; missing ones count as the mean."""
    if not numeric:
        return F.array().cast("array<double>")
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in numeric]
    moments = rows.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(values)],
                       *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(values)]).first()
    return F.array(*[F.coalesce((v - F.lit(moments[f"m{i}"])) / F.lit(moments[f"s{i}"] or 1.0), F.lit(0.0))
                     for i, v in enumerate(values)])


def _with_neighbours(rows: DataFrame, numeric: Sequence[str], alike: Sequence[str], id_col: str,
                     seed: int) -> DataFrame:
    """Distinct ``rows`` with ``_near``: up to ``NEIGHBOURS`` nearest other rows, the closest first."""
    rng = random.Random(seed)
    directions = [[rng.gauss(0.0, 1.0) for _ in numeric] for _ in range(DIRECTIONS)]
    group = F.xxhash64(*[F.col(c) for c in alike]) if alike else F.lit(0).cast("long")
    sorts = []
    for i, weights in enumerate(directions):
        place = sum((F.col("_z")[j] * F.lit(w) for j, w in enumerate(weights)), F.lit(0.0))
        sorts.append(F.struct(F.lit(2 * i).alias("sort"), F.lit(0).cast("long").alias("group"), place.alias("place")))
        if alike:
            sorts.append(F.struct(F.lit(2 * i + 1).alias("sort"), group.alias("group"), place.alias("place")))
    own = [c for c in rows.columns]
    point = F.struct(
        F.col("_s.sort").alias("sort"), F.col("_key").alias("key"), F.col("_z").alias("z"),
        F.array(*[F.col(c).cast("string") for c in alike]).cast("array<string>").alias("alike"),
        F.col(id_col).cast("string").alias("id"),
        F.array(*[F.col(c).cast("double") for c in numeric]).cast("array<double>").alias("values"))
    placed = (rows.withColumn("_z", _standardised(rows, numeric))
                  .withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in own]))
                  .withColumn("_s", F.explode(F.array(*sorts)))
                  .repartitionByRange("_s.sort", "_s.group", "_s.place", "_key")
                  .withColumn("_range", F.spark_partition_id())
                  .withColumn("_point", point))
    nearby = Window.partitionBy("_range").orderBy("_s.sort", "_s.group", "_s.place", "_key").rowsBetween(-REACH, REACH)
    seen = placed.withColumn("_around", F.collect_list("_point").over(nearby))

    def measured(p: Column) -> Column:
        apart = F.aggregate(F.zip_with(p["z"], F.col("_z"), lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                            lambda total, x: total + x)
        unlike = F.size(F.filter(F.zip_with(p["alike"], F.col("_point.alike"), lambda a, b: ~a.eqNullSafe(b)),
                                 lambda differs: differs))
        return F.struct((apart + unlike).alias("distance"), p["key"].alias("key"), p["id"].alias("id"),
                        p["values"].alias("values"))

    others = F.filter("_around", lambda p: (p["sort"] == F.col("_s.sort")) & (p["key"] != F.col("_key")))
    found = seen.select(*own, F.transform(others, measured).alias("_found"))
    # Each row meets a fixed number of candidates: sorts times places on both sides.
    return found.groupBy(*own).agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_found")))), 1, NEIGHBOURS).alias("_near"))


def _shared_out(rows: DataFrame, total: int, target: int) -> DataFrame:
    """Add ``_first`` and ``_reps``: the numbers of the synthetic rows each row makes, ``target`` in all."""
    own = [F.col(c) for c in rows.columns if c != "_near"]
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(target), *own)) \
                .withColumn("_b", F.pmod("_h", F.lit(TOTAL_BUCKETS)))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_b").agg(F.sum("_copies").alias("_n")) \
                   .select("_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_h", *own).rowsBetween(Window.unboundedPreceding, -1)
    # offsets has at most TOTAL_BUCKETS rows
    ranked = keyed.join(F.broadcast(offsets), "_b").withColumn(
        "_before", F.col("_off") + F.coalesce(F.sum("_copies").over(within), F.lit(0)))

    whole, rest = divmod(target, total)

    def share(copies: str) -> Column:
        """floor(copies * target / total)."""
        return F.expr(f"{copies} * {whole}L + (CAST({copies} AS DECIMAL(19, 0)) * {rest}L) DIV {total}L")

    return (ranked.withColumn("_after", F.col("_before") + F.col("_copies"))
                  .withColumns({"_first": share("_before"), "_reps": share("_after") - share("_before")})
                  .drop("_h", "_b", "_off", "_before", "_after"))


def smote(df: DataFrame, label: str, minority: int, numeric: Sequence[str], id_col: str,
          alike: Sequence[str] = (), target: int | None = None, seed: int = 42) -> DataFrame:
    """All rows of ``df`` plus synthetic minority rows, flagged ``synthetic``.

    ``source_id`` and ``partner_id`` name the two rows a synthetic row lies between;
    ``partner_id`` is NULL for a plain repeat, made only where no different minority row
    exists.  ``target`` (default: majority count minus minority count) is the number made.
    Numeric columns become DOUBLE; a NULL on either end keeps the base row's value.
    Without any minority row there is nothing to learn from, which is an error.
    """
    numeric, alike = list(numeric), list(alike)
    labelled = df.where(F.col(label).isNotNull())
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min = counts.get(minority, 0)
    if target is None:
        target = max(counts.values(), default=0) - n_min
    as_double = [F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in df.columns]
    originals = df.select(*as_double, F.lit(False).alias("synthetic"), F.col(id_col).cast("string").alias("source_id"),
                          F.lit(None).cast("string").alias("partner_id"))
    if target <= 0:
        return originals
    if not n_min:
        raise ValueError(f"no row has {label} = {minority}, so none can be synthesised")

    distinct = df.where(F.col(label) == F.lit(minority)).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    shares = _shared_out(_with_neighbours(distinct, numeric, alike, id_col, seed), n_min, target)
    made = expand_copies(shares, "_reps", "_r").withColumn("_number", F.col("_first") + F.col("_r"))
    near = F.size("_near")
    made = (made.withColumn("_partner", F.when(near > 0, F.get("_near", ((F.col("_r") - 1) % near).cast("int"))))
                .withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), "_number"), F.lit(1 << 31)) / F.lit(float(1 << 31))))
    values = []
    for c in df.columns:
        if c == id_col:
            values.append(F.concat_ws(":", F.lit("synthetic"), F.col(id_col), F.col("_number")).alias(c))
        elif c in numeric:
            x = F.col(c).cast("double")
            there = F.col("_partner.values")[numeric.index(c)]
            values.append(F.coalesce(x + F.col("_u") * (there - x), x).alias(c))
        else:
            values.append(F.col(c))
    return originals.unionByName(made.select(
        *values, F.lit(True).alias("synthetic"), F.col(id_col).cast("string").alias("source_id"),
        F.col("_partner.id").alias("partner_id")))

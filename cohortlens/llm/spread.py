"""Join rows with one row for each key when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

#: Pieces that all rows would fall into: no piece of a frequent key is much larger than this share of the rows.
PIECES = 10_000


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, pieces: int = PIECES) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, which has each ``key`` once at most.

    A key with more than one ``pieces``-th of the rows is cut into as many pieces as its
    share, and its lookup row is repeated for each.  So there are ``pieces`` such keys at
    most, and the repeated rows stay below twice that number, however large the tables.
    Rows without a key are spread alike and find nothing.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = F.lit(rows.count())
    frequent = F.broadcast(materialize(counts.where(F.col("n") * pieces > total).select(
        F.col(key).alias("_key"), F.ceil(F.col("n") * pieces / total).cast("int").alias("_pieces")), "frequent_keys"))
    piece = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_pieces", F.lit(1))).cast("int")
    dealt = rows.join(frequent, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("_piece", piece).drop("_key", "_pieces")
    repeated = lookup.join(frequent, F.col(key) == F.col("_key"), "left") \
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))).drop("_key", "_pieces")
    return dealt.join(repeated, [key, "_piece"], "left").drop("_piece")

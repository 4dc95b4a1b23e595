"""Exact copies of texts, found by two passes with a Bloom filter between them.

The first pass counts how many texts fall on each cell of the filter and keeps the cells
that several share.  In the second, a text whose cells aren't all shared has no copy and
passes straight through.  Only the rest is grouped, so a corpus with few copies is hardly shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

#: Cells of the filter for each row, and at most: 128 MB.  With more rows than that allows, more texts are grouped for nothing.
CELLS_PER_ROW, MOST_CELLS = 16, 1 << 30
#: Cells of one stored bitmap, as ``bitmap_construct_agg`` makes it.
_BLOCK = 1 << 15
#: Groups with more than this share of all rows are few enough for every task to know them.
_LARGE = 0.001
_ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def _cells(hashed: Column) -> list[Column]:
    """Two places within a block, from bits that don't choose the block."""
    return [F.shiftrightunsigned(hashed, 49), F.shiftrightunsigned(hashed, 34).bitwiseAND(_BLOCK - 1)]


def shared_cells(hashes: DataFrame, blocks: int) -> DataFrame:
    """``block`` and ``bits``: the cells on which several rows' ``hash`` fall, ``blocks`` rows at most."""
    block = F.pmod("hash", F.lit(blocks)).alias("block")
    return hashes.select(block, F.explode(F.array_distinct(F.array(*_cells(F.col("hash"))))).alias("cell")) \
        .groupBy("block", "cell").count().where("count > 1").groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bits"))


def _is_set(bits: Column, cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (cell % 8).cast("int")) == 1


def mark_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the id that stays of each text's copies, their number, whether the row stays, and the text's SHA-256.

    Texts are equal if no character differs; null counts as empty.  The largest ``doc_id``
    stays; rows that share both id and text are marked alike.  Without any id in a group,
    ``keep_id`` is null and all its rows stay.  Columns named like the new ones are replaced;
    an empty table stays empty.
    """
    names = [f"_column{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    column = {c.lower(): F.col(n) for c, n in zip(docs.columns, names)}
    text, doc_id = F.coalesce(column["text"].cast("string"), F.lit("")), column["doc_id"]
    rows = docs.count()
    blocks = -(-min(MOST_CELLS, max(1, rows) * CELLS_PER_ROW) // _BLOCK)
    hashed = plain.withColumn("hash", F.xxhash64(text))
    shared = materialize(shared_cells(hashed.select("hash"), blocks), "shared_cells")
    # At most MOST_CELLS bits, whatever the rows.
    tested = hashed.withColumn("block", F.pmod("hash", F.lit(blocks))).join(F.broadcast(shared), "block", "left") \
        .withColumn("again", F.coalesce(_is_set(F.col("bits"), _cells(F.col("hash"))[0]) & _is_set(F.col("bits"), _cells(F.col("hash"))[1]), F.lit(False))) \
        .withColumn("text_sha256", F.sha2(text, 256)).drop("hash", "block", "bits")
    groups = materialize(tested.where("again").groupBy("text_sha256").agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")), "copy_groups")
    large = F.broadcast(groups.where(F.col("group_size") > _LARGE * rows))  # 1 / _LARGE rows at most
    known = tested.join(large, "text_sha256", "left")
    through = known.where("NOT again OR group_size IS NOT NULL").withColumns({
        "keep_id": F.when(F.col("again"), F.col("keep_id")).otherwise(doc_id), "group_size": F.coalesce("group_size", F.lit(1).cast("bigint"))})
    grouped = known.where("again AND group_size IS NULL").drop("keep_id", "group_size").join(groups, "text_sha256")
    marked = through.unionByName(grouped).withColumn("kept", doc_id.eqNullSafe(F.col("keep_id")))
    return marked.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns) if c.lower() not in _ADDED], *_ADDED)


def without_copies(docs: DataFrame) -> DataFrame:
    """One row for each different text, that of the largest ``doc_id``, with the columns of ``docs``.

    Of rows that share both id and text, any one stays.
    """
    names = [f"_column{i}" for i in range(len(docs.columns))]
    place = {c.lower(): n for c, n in zip(docs.columns, names)}
    own = docs.toDF(*names).withColumns({"doc_id": F.col(place["doc_id"]), "text": F.col(place["text"])})
    kept = mark_copies(own).where("kept")
    once, several = kept.where("group_size = 1"), kept.where("group_size > 1").dropDuplicates(["text_sha256"])
    return once.union(several).select(*names).toDF(*docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document in ``folder``: which copy of its text stays, how many there are, and the text's hash."""
    return mark_copies(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")).select("doc_id", *_ADDED)

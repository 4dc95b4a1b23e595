"""Move documents between shards so that each gets its share of bytes and the fewest bytes move.

Each old shard's rows fall into blocks by a hash.  A minimum-cost flow from the old
shards' sizes to the new capacities says how many bytes go where; whole blocks then
carry them.  Only shards that gain or lose a block are written anew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import sized_broadcast
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

SHARDS = 8
#: Blocks of each old shard; they are what moves, and the driver plans with their sizes.
BLOCKS = 512
#: Bytes of text that one task puts in order, about; a larger block is numbered in several parts.
PART_BYTES = 256 << 20


def cheapest_flow(supply: list[int], demand: list[int], cost: Callable[[int, int], int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each source to each target at the least total cost; the sums are equal.

    Sends along the cheapest path that is left until all is sent; a path may take back
    what was sent before.
    """
    n, m, flow = len(supply), len(demand), defaultdict(int)
    left, room = list(supply), list(demand)
    while any(left):
        price = [0 if x else float("inf") for x in left] + [float("inf")] * m
        came = [None] * (n + m)
        for _ in range(n + m):
            for i in range(n):
                for j in range(m):
                    if price[i] + cost(i, j) < price[n + j]:
                        price[n + j], came[n + j] = price[i] + cost(i, j), i
                    if flow[i, j] and price[n + j] - cost(i, j) < price[i]:
                        price[i], came[i] = price[n + j] - cost(i, j), n + j
        end = min((j for j in range(m) if room[j]), key=lambda j: price[n + j])
        path, at = [], n + end
        while came[at] is not None:
            path.append((came[at], at))
            at = came[at]
        sent = min(left[at], room[end], *(flow[b, a - n] for a, b in path if a >= n))
        for a, b in path:
            if a < n:
                flow[a, b - n] += sent
            else:
                flow[b, a - n] -= sent
        left[at] -= sent
        room[end] -= sent
    return {k: v for k, v in flow.items() if v}


def assign_blocks(blocks: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each block (old shard, number) of so many bytes; new shards get equal shares."""
    total, old = sum(blocks.values()), sorted({s for s, _ in blocks})
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_flow([sum(v for (s, _), v in blocks.items() if s == o) for o in old], capacity, lambda i, j: int(old[i] != j))
    open_, target, filled = {(old[i], j): v for (i, j), v in flow.items()}, {}, [0] * shards
    for (s, b), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        new = max((j for o, j in open_ if o == s), key=lambda j: (open_[s, j], -j))
        open_[s, new] -= size
        target[s, b] = new
        filled[new] += size
    # Blocks don't fit exactly: even out what remains, one block at a time.
    for _ in range(4 * len(blocks)):
        high, low = max(range(shards), key=filled.__getitem__), min(range(shards), key=filled.__getitem__)
        gap = filled[high] - filled[low]
        best = min((k for k, j in target.items() if j == high and blocks[k] < gap), key=lambda k: (abs(gap - 2 * blocks[k]), k), default=None)
        if best is None:
            break
        target[best] = low
        filled[high] -= blocks[best]
        filled[low] += blocks[best]
    return target


def reshard(docs: DataFrame, old_shard: str, shards: int = SHARDS, blocks: int = BLOCKS,
            part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text and one more), the new ``shard`` and the row's ``slot`` there.

    The int column ``old_shard`` says where a row stands now (null: 0); it has few
    values.  Columns named like the new ones are replaced.  Rows that differ in nothing
    share a block.  A null text has size 1; an empty table stays empty.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("size", "shard", "slot") or c == old_shard])
    sized = docs.withColumns({
        "_old": F.coalesce(F.col(old_shard).cast("int"), F.lit(0)), "_block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"),
        "_size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1})
    counted = sized.groupBy("_old", "_block").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).collect()  # blocks, not rows
    target = assign_blocks({(r._old, r._block): r.size for r in counted}, shards) if counted else {}
    next_slot, rows, changed = [0] * shards, [], set()
    for r in sorted(counted, key=lambda r: (r._old, r._block)):
        new = target[r._old, r._block]
        rows.append((r._old, r._block, new, next_slot[new]))
        next_slot[new] += r.n
        changed |= {r._old, new} if new != r._old else set()
    plan = docs.sparkSession.createDataFrame(rows, "_old int, _block int, _shard int, _first long")
    parts = -(-max((r.size for r in counted), default=1) // part_bytes)
    sized = sized.join(F.broadcast(plan), ["_old", "_block"]).withColumn("_part", F.pmod(F.xxhash64("text", "doc_id"), F.lit(parts)))
    if parts > 1:
        earlier = Window.partitionBy("_old", "_block").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        before = sized.groupBy("_old", "_block", "_part").agg(F.count("*").alias("n")).select(
            "_old", "_block", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
        sized = sized.join(sized_broadcast(before), ["_old", "_block", "_part"]).withColumn("_first", F.col("_first") + F.col("_before"))
    order = Window.partitionBy("_old", "_block", "_part").orderBy("doc_id", F.xxhash64("text"))
    placed = sized.withColumn("_slot", F.col("_first") + F.row_number().over(order) - 1) \
        .select(*[c for c in docs.columns if c.lower() not in ("size", "shard", "slot")],
                F.col("_size").alias("size"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"))
    moved = materialize(placed.where(F.col("shard").isin(sorted(changed))), "shards")
    kept = set(range(shards)) - changed
    return moved.unionByName(placed.where(F.col("shard").isin(sorted(kept)))) if kept else moved


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents, which stand in shards by their source, over shards of equal bytes."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    by_source = docs.select("doc_id", "text", (F.crc32(F.coalesce("source", F.lit(""))) % SHARDS).cast("int").alias("old_shard"))
    return reshard(by_source, "old_shard").select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")

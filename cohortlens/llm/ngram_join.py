"""Join documents whose sets of word n-grams are similar, and tell their groups.

Two sets of Jaccard similarity t or more share most of their elements, so they share some
of each one's rarest: its prefix.  N-grams that one text alone has are indexed as they are.
Where a prefix must also take others, it is longer and they are indexed in combinations of
``COMBINED`` that follow each other in order of rarity: so few differences can't break up
all of them, and unlike texts hardly have one in common.  Sets that share an entry may be similar.

What may be similar is then verified without comparing all pairs of a large group.  Take any
member as the hub and describe the others by their difference to it.  If two members are
similar but their differences share nothing, both are also similar to the hub.  So it is
enough to compare each member with the hub, and those whose differences share an
element, which form smaller groups of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import documents, text_slices
from cohortlens.llm.components import components
from cohortlens.llm.spread import spread_join
from cohortlens.llm.words import SPACED, mixed, split_words, windows
from cohortlens.operators.joins import sized_broadcast
from cohortlens.session import materialize, new_output_dir, passing_tables, write_parquet
from cohortlens.sources.tables import table_path

#: Counters for the n-grams' frequencies, each shared by those of one hash; they only set the order of n-grams.
COUNTERS = 1 << 18
#: Members of a group that are compared in one task.
GROUP = 1000
#: N-grams in a combination, and smallest set for which they are made.
COMBINED, _LEAST = 3, 20


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as ascending codes; a shorter text is one n-gram, one without words has none."""
    words = split_words(texts, SPACED)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield np.unique(windows(words.codes[a:b], min(size, b - a))) if b > a else np.zeros(0, np.uint64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(40)).astype(np.int64) % COUNTERS


def frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many times the n-grams of each counter occur in all texts, once a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for rows in text_slices(batch):
                total += np.bincount(_slots(np.concatenate(list(ngram_sets(rows["text"], size)))), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used, "n": total[used]})

    summed = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # COUNTERS rows at most
    out = np.zeros(COUNTERS, np.int64)
    out[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    return out


def index_entries(grams: np.ndarray, count: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed by: single n-grams that are rare, and combinations of frequent ones, from its prefix."""
    n = len(grams)
    grams, rare = grams[np.lexsort((grams, count))], int((count <= 1).sum())  # rarest first, the same in every set
    missing = n + (-percent * n // 100)  # a similar set lacks so many of these at most
    apart = n * (100 - percent) // percent  # and so many are in one of both only
    entries = []
    if rare > missing or n * percent <= 100 * _LEAST:  # sizes near the limit are indexed both ways
        entries.append(mixed(grams[:missing + 1]))
    if rare <= missing and n >= _LEAST:
        frequent = grams[rare:missing + apart * (COMBINED - 1) + COMBINED]
        entries += [mixed(grams[:rare]), windows(frequent, COMBINED)]
    return np.concatenate(entries)


def _meetings(entries: DataFrame) -> DataFrame:
    """Ties each set to the first one (smallest id) that has the same ``entry``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, hub = None, None
        for batch in batches:
            keys, ids = batch["entry"].to_numpy(), batch["id"].to_numpy()
            if not len(keys):
                continue
            first = np.concatenate([[keys[0] != entry], keys[1:] != keys[:-1]])
            hubs = np.where(first, ids, hub if hub is not None else ids[0])[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
            entry, hub = keys[-1], hubs[-1]
            yield pa.RecordBatch.from_arrays([pa.array(ids[ids != hubs]), pa.array(hubs[ids != hubs])], names=["a", "b"])

    return entries.repartition("entry").sortWithinPartitions("entry", "id").mapInArrow(run, "a long, b long")


def _similar(x, y, differ, percent: int):
    """Whether sets of ``x`` and ``y`` elements, of which ``differ`` are in one only, are similar enough."""
    return 100 * (x + y - differ) >= percent * (x + y + differ)


def _linked(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches by links within the group."""
    own = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column, own = (np.cumsum(shared) - 1)[element[shared[element]]], own[shared[element]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, own = column[order], own[order]
    columns = int(shared.sum())
    step = max(1, min(columns, 4_000_000 // len(sets)))  # most groups are small and share few n-grams
    for first in range(0, columns, step):
        a, b = np.searchsorted(column, [first, first + step])
        part = np.zeros((len(sets), step), np.float32)
        part[own[a:b], column[a:b] - first] = 1
        common += part @ part.T
    lengths = np.array([len(s) for s in sets])
    links = _similar(sizes[:, None], sizes, lengths[:, None] + lengths - 2 * common.astype(np.int64), percent)
    np.fill_diagonal(links, True)
    label, last = np.arange(len(sets)), None
    while last is None or (label != last).any():
        last, label = label, np.where(links, label, len(sets)).min(axis=1)
    return label


_MEMBER = "team long, id long, size long, common double, grams binary"


def _links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar members of each ``team``; none has more than ``GROUP``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team, held = None, []
        for batch in batches:
            found = []
            for row in zip(*(batch[c].to_pylist() for c in ("team", "id", "size", "grams"))):
                if row[0] != team:
                    found += close(held)
                    team, held = row[0], []
                held.append(row[1:])
            yield links(found)
        yield links(close(held))

    def close(held: list) -> list[tuple[int, int]]:
        if len(held) < 2:
            return []
        label = _linked(np.array([h[1] for h in held]), [np.frombuffer(h[2], np.uint64) for h in held], percent)
        return [(held[i][0], held[k][0]) for i, k in enumerate(label.tolist()) if i != k]

    def links(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return members.select("team", "id", "size", "grams").repartition("team").sortWithinPartitions("team").mapInArrow(run, "a long, b long")


def _against_hubs(members: DataFrame, order: np.ndarray, percent: int) -> DataFrame:
    """Compare the members of large teams with their hubs; ``teams`` are the smaller ones that each then joins.

    The hub is the member with the most ``common`` n-grams.  What only the hub has or lacks would
    be part of every other member's difference, and keep them all together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for team, own, size, common, grams, hub, hub_size, hub_grams in zip(*(c.to_pylist() for c in batch.columns)):
                apart = np.setxor1d(np.frombuffer(grams, np.uint64), np.frombuffer(hub_grams, np.uint64), assume_unique=True)
                rarest = apart[np.lexsort((apart, order[_slots(apart)]))][:size * (100 - percent) // percent + 1]
                out.append((own, size, common, apart.tobytes(), hub, bool(_similar(size, hub_size, len(apart), percent)),
                            mixed(rarest + np.uint64(team % (1 << 64))).view(np.int64).tolist()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names=names)

    names = ["id", "size", "common", "grams", "hub", "linked", "teams"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
    hubs = members.groupBy("team").agg(F.max(F.struct("common", F.col("id").alias("hub"), F.col("size").alias("hub_size"), F.col("grams").alias("hub_grams"))).alias("h")) \
        .select("team", "h.hub", "h.hub_size", "h.hub_grams")
    return materialize(spread_join(members, hubs, "team").where("id != hub").select("team", "id", "size", "common", "grams", "hub", "hub_size", "hub_grams").mapInArrow(
        run, "id long, size long, common double, grams binary, hub long, linked boolean, teams array<long>"), "similar_hubs")


def similar_links(members: DataFrame, order: np.ndarray, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar members of each team, whatever its size."""
    found = None
    while True:
        sizes = members.groupBy("team").count()
        large = materialize(sizes.where(F.col("count") > GROUP).select("team"), "similar_teams")
        few = sized_broadcast(large)
        small = materialize(_links_within(members.join(few, "team", "left_anti"), percent), "similar_links")
        found = small if found is None else found.union(small)
        if large.isEmpty():
            return found
        compared = _against_hubs(members.join(few, "team", "left_semi"), order, percent)
        found = found.union(compared.where("linked").select("id", "hub"))
        nearer = compared.select(F.explode("teams").alias("team"), "id", "size", "common", "grams", "linked")
        # A team whose members are all linked to the hub is connected already.
        unsettled = nearer.groupBy("team").agg(F.min("linked").alias("all"), F.count("*").alias("n")).where("NOT all AND n > 1").select("team")
        members = materialize(nearer.drop("linked").join(unsettled, "team", "left_semi"), "similar_members")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """A row for each document: ``doc_id``, ``text_hash``, ``n`` (its n-grams), and ``component``.

    Documents are linked if their sets of ``size``-word n-grams have a Jaccard similarity of
    ``percent`` / 100 or more; those that links connect have the same ``component``.  Words are runs of
    anything but white space, A-Z as a-z.  A null text or one without words is linked with
    nothing; its component is null.  Equal sets are compared once.
    """
    docs = documents(docs)
    spark = docs.sparkSession
    order = frequencies(docs, size)
    shared = spark.sparkContext.broadcast(order)

    def code(grams: np.ndarray) -> int:
        return int(mixed(grams ^ np.uint64(len(grams))).sum().view(np.int64))

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found = [(len(grams), code(grams)) for grams in ngram_sets(rows["text"], size)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["text_hash"], *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                                                 names=["doc_id", "text_hash", "n", "id"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                entries = [index_entries(grams, shared.value[_slots(grams)], percent).view(np.int64) for grams in ngram_sets(rows["text"], size)]
                ids = np.repeat(rows["id"].to_numpy(), [len(e) for e in entries])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries)), pa.array(ids)], names=["entry", "id"])

    hashed = docs.withColumn("text_hash", F.xxhash64("text"))

    def with_text(chosen: DataFrame) -> DataFrame:
        keys = sized_broadcast(chosen.withColumnsRenamed({"doc_id": "d", "text_hash": "h"}))
        return hashed.join(keys, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))

    # A set's index entries take more room than its text, so they are made again where needed and only the sets' codes are stored.
    sets = materialize(hashed.mapInArrow(sized, "doc_id long, text_hash long, n long, id long"), "ngram_sets")
    distinct = materialize(sets.where("n > 0").dropDuplicates(["id"]).select("doc_id", "text_hash", "id"), "ngram_distinct")
    teams = components(_meetings(with_text(distinct).select("id", "text").mapInArrow(index, "entry long, id long")))
    teams = teams.union(teams.select("root", "root").distinct()).toDF("id", "team")

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                grams = list(ngram_sets(rows["text"], size))
                yield pa.RecordBatch.from_arrays([rows["team"], rows["id"], pa.array([len(g) for g in grams], pa.int64()),
                                                  pa.array([float(np.log1p(shared.value[_slots(g)]).mean()) for g in grams]),
                                                  pa.array([g.tobytes() for g in grams], pa.binary())], names=["team", "id", "size", "common", "grams"])

    chosen = materialize(distinct.join(teams, "id"), "ngram_teams")
    members = materialize(with_text(chosen).select("team", "id", "text").mapInArrow(grams_of, _MEMBER).dropDuplicates(["id"]), "similar_members")
    roots = components(similar_links(members, order, percent))
    return spread_join(sets.select("doc_id", "text_hash", "n", "id"), roots.toDF("id", "root"), "id").select(
        "doc_id", "text_hash", "n", F.when(F.col("n") > 0, F.coalesce("root", "id")).alias("component"))


def _stored_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``similar_groups``, stored; the tables made on the way, larger than the texts, are removed."""
    with passing_tables(docs.sparkSession):
        return write_parquet(similar_groups(docs, size, percent), new_output_dir(docs.sparkSession, "near_copies"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the smallest id that links of 90 % equal 3-word n-grams reach."""
    grouped = _stored_groups(spark.read.parquet(table_path(folder, "documents")), 3, 90)
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first"))
    return spread_join(grouped, first, "component").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest id (null first).

    Documents without words all stay.  Rows of equal id and text are one document.
    """
    grouped = _stored_groups(docs, size, percent)
    key = F.struct("doc_id", "text_hash").alias("key")
    kept = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min(key).alias("key")).select("key.*") \
        .union(grouped.where("component IS NULL").select("doc_id", "text_hash").distinct()).toDF("_d", "_h")
    hashed = docs.withColumn("_text", F.xxhash64(F.col("text").cast("string")))
    return hashed.join(kept, F.col("doc_id").cast("bigint").eqNullSafe(F.col("_d")) & (F.col("_text") == F.col("_h")), "left_semi") \
        .dropDuplicates(["doc_id", "_text"]).select(*docs.columns)

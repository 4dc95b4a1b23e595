"""Word sequences that occur more often than their parts suggest, for each language.

The counts are weighted acyclic automata: states are word sequences, arcs are words, and
a state's weight is how often its sequence occurs.  Each task builds one from its sorted
sequences, as arrays.  The tasks' automata are united by ranges of beginnings, which adds
up their weights.  To look up a sequence's parts is to join it with the automaton's states.

A sequence is only as common as its rarest part.  So words are counted first, then pairs of
common words, then longer sequences of common pairs.  What is common is told to tasks by a
bitmap of fixed size, which may let some rare ones pass; the exact counts drop them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import text_slices
from cohortlens.llm.words import byte_values, mixed, split_words
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

#: Occurrences of a phrase, words in it, and phrases reported for each language.
LEAST_COUNT, MOST_WORDS, REPORTED = 30, 4, 2000
#: A phrase is dropped if a longer one around it has this percentage of its occurrences.
COVERED = 80
_PHRASE_ENDS = list(b".,;:!?\n\x0b\x0c\r")
_WORDS = byte_values({0x20, 0x09, *_PHRASE_ENDS})
_ENDS = np.isin(np.arange(256), _PHRASE_ENDS)
#: Bits of a place in the bitmap of what is common: 16 MB.
_PLACE_BITS = 27
#: States that a task holds before it passes them on.
_HELD = 3_000_000
_STEPS = [f"w{i}" for i in range(MOST_WORDS)]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))


def _coded(rows: pa.RecordBatch):
    """The words, a code for each that differs between languages, and the number of the run of words it stands in."""
    words = split_words(rows["text"], _WORDS)
    langs = rows["lang"].dictionary_encode()
    names = split_words(pa.array([f"x{x}".encode().hex() for x in langs.dictionary.to_pylist()], pa.string())).codes
    doc = np.repeat(np.arange(len(rows)), np.diff(words.bounds))
    run = np.cumsum(_ENDS[words.data])[words.starts] + doc if len(doc) else doc
    return words, mixed(words.codes + names[langs.indices.to_numpy()][doc]), run, doc


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``code`` and how often it occurs, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words, codes, _, doc = _coded(rows)
                codes, first, n = np.unique(codes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([rows["lang"].take(pa.array(doc[first])), words.texts(first), pa.array(codes.view(np.int64)), pa.array(n)],
                                                 names=["lang", "word", "code", "n"])

    return _texts(docs).mapInArrow(run, "lang string, word string, code long, n long").groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def _state(words: list[np.ndarray]) -> np.ndarray:
    """A code for each sequence, given its first words, second words and so on."""
    return reduce(lambda state, word: mixed(state * np.uint64(3) + word), words)


def _common_places(states: DataFrame) -> np.ndarray:
    """A bitmap of the common states' codes (long ``code``)."""
    place = F.shiftrightunsigned("code", 64 - _PLACE_BITS)
    found = states.groupBy((place / 64).cast("int").alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned(code, {64 - _PLACE_BITS}) % 64)))").alias("bits")) \
        .toArrow()  # 2 ** 21 rows at most
    bitmap = np.zeros(1 << _PLACE_BITS - 6, np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _is_common(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = codes >> np.uint64(64 - _PLACE_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _united(states: np.ndarray) -> np.ndarray:
    """An automaton of ``states`` (words, then the weight, a row each), sorted, with the weights of equal ones added up."""
    states = states[:, np.lexsort(states[-2::-1])]
    first = np.flatnonzero(np.concatenate([[True], (states[:-1, 1:] != states[:-1, :-1]).any(axis=0)])) if states.shape[1] else np.zeros(0, np.int64)
    out = states[:, first]
    if len(first):
        out[-1] = np.add.reduceat(states[-1], first)
    return out


def _sequences(codes: np.ndarray, run: np.ndarray, bitmap: np.ndarray, least: int, most: int) -> np.ndarray:
    """From each word on, the longest sequence of up to ``most`` words whose parts of ``least`` - 1 words are all common."""
    n, part = len(codes), least - 1
    common = np.zeros(n + most, bool)
    if n >= part:
        common[:n - part + 1] = _is_common(bitmap, _state([codes[i:n - part + 1 + i] for i in range(part)])) & (run[part - 1:] == run[:n - part + 1])
    run, padded = np.concatenate([run, np.full(most, -1)]), np.concatenate([codes, np.zeros(most, np.uint64)])
    size, going = np.full(n, part), common[:n].copy()
    for i in range(1, most - part + 1):
        going &= common[i:n + i] & (run[i + part - 1:n + i + part - 1] == run[:n])
        size += going
    own = np.flatnonzero(size >= least)
    return np.stack([*[np.where(size[own] > i, padded[own + i], 0) for i in range(most)], np.ones(len(own), np.uint64)]).astype(np.uint64)


def count_sequences(docs: DataFrame, bitmap: np.ndarray, least: int, most: int, count: int) -> DataFrame:
    """The words' codes (``w0`` ..., 0 after the last) and number ``n`` of sequences of ``least`` to ``most`` words that occur ``count`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    steps = _STEPS[:most]
    schema = ", ".join(f"{x} long" for x in [*steps, "n"])

    def emit(states: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in states], names=[*steps, "n"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((most + 1, 0), np.uint64)]
        for batch in batches:
            for rows in text_slices(batch):
                _, codes, run, _ = _coded(rows)
                held.append(_united(_sequences(codes, run, shared.value, least, most)))
                if sum(x.shape[1] for x in held) > _HELD:
                    held = [_united(np.concatenate(held, axis=1))]
                    if held[0].shape[1] > _HELD / 2:
                        yield emit(held.pop())
        if held:
            yield emit(_united(np.concatenate(held, axis=1)))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((most + 1, 0), np.uint64)
        for batch in batches:
            states = np.concatenate([rest, np.stack([x.to_numpy().view(np.uint64) for x in batch.columns])], axis=1)
            change = np.flatnonzero((states[:least, 1:] != states[:least, :-1]).any(axis=0))
            cut = int(change[-1]) + 1 if len(change) else 0  # the last beginning may go on in the next batch
            rest = _united(states[:, cut:])
            yield weighed(states[:, :cut])
        yield weighed(rest)

    def weighed(states: np.ndarray) -> pa.RecordBatch:
        """Each state's weight: that of all sequences which begin with it."""
        out = [states[:, :0]]
        for size in range(least, most + 1):
            own = states[:, states[size - 1] != 0].copy()
            own[size:most] = 0
            out.append(_united(own))
        found = np.concatenate(out, axis=1)
        return emit(found[:, found[-1] >= count])

    return _texts(docs).mapInArrow(build, schema).repartition(*steps[:least]).sortWithinPartitions(*steps[:least]).mapInArrow(unite, schema)


def _with_codes(sequences: DataFrame) -> DataFrame:
    """``code`` of each pair of words, as tasks compute it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_state([x.to_numpy().view(np.uint64) for x in batch.columns]).view(np.int64))], names=["code"])

    return sequences.select("w0", "w1").mapInArrow(run, "code long")


def count_phrases(docs: DataFrame, words: DataFrame, count: int = LEAST_COUNT) -> DataFrame:
    """``path`` (the words' codes) and ``n`` of all sequences of 1 to ``MOST_WORDS`` words that occur ``count`` times; ``words`` is that of ``count_words``."""
    common = words.where(F.col("n") >= count)
    pairs = materialize(count_sequences(docs, _common_places(common), 2, 2, count), "common_pairs")
    longer = count_sequences(docs, _common_places(_with_codes(pairs)), 3, MOST_WORDS, count)
    paths = [t.select(F.filter(F.array(*[c for c in t.columns if c != "n"]), lambda w: w != 0).alias("path"), "n") for t in (pairs, longer)]
    return materialize(common.select(F.array("code").alias("path"), "n").union(paths[0]).union(paths[1]), "phrase_counts")


def collocations(docs: DataFrame, count: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The best phrases of each ``lang`` (null: ``und``): ``rank``, ``phrase``, its count ``a``, its parts' counts ``l`` and ``r``, all words ``n`` and ``score``.

    Words are runs without space or tab, with A-Z as a-z; no phrase reaches over ``.,;:!?`` or a line's
    end.  A phrase of two or more words is cut in two where 2000000 * a / (l + r) is least, which is its score.
    It is left out if a longer phrase around it has ``COVERED`` % of its occurrences.  Equal scores
    go by count, then by phrase.  Null and empty texts have no words; repeated rows count again.
    """
    words = materialize(count_words(docs), "word_counts")
    counts = count_phrases(docs, words, count)
    phrases = counts.where(F.size("path") > 1)
    inner = F.expr("flatten(transform(sequence(2, size(path) - 1), s -> transform(sequence(1, size(path) - s + 1), i -> slice(path, i, s))))")
    around = phrases.where(F.size("path") > 2).select(F.explode(inner).alias("path"), "n").groupBy("path").agg(F.max("n").alias("longer"))
    wide = "cast({} as decimal(20,0))".format
    alone = phrases.join(around, "path", "left").where(f"longer IS NULL OR 100 * {wide('longer')} < {COVERED} * {wide('n')}")
    cut = alone.select("path", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(path) - 1)")).alias("k"))
    parts = cut.join(counts.select(F.col("path").alias("first"), F.col("n").alias("l")), F.expr("slice(path, 1, k) = first")) \
        .join(counts.select(F.col("path").alias("rest"), F.col("n").alias("r")), F.expr("slice(path, k + 1, size(path)) = rest"))
    score = F.expr(f"2000000 * {wide('a')} div ({wide('l')} + {wide('r')})").cast("bigint")
    scored = parts.groupBy("path", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    named = scored.select("*", F.posexplode("path").alias("i", "code")).join(words.where(F.col("n") >= count).select("code", "lang", "word"), "code") \
        .groupBy("path", "a", "cut", "lang").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language among all documents in ``folder``."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))

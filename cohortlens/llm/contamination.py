"""Find benchmark passages in documents with one Aho-Corasick automaton.

Texts become runs of word numbers, one character for each word, so the automaton steps
once for each word and matches keep the words' places in the original text.  Its
patterns are the windows of ``WINDOW`` consecutive words of each benchmark item; an
item of fewer words is one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import add_columns, documents, filtered
from cohortlens.llm.words import PLAIN, split_words
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

WINDOW = 13
#: Words that one automaton holds; a larger benchmark takes several, one after the other.
BLOCK_WORDS = 500_000
_FIRST_CHARACTER = 0x10000  # beyond the surrogates
_OTHER = 0xFFFF  # any word that no item has


def _as_characters(codes: np.ndarray, vocabulary: np.ndarray) -> str:
    place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == codes, place + _FIRST_CHARACTER, _OTHER).astype("<u4").tobytes().decode("utf-32-le")


class Passages:
    """The automaton of some items and what it finds in texts."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        import ahocorasick

        self.vocabulary = np.unique(np.concatenate([codes for _, codes in items]))
        self.window, of_window = window, {}
        for item, codes in items:
            text = _as_characters(codes, self.vocabulary)
            for i in range(max(1, len(text) - window + 1)):
                of_window.setdefault(text[i:i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for text, found in of_window.items():
            self.automaton.add_word(text, (len(text), sorted(found)))
        self.automaton.make_automaton()

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in a window's occurrence, and the items found in each text."""
        text, limit = _as_characters(codes, self.vocabulary), bounds.tolist()
        step, items, doc = np.zeros(len(codes) + 1, np.int64), {}, 0
        for last, (size, found) in self.automaton.iter(text):
            while last >= limit[doc + 1]:
                doc += 1
            if last - size + 1 >= limit[doc]:  # not across two texts
                step[last - size + 1] += 1
                step[last + 1] -= 1
                items.setdefault(doc, set()).update(found)
        return np.cumsum(step[:-1]) > 0, items


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items' words in blocks of about ``most`` words, so that the size of each is bounded."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").distinct()
    for row in rows.toLocalIterator():
        codes = split_words(pa.array([row.text], pa.string()), PLAIN).codes
        if not len(codes):
            continue
        block, size = [*block, (row.id, codes)], size + len(codes)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with what each text shares with the items of ``benchmark`` (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z.  Adds
    ``n_words``, ``hits`` (byte ranges [start, end) of the UTF-8 text that lie in occurring
    windows, in order) and ``items`` (their ids as text, sorted).  A null or empty text,
    or an empty benchmark, gives no hits; items without a word are never found; a null
    item_id counts as an empty one; repeated items count once.
    """
    context = docs.sparkSession.sparkContext
    schema = "n_words long, hits array<struct<start: long, end: long>>, items array<string>"

    def scan(shared, again: bool):
        def compute(rows: pa.RecordBatch) -> list:
            words = split_words(rows["text"], PLAIN)
            hit, items = shared.value.find(words.codes, words.bounds) if shared else (np.zeros(len(words.codes), bool), {})
            spans, found = [[] for _ in range(len(rows))], [sorted(items.get(d, ())) for d in range(len(rows))]
            for d in items:
                own = slice(words.bounds[d], words.bounds[d + 1])
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[own], [0]])))
                for a, b in edges.reshape(-1, 2).tolist():
                    spans[d].append({"start": int(words.starts[own][a] - words.offsets[d]), "end": int(words.ends[own][b - 1] - words.offsets[d])})
            if again:
                spans = [_merged(a + b) for a, b in zip(rows["hits"].to_pylist(), spans)]
                found = [sorted({*a, *b}) for a, b in zip(rows["items"].to_pylist(), found)]
            return [pa.array(np.diff(words.bounds), pa.int64()), spans, found]
        return compute

    marked = None
    for block in _blocks(benchmark, block_words):
        shared = context.broadcast(Passages(block, window))
        # Each block's result is stored before the next one, so that a worker holds one automaton at a time.
        marked = add_columns(docs if marked is None else materialize(marked, "passages"), scan(shared, marked is not None), schema)
    return add_columns(docs, scan(None, False), schema) if marked is None else marked


def _merged(spans: list[dict]) -> list[dict]:
    """Ranges as their union."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def count_hits(marked: DataFrame) -> DataFrame:
    """Add ``n_hit``, the words of ``text`` in its ``hits``, and ``contaminated``: they are 5 % of the words at least."""
    def compute(rows: pa.RecordBatch) -> list:
        counts = []
        for text, spans in zip(rows["text"], rows["hits"].to_pylist()):
            data = text.as_buffer().to_pybytes() if spans else b""
            parts = [data[s["start"]:s["end"]].decode() for s in spans]
            counts.append(len(split_words(pa.array(parts, pa.string()), PLAIN).codes) if parts else 0)
        n = np.array(counts, np.int64)
        return [pa.array(n), pa.array((n > 0) & (20 * n >= rows["n_words"].to_numpy()))]

    return add_columns(marked, compute, "n_hit long, contaminated boolean")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, words in benchmark passages, items found, and whether it is contaminated.

    ``items_sha256`` is the hash of the found items' ids, sorted as text and joined by commas.
    """
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    marked = count_hits(mark_passages(documents(spark.read.parquet(table_path(folder, "documents"))), benchmark))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents."""
    return filtered(docs, lambda d: count_hits(mark_passages(d, benchmark)).where("NOT contaminated"))

"""Group words with their spelling variants: words that differ by one letter.

Each word gives two disjoint chunks, its halves.  One edit leaves one of them whole, and in the
other word that half lies where it was or one place further.  So the other word is indexed by
its grams at those places, for words as long as itself and one letter shorter.  What
surrounds the shared chunk again differs by one edit only, so its own halves narrow
the join down before the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import text_slices
from cohortlens.llm.words import SPACED, latin_letters, split_words
from cohortlens.session import materialize

#: Letters and occurrences that a word has at least.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: Times that a word must be more common than another to count as its right spelling.
MORE_COMMON = 10


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in ``text``, with A-Z as a-z.

    Null, empty and blank texts have none; repeated rows count again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows["text"], SPACED, latin_letters)
                long = np.flatnonzero(words.ends - words.starts >= letters)  # bytes, so some are still too short
                _, first, n = np.unique(words.codes[long], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([words.texts(long[first]), pa.array(n)], names=["word", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long") \
        .where(F.length("word") >= letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def _keys(length: Column, shift: int) -> Column:
    """What a word is joined by as, or with, a word of ``length`` letters; itself it has ``shift`` more."""
    half = (length / 2).cast("int")

    def part(start: Column, size: Column) -> Column:
        return F.substring(F.col("word"), start + 1, size)

    def keys(name: int, chunk: Column, start: Column, size: Column) -> list[Column]:
        """Keys of a whole chunk with each half of what is left, ``size`` letters in the shorter word from ``start`` on."""
        near = (size / 2).cast("int")
        return [F.xxhash64(length, F.lit(name), chunk, part(start, near)),
                F.xxhash64(length, F.lit(name + 1), chunk, part(start + near + shift, size - near))]

    return F.array(*keys(0, part(F.lit(0), half), half, length - half),
                   *keys(2, part(half + shift, length - half), F.lit(0), half))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by one inserted, deleted or replaced letter, once each, with ``a_n`` and ``b_n``."""
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_keys(length, 0)).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.concat(_keys(length, 0), _keys(length - 1, 1))).alias("key"))
    one_longer = F.length("b") > F.length("a")
    return chunks.join(grams, "key").where((one_longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)) \
        .select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(words: DataFrame, more_common: int = MORE_COMMON) -> DataFrame:
    """For each of ``words`` (word, n): ``form``, its right spelling, ``root``, and its number of near words.

    The form is the most common near word (of several, the first in the order of their characters), if it is
    ``more_common`` times as common.  The root is reached by going from form to form; a word without a form is its own.
    """
    words = materialize(words.select("word", F.col("n").cast("bigint").alias("n")), "words")
    pairs = materialize(near_words(words), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")) \
        .union(pairs.select("b", "a", "a_n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("right", -F.col("best.n") >= more_common * F.col("n"))
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                     F.when(F.col("right"), F.col("best.near")).alias("form"), F.when(F.col("right"), -F.col("best.n")).alias("form_n")), "spellings")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts grow with each step, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

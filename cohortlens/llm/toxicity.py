"""Toxic documents by multiple-instance learning: sentences are scored, only documents are labelled.

A sentence's chance of being toxic is a logistic function of its words' weights; a word
also counts by its first letters, since insults are inflected.  A document is toxic if one of its sentences is: the chances combine by noisy-or,
1 - (1 - p1)(1 - p2)...  The weights are fitted to documents' labels through that
rule, so the same scores then tell which sentences offend.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import add_columns, documents, filtered, text_slices
from cohortlens.llm.words import PLAIN, Words, split_words
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

#: Labelled rows of each class that the fit reads at most.
FIT_ROWS = 3_000
#: Bytes of text that the fit reads of each class; a last text may go beyond.
FIT_BYTES = 32_000_000
#: Fewest fitted documents with a word for it to get a weight.
LEAST_DOCUMENTS = 3
#: How much more common a word is in toxic documents than in others to get a weight.
MORE_TOXIC = 1.5
#: Share of clean documents that are labelled toxic all the same, for reasons that no word shows.
STRAY = 0.05
#: What a unit of weight costs, in labelled toxic documents.
PRICE = 0.15
THRESHOLD = 0.7
#: Bytes of the word beginnings that get weights of their own.
BEGINNINGS = (4, 6)
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Model(NamedTuple):
    codes: np.ndarray  # words and beginnings with a weight, ascending
    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> np.ndarray:
    """The place of each sentence's first word; a sentence never spans two texts."""
    if not len(words.codes):
        return np.zeros(0, np.int64)
    number = np.cumsum(_SENTENCE_ENDS[words.data])[words.starts]
    begins = np.concatenate([[True], number[1:] != number[:-1]])
    begins[words.bounds[:-1][words.bounds[:-1] < len(words.codes)]] = True
    return np.flatnonzero(begins)


def _features(words: Words) -> np.ndarray:
    """32-bit codes of each word and its beginnings, a row for each word."""
    return np.stack([words.codes, *map(words.beginnings, BEGINNINGS)], axis=1).astype(np.uint32)


def _weights_of(codes: np.ndarray, model: Model) -> np.ndarray:
    if not len(model.codes):
        return np.zeros(len(codes))
    place = np.minimum(np.searchsorted(model.codes, codes), len(model.codes) - 1)
    return np.where(model.codes[place] == codes, model.weights[place], 0.0).sum(axis=1)


def _suspicious(sample: DataFrame) -> np.ndarray:
    """The features of several documents that are ``MORE_TOXIC`` times as common in toxic ones as in others."""
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def count(batches):
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows["text"], PLAIN)
                kinds = 1 + len(BEGINNINGS)
                doc = np.repeat(np.arange(len(rows)), np.diff(words.bounds) * kinds)
                pairs = np.unique(_features(words).reshape(-1).astype(np.uint64) << np.uint64(32) | doc.astype(np.uint64))
                toxic = rows["toxic"].to_numpy()[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)]
                codes, place = np.unique(pairs >> np.uint64(32), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *(pa.array(np.bincount(place[toxic == k], minlength=len(codes))) for k in (0, 1))],
                                                 names=["code", "clean", "toxic"])

    found = sample.select("text", "toxic").mapInArrow(count, "code long, clean long, toxic long").groupBy("code") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .where((F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") * totals.get(0, 0) >= MORE_TOXIC * totals.get(1, 0) * F.col("clean")))
    return np.sort(found.select("code").toArrow()["code"].to_numpy()).astype(np.uint32)


def fit(labelled: DataFrame, rounds: int = 200, rate: float = 0.1) -> Model:
    """Fit to ``labelled`` (text, toxic 0 or 1, weight), a stored table of bounded size.

    Words can only add suspicion, so harmless ones don't hide an insult.  Only the places of
    words that are more common in toxic documents go to the driver.

    ``weight`` is how many documents a row stands for.  Without rows of both classes
    every sentence gets a chance near 0.
    """
    sample = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), F.col("weight").cast("double").alias("weight"))
    codes = _suspicious(sample)
    shared = sample.sparkSession.sparkContext.broadcast(codes)

    def places(batches):
        for batch in batches:
            for rows in text_slices(batch):
                words, known = split_words(rows["text"], PLAIN), shared.value
                begins, features = _sentences(words), _features(words)
                sentence = np.searchsorted(begins, np.arange(len(words.codes)), "right") - 1
                place = np.searchsorted(known, features)
                word, kind = np.nonzero(known[np.minimum(place, len(known) - 1)] == features if len(known) else np.zeros(features.shape, bool))
                first = np.searchsorted(begins, words.bounds)  # sentences before each document
                cuts = np.searchsorted(word, words.bounds)
                own = sentence[word] - np.repeat(first[:-1], np.diff(cuts))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32())) for x in (place[word, kind], own)]
                yield pa.RecordBatch.from_arrays([rows["toxic"], rows["weight"], pa.array(np.diff(first), pa.int32()), *lists],
                                                 names=["toxic", "weight", "sentences", "words", "places"])

    rows = sample.mapInArrow(places, "toxic int, weight double, sentences int, words array<int>, places array<int>").where("sentences > 0").toArrow().combine_chunks()
    label = rows["toxic"].to_numpy()
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(0, np.uint32), np.zeros(0), -20.0)
    share = rows["weight"].to_numpy() / rows["weight"].to_numpy().sum()
    sentences = rows["sentences"].to_numpy().astype(np.int64)
    doc_of = np.repeat(np.arange(len(label)), sentences)
    lengths = pc.list_value_length(rows["words"]).to_numpy()
    word = pc.list_flatten(rows["words"]).to_numpy()
    sentence = pc.list_flatten(rows["places"]).to_numpy() + np.repeat(np.cumsum(sentences) - sentences, lengths)

    # Adam over weights and bias with all rows in each round; a word's weight is 0 unless several documents call for it.
    x, mean, square = np.zeros(len(codes) + 1), 0.0, 0.0
    x[-1], price = -6.0, PRICE * share[label == 1].max()
    for t in range(1, rounds + 1):
        z = x[-1] + np.bincount(sentence, x[word], len(doc_of))
        clean = np.exp(-np.bincount(doc_of, np.logaddexp(0, z), len(label)))  # the chance that no sentence is toxic
        pull = np.where(label == 1, -(1 - STRAY) * clean / (1 - (1 - STRAY) * clean), 1.0) * share
        slope = pull[doc_of] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.append(np.bincount(word, slope[sentence], len(codes)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        step = rate / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-9)
        x -= step * mean / (1 - 0.9 ** t)
        x[:-1] = np.maximum(0, x[:-1] - step[:-1] * price)
    used = x[:-1] > 0
    return Model(codes[used], x[:-1][used], float(x[-1]))


def bounded_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, size: int = FIT_BYTES) -> DataFrame:
    """Up to ``rows`` labelled texts and about ``size`` bytes of each class, in order of their ids' hashes, with the weight of each.

    Of several texts with one id, the first in order counts.
    """
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)").distinct()
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = labels.limit(0).withColumn("weight", F.lit(1.0))
    for toxic, total in sorted(totals.items()):
        chosen = chosen.union(labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
                              .withColumn("weight", F.lit(total / min(rows, total))))
    texts = materialize(documents(docs).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic", "weight").agg(F.min("text").alias("text")), "toxic_texts")
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")  # a few thousand rows without their texts
    within = texts.select("doc_id", "toxic", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")) \
        .withColumn("before", F.sum("size").over(order) - F.col("size")).where(F.col("before") < size) \
        .withColumn("used", F.count("*").over(Window.partitionBy("toxic")))
    found = texts.groupBy("toxic").agg(F.count("*").alias("found"))
    return texts.join(F.broadcast(within.select("doc_id", "toxic", "used")), ["doc_id", "toxic"]).join(F.broadcast(found), "toxic") \
        .select("text", "toxic", (F.col("weight") * F.col("found") / F.col("used")).alias("weight"))


def score(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """Add ``score``, a text's chance of being toxic, and ``offending``, its sentences with a chance from ``least``.

    Each is a byte range [start, end) of the UTF-8 text with its own score.  A text
    without words scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.RecordBatch) -> list:
        words, own = split_words(rows["text"], PLAIN), shared.value
        begins = _sentences(words)
        if not len(begins):
            return [pa.array(np.zeros(len(rows))), [[] for _ in range(len(rows))]]
        z = own.bias + np.add.reduceat(_weights_of(_features(words), own), begins)
        sums = np.concatenate([[0], np.cumsum(np.logaddexp(0, z))])
        place = np.searchsorted(begins, words.bounds)
        found = [[] for _ in range(len(rows))]
        last = np.append(begins[1:], len(words.codes)) - 1
        for s in np.flatnonzero(z >= np.log(least / (1 - least))).tolist():
            d = int(np.searchsorted(words.bounds, begins[s], side="right")) - 1
            found[d].append({"start": int(words.starts[begins[s]] - words.offsets[d]), "end": int(words.ends[last[s]] - words.offsets[d]),
                             "score": float(1 / (1 + np.exp(-z[s])))})
        return [pa.array(-np.expm1(-np.maximum(0, sums[place[1:]] - sums[place[:-1]]))), found]

    return add_columns(docs, compute, "score double, offending array<struct<start: long, end: long, score: double>>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from the fit, to measure it: one in three, by the id's CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(spark: SparkSession, folder: str) -> Model:
    """The model of the labels in ``folder`` that aren't held out."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    return fit(bounded_sample(spark.read.parquet(table_path(folder, "documents")), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and prediction, and the sentences that offend."""
    docs = documents(spark.read.parquet(table_path(folder, "documents")))
    return score(docs, fit_on_labels(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return filtered(docs, lambda d: score(d, model).where(F.col("score") < threshold))

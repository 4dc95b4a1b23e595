"""Pack documents into training sequences so that neighbours are about similar things.

A document's token ids are hashed to a vector, projected to a few dimensions and
placed on a Hilbert curve, which keeps near points near.  Documents follow each other
along the curve as one run of ids, which is cut every ``length`` ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrow_tasks import documents, text_slices
from cohortlens.llm.tokens import as_binary, encoder, read_vocabulary
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path

LENGTH = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 4
BITS = 15  # of each dimension; together they fit into a long
_HASHED = 256


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with non-negative integer coordinates below 2**bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # From coordinates to the transposed index, bit by bit from the highest (Skilling, 2004).
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(flip, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def cuts(total: int, length: int) -> list[int]:
    """Where the last, shorter part of ``total`` ids is cut, so that each of its sequences is a power of two."""
    at, out = total - total % length, []
    for b in reversed(range(length.bit_length())):
        if (total % length) >> b & 1:
            out.append(at)
            at += 1 << b
    return [*out, total]


def _encoded(docs: DataFrame, vocabulary: str | None, end: int) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian, unsigned, 32 bits), their number ``n``, a unique ``row`` and the place ``v0``..."""
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, random = encoder(content.value).encode, np.random.default_rng(11)
        slot, axes = random.integers(0, _HASHED, 1 << 16), random.standard_normal((_HASHED, DIMENSIONS))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, most=1 << 18):
                ids, sizes = encode(part["text"], end)
                at = np.repeat(np.arange(len(sizes)) * _HASHED, sizes) + slot[ids & 0xFFFF]
                hashed = np.sqrt(np.bincount(at, minlength=len(sizes) * _HASHED).reshape(len(sizes), _HASHED))
                points = hashed / np.linalg.norm(hashed, axis=1, keepdims=True) @ axes
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.arange(row, row + len(sizes))), pa.array(sizes), as_binary(ids, sizes), *map(pa.array, points.T)],
                    names=["doc_id", "row", "n", "ids", *names])
                row += len(sizes)

    schema = "doc_id long, row long, n long, ids binary, " + ", ".join(f"{v} double" for v in names)
    return materialize(documents(docs).mapInArrow(run, schema), "packing_ids")


def _placed(encoded: DataFrame) -> tuple[DataFrame, int]:
    """For each ``row`` the number of ids before it along the curve, and the number of all ids."""
    names = [f"v{i}" for i in range(DIMENSIONS)]
    spread = encoded.agg(*[F.avg(v).alias(f"{v}_mean") for v in names], *[F.stddev_pop(v).alias(f"{v}_sd") for v in names]).first()
    middle = np.array([spread[f"{v}_mean"] or 0.0 for v in names])
    width = np.array([spread[f"{v}_sd"] or 1.0 for v in names])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = (np.stack([b[v].to_numpy() for v in names], axis=1) - middle) / width  # 4 deviations either way
            grid = np.clip((at + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(hilbert_keys(grid)), b["row"], b["n"]], names=["key", "row", "n"])

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for b in batches:
            sums = np.cumsum(b["n"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), part)), b["row"], b["n"], pa.array(before + sums - b["n"].to_numpy())],
                                             names=["part", "row", "n", "before"])
            before += int(sums[-1]) if len(sums) else 0

    ordered = encoded.select("row", "n", *names).mapInArrow(keys, "key long, row long, n long") \
        .repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    placed = materialize(ordered.select("row", "n").mapInArrow(running, "part long, row long, n long, before long"), "packing_order")
    sums = placed.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # a row for each sorted partition
    starts = np.cumsum([0, *(r.n for r in sums)]).tolist()
    parts = encoded.sparkSession.createDataFrame([(r.part, s) for r, s in zip(sums, starts)], "part long, first long")
    return placed.join(F.broadcast(parts), "part").select("row", (F.col("first") + F.col("before")).alias("at")), starts[-1]


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut all documents into pieces and give each its place in a sequence of at most ``length`` ids.

    A row for each piece: ``doc_id``, ``start`` in its document, ``length``, ``ids``
    (little-endian, unsigned, 32 bits), ``doc_tokens``, ``sequence_id`` and ``offset``
    there.  Every sequence is full, but for a few at the end whose lengths are powers of
    two; none needs padding.  A null or empty text has only ``end``; documents at the
    same place on the curve, such as copies, follow each other.
    """
    encoded = _encoded(docs, vocabulary, end)
    placed, total = _placed(encoded)
    full, tail = total // length, cuts(total, length)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "ids")):
            out = []
            for doc, at, n, ids in zip(batch["doc_id"].to_pylist(), batch["at"].to_pylist(), batch["n"].to_pylist(), batch["ids"]):
                data, place = ids.as_buffer().to_pybytes(), at
                while place < at + n:
                    if place < full * length:
                        sequence, first, stop = place // length, place - place % length, place - place % length + length
                    else:
                        k = int(np.searchsorted(tail, place, side="right")) - 1
                        sequence, first, stop = full + k, tail[k], tail[k + 1]
                    stop = min(stop, at + n)
                    out.append((doc, place - at, stop - place, data[4 * (place - at):4 * (stop - at)], n, sequence, place - first))
                    place = stop
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names=names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if x == "ids" else pa.int64() for x in names]
    return encoded.select("doc_id", "row", "n", "ids").join(placed, "row").select("doc_id", "at", "n", "ids") \
        .mapInArrow(pieces, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document in ``folder`` lies in the packed sequences, with its ids' CRC-32."""
    return with_checksums(pack(spark.read.parquet(table_path(folder, "documents"))))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

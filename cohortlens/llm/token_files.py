"""Token-id files: a corpus as one long run of ids, in order of document id.

A file is a run of segments.  Each begins with five 64-bit integers (documents, ids,
words, blocks, escapes) and goes on with the documents' ids, whether each has one,
their numbers of token ids, the Simple-8b words, the blocks' ends and the escapes.
Everything is little-endian.  The table ``manifest`` beside the files lists those that
hold the corpus, in order; what a lost task has left behind is not in it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import simple8b
from cohortlens.llm.arrow_tasks import documents, text_slices
from cohortlens.llm.tokens import as_binary, encoder, read_vocabulary
from cohortlens.session import new_output_dir, write_parquet
from cohortlens.sources.tables import table_path

END_OF_DOCUMENT = 2


def _segment(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    coded = simple8b.encode(ids)
    head = np.array([len(doc_ids), len(ids), len(coded.words), len(coded.block_ends), len(coded.escapes)], "<i8")
    known = np.asarray(doc_ids.is_valid().to_numpy(zero_copy_only=False), "<i8")
    return b"".join(x.tobytes() for x in (
        head, doc_ids.fill_null(0).to_numpy().astype("<i8"), known, lengths.astype("<i8"), coded.words.astype("<u8"),
        coded.block_ends.astype("<i8"), coded.escapes.astype("<u8")))


def read_segments(path: str) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Each segment's document ids, numbers of token ids, and token ids."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as file:
        while head := file.read(40):
            docs, n, words, blocks, escapes = np.frombuffer(head, "<i8").tolist()
            doc_ids, known, lengths = np.frombuffer(file.read(24 * docs), "<i8").reshape(3, docs)
            coded = simple8b.Coded(np.frombuffer(file.read(8 * words), "<u8"), np.frombuffer(file.read(8 * blocks), "<i8"),
                                   np.frombuffer(file.read(8 * escapes), "<u8"))
            yield [x if k else None for x, k in zip(doc_ids.tolist(), known)], lengths, simple8b.decode(coded, n)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None,
                      end: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode every text, append ``end`` to each, write files to ``folder`` and return their manifest.

    Ids of documents ascend over the files, null first; rows that share an id are in order of
    their texts' hashes.  A null or empty text has only ``end``.  An empty table gives
    an empty manifest.  ``folder`` is new and all executors reach it.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value).encode
        part = TaskContext.get().partitionId()
        path, file, n_docs, n_ids = f"{folder}/files/ids-{part:06d}-{uuid.uuid4().hex}.s8b", None, 0, 0
        for batch in batches:
            for rows in text_slices(batch):
                if file is None:
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    file = store.open_output_stream(name)
                ids, lengths = encode(rows["text"], end)
                file.write(_segment(rows["doc_id"], lengths, ids))
                n_docs, n_ids = n_docs + len(lengths), n_ids + len(ids)
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = documents(docs).withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie") \
        .sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    return write_parquet(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document in the files: ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()  # a row for each file
    starts = np.cumsum([0, *(r.n_ids for r in manifest)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                for doc_ids, lengths, ids in read_segments(path):
                    ends = np.cumsum(lengths)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths),
                        as_binary(ids, lengths)],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    files = spark.createDataFrame([(r.path, s) for r, s in zip(manifest, starts)], "path string, start long")
    return files.repartition(max(1, len(manifest))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_id_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token-id files of all documents in ``folder`` and sum up what they hold.

    For each document: where its ids start in the whole run, how many there are, and
    their CRC-32.
    """
    out = new_output_dir(spark, "token_ids")
    write_token_files(spark.read.parquet(table_path(folder, "documents")), out)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = pa.array([zlib.crc32(x.as_buffer()) for x in b["ids"]], pa.int64())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["start"], b["n_tokens"], sums],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, out).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Helpers for Arrow-batched work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text handled at a time in one task; a longer document is handled alone.
SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with at most ``most`` bytes of ``column``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
    first = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if first < batch.num_rows:
        yield batch.slice(first)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """Add the columns of ``schema`` (DDL), which ``compute`` returns for each run of rows.

    ``df`` has a string column ``text``.  A column of ``df`` whose name the new ones
    take is replaced, whatever its case.
    """
    new = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    target = to_arrow_schema(T.StructType(kept + new.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                columns = [part[f.name] for f in kept] + list(compute(part))
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, T.StructType(kept + new.fields))


def documents(df: DataFrame) -> DataFrame:
    """The id and text of ``df``: other columns are left out, whatever their names."""
    return df.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def filtered(docs: DataFrame, keep: Callable[[DataFrame], DataFrame], needed: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """The rows that ``keep`` leaves, with all columns of ``docs`` unchanged, also those named like columns that it adds."""
    names = [c if c in needed else f"_column{i}" for i, c in enumerate(docs.columns)]
    return keep(docs.toDF(*names)).select(*names).toDF(*docs.columns)

"""Session helpers: building a session and finding the shared work folder.

Jobs that must write (feature tables, models, exports) or cut lineage put their
output under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
That folder is read from the session; the library never invents a machine-local
location on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "cohortlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder path under the shared root for one run's output."""
    return f"{shared_root(spark)}/cohortlens/{name}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later actions start from
    the stored files instead of recomputing the plan, and a lost executor only
    costs the re-read of some files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Persist ``df`` as a table in the shared folder and return it read back."""
    path = new_output_dir(df.sparkSession, name)
    if (made := _passing.get()) is not None:
        made.append(path)
    return write_parquet(df, path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` makes inside the block when it ends.

    A result that is needed later is stored inside the block with ``write_parquet``,
    which keeps it.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

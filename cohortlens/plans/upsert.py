"""Maintain a written feature table by merging in new batches of clicks and submissions.

The store keeps, besides the feature table, the mergeable partial aggregates the
features come from: early clicks per (enrolment, day) and early weighted-score
and weight sums and fail flag per enrolment.  All three are split into buckets by a
hash of the enrolment.  Merging a batch

1. skips the batch if its id is already in the store's ledger;
2. aggregates the batch's early rows into the same partial form and stores them;
3. writes the buckets that the batch touches anew, with old and new partials combined;
4. recomputes the feature rows of touched enrolments from enrolment attributes and the
   written partials, and copies the other rows of these buckets unchanged;
5. appends the batch to the ledger, which names the current version of each bucket.

A version is written before the ledger names it, so an interrupted merge leaves
the previous version current and the batch can simply be applied again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import ENROLMENT_KEY
from cohortlens.functions.expressions import composite_key, presence_flag, safe_ratio
from cohortlens.operators import features as fops
from cohortlens.session import write_parquet
from cohortlens.sources.tables import read_if_written

LEDGER_SCHEMA = "batch_id string, seq long, version string, bucket int, buckets int"
_KEY_SCHEMA = "id_student bigint, code_module string, code_presentation string"
# Types of the feature table's columns that aren't whole-number codes.
_FEATURE_TYPES = {"enrolment_instance_id": "string", "region": "string", "code_module": "string", "code_presentation": "string",
                  "sum_click": "bigint", "days_clicked": "bigint", "early_weighted_avg_score": "double"}
PARTS = {
    "clicks": f"{_KEY_SCHEMA}, date int, clicks bigint",
    "work": f"{_KEY_SCHEMA}, weighted_sum double, weight double, failed int",
    "features": ", ".join(f"{c} {_FEATURE_TYPES.get(c, 'int')}" for c in fops.FEATURE_COLUMNS) + ", id_student bigint",
}


@dataclass
class FeatureStore:
    """A folder holding versioned buckets of partial aggregates and feature rows, and a batch ledger.

    ``buckets`` is fixed once the store is built: a merge reads and writes whole buckets.
    """
    root: str
    fraction: float = fops.DEFAULT_FRACTION
    pass_mark: float = fops.DEFAULT_PASS_MARK
    buckets: int = 64

    def _ledger(self, spark: SparkSession) -> DataFrame:
        return read_if_written(spark, f"{self.root}/ledger", LEDGER_SCHEMA)

    def applied(self, spark: SparkSession, batch_id: str) -> bool:
        return not self._ledger(spark).where(F.col("batch_id") == batch_id).isEmpty()

    def current(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """Number of the last batch and the version of each bucket."""
        rows = self._ledger(spark).groupBy("bucket").agg(
            F.max(F.struct("seq", "version")).alias("last"), F.max("buckets").alias("buckets")).collect()  # a row for each bucket
        if not rows:
            raise RuntimeError(f"feature store {self.root} holds no version yet")
        if rows[0].buckets != self.buckets:
            raise ValueError(f"feature store {self.root} has {rows[0].buckets} buckets, not {self.buckets}")
        return max(r.last.seq for r in rows), {r.bucket: r.last.version for r in rows if r.bucket is not None}

    def table(self, spark: SparkSession, part: str, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of ``part``, in all buckets or in some; only their files are read."""
        versions = self.current(spark)[1]
        files = [f"{versions[b]}/{b}" for b in (versions if buckets is None else buckets)]
        stored = spark.read.schema(f"{PARTS[part]}, version string, bucket int").parquet(f"{self.root}/{part}")
        return stored.where(F.concat_ws("/", "version", "bucket").isin(files)).drop("version", "bucket")

    def features(self, spark: SparkSession) -> DataFrame:
        """The current feature table, keyed by enrolment (``id_student`` kept for merging)."""
        return self.table(spark, "features")

    def published(self, spark: SparkSession) -> DataFrame:
        """The current feature table in its published 18-column form."""
        return self.features(spark).select(*fops.FEATURE_COLUMNS)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*ENROLMENT_KEY), F.lit(self.buckets)).cast("int")

    def write(self, rows: DataFrame, part: str, version: str) -> DataFrame:
        """Store ``rows`` of ``part`` as ``version`` of their buckets and return them read back."""
        path = f"{self.root}/{part}/version={version}"
        rows.withColumn("bucket", self.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(path)
        return rows.sparkSession.read.schema(PARTS[part]).parquet(path)

    def commit(self, spark: SparkSession, batch_id: str, seq: int, version: str, buckets: list[int]) -> None:
        """Make ``version`` the current one of ``buckets``; a batch that touches none is noted too."""
        rows = [(batch_id, seq, version, b, self.buckets) for b in buckets or [None]]
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")


def _click_partials(clicks: DataFrame, cutoffs: DataFrame) -> DataFrame:
    early = fops.early_clicks(clicks, cutoffs)
    return early.groupBy(*ENROLMENT_KEY, "date").agg(F.sum("sum_click").cast("bigint").alias("clicks"))


def _work_partials(subs: DataFrame, assessments: DataFrame, cutoffs: DataFrame, pass_mark: float) -> DataFrame:
    work = fops.early_work(subs, assessments, cutoffs, pass_mark)
    return work.groupBy(*ENROLMENT_KEY).agg(
        F.sum("weighted_score").alias("weighted_sum"), F.sum("weight").alias("weight"),
        F.max("failed_assessment").cast("int").alias("failed"))


def _merge_clicks(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*ENROLMENT_KEY, "date").agg(F.sum("clicks").cast("bigint").alias("clicks"))


def _merge_work(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*ENROLMENT_KEY).agg(
        F.sum("weighted_sum").alias("weighted_sum"), F.sum("weight").alias("weight"),
        F.max("failed").cast("int").alias("failed"))


def enrolment_rows(tables: dict[str, DataFrame], fraction: float) -> DataFrame:
    """Enrolment rows kept by the cutoff job (registered at the cutoff, with a registration day)."""
    ctx = fops.enrolment_context(tables["student_info"], tables["student_registration"],
                                 fops.cutoff_table(tables["courses"], fraction))
    return fops.active_enrolments(ctx).where(F.col("date_registration").isNotNull())


def features_from_partials(rows: DataFrame, clicks: DataFrame, work: DataFrame) -> DataFrame:
    """Feature rows of ``rows`` from merged click and work partials (plus ``id_student``)."""
    engagement = clicks.groupBy(*ENROLMENT_KEY).agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("sum_click"),
        F.count(F.lit(1)).cast("bigint").alias("days_clicked"))
    scores = work.select(*ENROLMENT_KEY, safe_ratio("weighted_sum", "weight").alias("early_weighted_avg_score"),
                         F.col("failed").alias("early_failed_assessment"))
    joined = rows.join(engagement, ENROLMENT_KEY, "left").join(scores, ENROLMENT_KEY, "left")
    derived = dict(fops.encoded_columns())
    derived["enrolment_instance_id"] = composite_key("id_student", "code_module", "code_presentation")
    derived["has_early_assessment"] = presence_flag("early_weighted_avg_score")
    filled = joined.withColumns(derived).fillna(0, subset=["sum_click", "days_clicked", "early_failed_assessment"])
    return filled.select(*fops.FEATURE_COLUMNS, "id_student")


def build_store(spark: SparkSession, store: FeatureStore, tables: dict[str, DataFrame], batch_id: str) -> DataFrame:
    """Create the store's first version from the click and submission rows in ``tables``."""
    if store.applied(spark, batch_id):
        return store.features(spark)
    cutoffs = fops.cutoff_table(tables["courses"], store.fraction)
    version = f"v{uuid.uuid4().hex}"
    clicks = store.write(_click_partials(tables["student_vle"], cutoffs), "clicks", version)
    work = store.write(_work_partials(tables["student_assessment"], tables["assessments"], cutoffs, store.pass_mark),
                       "work", version)
    store.write(features_from_partials(enrolment_rows(tables, store.fraction), clicks, work), "features", version)
    store.commit(spark, batch_id, 0, version, list(range(store.buckets)))
    return store.features(spark)


def merge_batch(spark: SparkSession, store: FeatureStore, tables: dict[str, DataFrame],
                new_clicks: DataFrame, new_submissions: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of click and submission rows; re-applying an applied batch changes nothing."""
    if store.applied(spark, batch_id):
        return store.features(spark)
    seq, _ = store.current(spark)
    cutoffs = fops.cutoff_table(tables["courses"], store.fraction)
    version = f"v{uuid.uuid4().hex}"
    batch_clicks = write_parquet(_click_partials(new_clicks, cutoffs), f"{store.root}/batches/{version}/clicks")
    batch_work = write_parquet(_work_partials(new_submissions, tables["assessments"], cutoffs, store.pass_mark),
                               f"{store.root}/batches/{version}/work")
    touched = batch_clicks.select(*ENROLMENT_KEY).unionByName(batch_work.select(*ENROLMENT_KEY)).distinct()
    buckets = sorted(r[0] for r in touched.select(store.bucket()).distinct().collect())
    if buckets:
        clicks = store.write(_merge_clicks(store.table(spark, "clicks", buckets).unionByName(batch_clicks)), "clicks", version)
        work = store.write(_merge_work(store.table(spark, "work", buckets).unionByName(batch_work)), "work", version)
        rows = enrolment_rows(tables, store.fraction).join(touched, ENROLMENT_KEY, "left_semi")
        untouched = store.table(spark, "features", buckets).join(touched, ENROLMENT_KEY, "left_anti")
        store.write(untouched.unionByName(features_from_partials(rows, clicks, work)), "features", version)
    store.commit(spark, batch_id, seq + 1, version, buckets)
    return store.features(spark)

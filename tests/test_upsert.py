"""Feature store: build from part of the fact rows, merge the rest, re-apply the same batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import features as fops
from cohortlens.plans.features import feature_inputs
from cohortlens.plans.upsert import FeatureStore, build_store, merge_batch
from comparing import rows_of_spark


def test_merge_equals_full_build_and_is_idempotent(spark, odd_dir, tmp_path):
    tables = feature_inputs(spark, odd_dir)
    late_clicks = F.col("id_student") % 3 == 0
    late_work = F.col("id_student") % 2 == 0
    first = dict(tables, student_vle=tables["student_vle"].where(~late_clicks),
                 student_assessment=tables["student_assessment"].where(~late_work))
    store = FeatureStore(str(tmp_path / "store"))
    before = rows_of_spark(build_store(spark, store, first, "part-1").select(*fops.FEATURE_COLUMNS))
    merged = merge_batch(spark, store, tables, tables["student_vle"].where(late_clicks),
                         tables["student_assessment"].where(late_work), "part-2")
    expected = rows_of_spark(fops.enrolment_feature_frame(tables))
    assert rows_of_spark(merged.select(*fops.FEATURE_COLUMNS)) == expected
    again = merge_batch(spark, store, tables, tables["student_vle"].where(late_clicks),
                        tables["student_assessment"].where(late_work), "part-2")
    assert rows_of_spark(again.select(*fops.FEATURE_COLUMNS)) == expected
    # enrolments the batch never touched keep the values they had before the merge
    untouched = [r for r in before if int(r[1].split("_")[0]) % 6 == 1]
    assert untouched and set(untouched) <= set(expected)


def test_one_enrolment_rewrites_one_bucket(spark, small_dir, tmp_path):
    tables = feature_inputs(spark, small_dir)
    one = tables["student_vle"].where("date < 0").select("id_student", "code_module", "code_presentation").first()
    its = (F.col("id_student") == one.id_student) & (F.col("code_module") == one.code_module) \
        & (F.col("code_presentation") == one.code_presentation)
    store = FeatureStore(str(tmp_path / "store"), buckets=8)
    build_store(spark, store, dict(tables, student_vle=tables["student_vle"].where(~its)), "all others")
    before = store.current(spark)[1]
    merged = merge_batch(spark, store, tables, tables["student_vle"].where(its), tables["student_assessment"].limit(0), "one")
    after = store.current(spark)[1]
    changed = [b for b in after if after[b] != before[b]]
    assert len(before) == len(after) == 8 and len(changed) == 1
    for part in ["clicks", "work", "features"]:
        written = os.listdir(tmp_path / "store" / part / f"version={after[changed[0]]}")
        assert {f for f in written if f.startswith("bucket=")} <= {f"bucket={changed[0]}"}
    assert rows_of_spark(merged.select(*fops.FEATURE_COLUMNS)) == rows_of_spark(fops.enrolment_feature_frame(tables))


def test_an_empty_batch_is_noted_and_a_damaged_ledger_is_an_error(spark, small_dir, tmp_path):
    tables = feature_inputs(spark, small_dir)
    none = dict(tables, student_vle=tables["student_vle"].limit(0), student_assessment=tables["student_assessment"].limit(0))
    store = FeatureStore(str(tmp_path / "store"), buckets=2)
    built = build_store(spark, store, none, "nothing").count()
    assert merge_batch(spark, store, none, none["student_vle"], none["student_assessment"], "still nothing").count() == built > 0
    assert store.applied(spark, "still nothing")
    with pytest.raises(ValueError):
        FeatureStore(store.root, buckets=3).features(spark)
    # Deliberately corrupted for the test.
    (tmp_path / "store" / "ledger" / "part-damaged.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="part-damaged"):
        store.applied(spark, "never applied")

"""Split, metrics, design matrix, oversampling and the fitted forest."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortlens.operators import balancing
from cohortlens.plans import model as jobs

SCORED = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.1)]


def _scored(spark):
    df = spark.createDataFrame(SCORED, "passed_course int, probability_pass double")
    return df.withColumn("prediction", (F.col("probability_pass") > 0.5).cast("int"))


def _class_sizes(df):
    return {r.y: r["count"] for r in df.groupBy("y").count().collect()}


def test_smote_balances_classes_between_near_rows(spark):
    rows = [(f"m{i}", 0, float(i), 3, "A" if i % 2 else "B") for i in range(200)] + \
           [(f"M{i}", 1, float(i), i % 7, "A") for i in range(571)]
    df = spark.createDataFrame(rows, "id string, y int, a double, code int, g string")
    out = balancing.smote(df, "y", 0, ["a"], "id", alike=["g"])
    assert _class_sizes(out) == {0: 571, 1: 571}
    synth = out.where("synthetic").collect()
    assert len({r.id for r in synth}) == 371
    for r in synth:
        here, there = int(r.source_id[1:]), int(r.partner_id[1:])
        assert 0 < abs(here - there) <= 10 and (here - there) % 2 == 0  # near, and of the same group
        assert min(here, there) <= r.a <= max(here, there)
        assert r.code == 3


@pytest.mark.parametrize("minority", [
    [("m", 0, 1.0, "A")],
    [("m", 0, 1.0, "A")] * 3,
    [("m", 0, 1.0, "A"), ("n", 0, None, "B")],
    [(f"m{i}", 0, float(i), "A") for i in range(9)] + [("lone", 0, 900.0, "C")],
], ids=["one row", "one row repeated", "missing value", "alone in its group"])
def test_smote_is_exact_for_any_minority(spark, minority):
    df = spark.createDataFrame(minority + [(f"M{i}", 1, float(i), "A") for i in range(64)],
                               "id string, y int, a double, g string")
    assert _class_sizes(balancing.smote(df, "y", 0, ["a"], "id", alike=["g"])) == {0: 64, 1: 64}


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return jobs.fit_risk_model(spark, small_dir, settings=jobs.ForestSettings(num_trees=20))


def test_few_rows_stay_together_while_all_trees_grow(spark, monkeypatch):
    seen = []

    class Recorded(jobs.RandomForestClassifier):
        def fit(self, dataset, params=None):
            seen.append((dataset.rdd.getNumPartitions(), self.getNumTrees(), self.getSeed()))
            return super().fit(dataset, params)

    monkeypatch.setattr(jobs, "RandomForestClassifier", Recorded)
    rows = spark.range(400).select(
        F.col("id").cast("string").alias(jobs.ROW_ID), (F.col("id") % 3 > 0).cast("int").alias(jobs.LABEL),
        *[(F.col("id") % (i + 2)).alias(c) for i, c in enumerate(jobs.NUMERIC_PREDICTORS)])
    model = jobs.fit_forest(rows, jobs.encoding.DesignSpec(list(jobs.NUMERIC_PREDICTORS)), jobs.ForestSettings(num_trees=30, max_depth=4))
    assert {parts for parts, _, _ in seen} == {1}
    assert model.getNumTrees == sum(trees for _, trees, _ in seen) == 30
    assert len({seed for _, _, seed in seen}) == len(seen) > 1


def test_scores_are_those_of_the_forest_without_sending_it_with_every_task(spark, fitted, monkeypatch):
    rows = fitted.features.withColumn("sum_click", F.when(F.col("sum_click") % 5 > 0, F.col("sum_click")))
    vectors = jobs.encoding.vector_assembler(rows, fitted.spec)
    wanted = fitted.model.transform(vectors).select(jobs.ROW_ID, vector_to_array("probability")[1]).collect()

    def transform(*_):
        raise AssertionError("the forest's own transform puts all its nodes into each task")

    monkeypatch.setattr(type(fitted.model), "transform", transform)
    got = jobs.score(fitted.model, fitted.spec, rows).select(jobs.ROW_ID, "probability_pass").collect()
    assert len(got) > 0 and sorted(map(tuple, got)) == sorted(map(tuple, wanted))


def test_forest_outputs_are_consistent(spark, fitted):
    preds = fitted.test_predictions.collect()
    assert preds and all(0.0 <= r.probability_pass <= 1.0 for r in preds)
    assert all(r.prediction == int(r.probability_pass > 0.5) for r in preds)
    assert len(preds) == fitted.split.where("in_test").count()
    importances = jobs.importance_table(spark, fitted).collect()
    assert sum(r.importance for r in importances) == pytest.approx(1.0)
    assert [r.importance for r in importances] == sorted((r.importance for r in importances), reverse=True)
    assert {r.feature for r in importances} == set(fitted.spec.names())


def test_long_design_matrix_positions(spark, small_dir):
    long = jobs.one_hot_design_matrix(spark, small_dir)
    numeric = long.where(F.col("position") < len(jobs.NUMERIC_PREDICTORS))
    feats = jobs.feature_frame(spark, small_dir)
    assert numeric.count() == feats.count() * len(jobs.NUMERIC_PREDICTORS)
    indicators = long.where(F.col("position") >= len(jobs.NUMERIC_PREDICTORS))
    assert indicators.where(F.col("value") != 1.0).count() == 0
    per_row = indicators.groupBy("enrolment_instance_id", "feature").count().where("count > 1")
    assert per_row.count() <= feats.groupBy("enrolment_instance_id").count().where("count > 1").count() * 3


def test_design_matrix_and_split_match_sql(spark, odd_dir):
    from cohortlens.plans import model_sql
    from comparing import assert_same_rows, duck_for
    con = duck_for(odd_dir)
    assert_same_rows(jobs.one_hot_design_matrix(spark, odd_dir), con, model_sql.ONE_HOT_DESIGN_MATRIX_SQL)
    assert_same_rows(jobs.stratified_split(spark, odd_dir), con, model_sql.STRATIFIED_SPLIT_SQL)


def test_auc_is_the_same_with_many_buckets(spark):
    from cohortlens.operators import ranking
    rows = [(i % 2, (i * 37 % 101) / 101.0) for i in range(400)]
    df = spark.createDataFrame(rows, "passed_course int, probability_pass double")
    counts = (df.groupBy(F.col("probability_pass").alias("v"))
                .agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("passed_course") == 0).alias("neg")))
    one = {r.v: r.neg_before for r in ranking.running_totals(counts, ["neg"]).collect()}
    many = {r.v: r.neg_before for r in ranking.running_totals(counts, ["neg"], buckets=16,
                                                              values_per_bucket=5).collect()}
    assert one == many


def test_balanced_forest_is_compared_on_the_same_test_rows(spark, small_dir):
    rows = {r.training: r for r in jobs.balanced_risk_model(spark, small_dir).collect()}
    assert set(rows) == {"original", "smote"}
    assert rows["original"].test_rows == rows["smote"].test_rows
    split = jobs.fit_risk_model(spark, small_dir).split.where("NOT in_test")
    counts = [r["count"] for r in split.groupBy("passed_course").count().collect()]
    assert rows["smote"].train_rows == 2 * max(counts)
    assert 0.0 <= rows["smote"].accuracy <= 1.0


def test_errors_by_group_add_up(spark, small_dir):
    rows = jobs.risk_errors_by_group(spark, small_dir).collect()
    preds = jobs.fit_risk_model(spark, small_dir).test_predictions.collect()
    gender = [r for r in rows if r.factor == "gender"]
    assert sum(r.test_rows for r in gender) == len(preds)
    assert sum(r.missed for r in gender) == sum(p.passed_course == 0 and p.prediction == 1 for p in preds)
    assert sum(r.false_alarms for r in gender) == sum(p.passed_course == 1 and p.prediction == 0 for p in preds)


def test_saved_forest_scores_alike(spark, small_dir):
    fitted = jobs.fit_risk_model(spark, small_dir)
    fresh, again = [{(r.enrolment_instance_id, round(r.probability_pass, 9), r.at_risk) for r in df.collect()}
                    for df in (jobs.at_risk_scoring(spark, small_dir),
                               jobs.at_risk_scoring(spark, small_dir, saved=fitted.out_dir))]
    assert fresh == again


def test_changed_input_gives_a_new_model(spark, small_dir, tmp_path):
    folder = shutil.copytree(small_dir, tmp_path / "tables", copy_function=shutil.copyfile)
    folder.chmod(0o755)  # the source may be read-only
    few = jobs.ForestSettings(num_trees=2, max_depth=3, fit_rows=20)
    first = jobs.fit_risk_model(spark, str(folder), settings=few)
    assert jobs.fit_risk_model(spark, str(folder), settings=few) is first
    info = pq.read_table(folder / "student_info.parquet")
    pq.write_table(info.slice(0, len(info) // 2), folder / "student_info.parquet")
    assert jobs.fit_risk_model(spark, str(folder), settings=few).split.count() < first.split.count()

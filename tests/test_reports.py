"""Report jobs against their expected-result SQL, plus small hand-checked statistics."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.expressions import round_half_even
from cohortlens.operators import stats
from cohortlens.operators.ranking import exact_quantiles
from cohortlens.plans import report_sql as sql
from cohortlens.plans import reports as jobs
from comparing import assert_same_rows, duck_for

CASES = [
    (jobs.outcome_by_early_failure, sql.OUTCOME_BY_EARLY_FAILURE_SQL),
    (jobs.outcome_by_prev_attempts, sql.OUTCOME_BY_PREV_ATTEMPTS_SQL),
    (jobs.outcome_by_imd_band, sql.OUTCOME_BY_IMD_BAND_SQL),
    (jobs.outcome_by_module, sql.OUTCOME_BY_MODULE_SQL),
    (jobs.outcome_by_presentation, sql.OUTCOME_BY_PRESENTATION_SQL),
    (jobs.outcome_by_assessment_presence, sql.OUTCOME_BY_ASSESSMENT_PRESENCE_SQL),
    (jobs.click_quartile_edges, sql.CLICK_QUARTILE_EDGES_SQL),
    (jobs.click_quartiles, sql.CLICK_QUARTILES_SQL),
    (jobs.outcome_by_click_quartile, sql.OUTCOME_BY_CLICK_QUARTILE_SQL),
    (jobs.risk_factor_report, sql.RISK_FACTOR_REPORT_SQL),
    (jobs.outcome_by_demographics, sql.OUTCOME_BY_DEMOGRAPHICS_SQL),
    (jobs.outcome_class_balance, sql.OUTCOME_CLASS_BALANCE_SQL),
    (jobs.numeric_correlation_matrix, sql.NUMERIC_CORRELATION_MATRIX_SQL),
    (jobs.pair_distribution, sql.PAIR_DISTRIBUTION_SQL),
    (jobs.class_density, sql.CLASS_DENSITY_SQL),
    (jobs.feature_means_by_outcome, sql.FEATURE_MEANS_BY_OUTCOME_SQL),
    (jobs.course_outcome_summary, sql.COURSE_OUTCOME_SUMMARY_SQL),
    (jobs.cutoff_attrition, sql.CUTOFF_ATTRITION_SQL),
    (jobs.click_cutoff_reduction, sql.CLICK_CUTOFF_REDUCTION_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_tables(spark, odd_dir, job, expected_sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), expected_sql)


def test_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (0.545,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.57, 0.55]


def test_quantile_edges_interpolate_and_bins_close_right(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 1, 2, 5, 9]], "x bigint")
    edges = stats.quartile_edges(df, "x")
    assert edges == [0.0, 1.0, 1.5, 4.25, 9.0]
    bins = [r[0] for r in df.select(stats.bin_by_edges("x", edges)).collect()]
    assert sorted(bins) == ["Q1", "Q1", "Q1", "Q3", "Q4", "Q4"]


def test_repeated_quantile_edge_fails(spark):
    df = spark.createDataFrame([(v,) for v in [0, 0, 0, 1, 2]], "x bigint")
    with pytest.raises(ValueError, match="repeated"):
        stats.quartile_edges(df, "x")


def test_exact_quantiles_match_sorted_list_with_many_buckets(spark):
    values = [(i * 7919) % 1000 - 300 for i in range(2000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    probs = [0.0, 0.1, 0.33, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs, buckets=16, values_per_bucket=50)
    ordered = sorted(v for v in values if v is not None)
    for p, g in zip(probs, got):
        pos = p * (len(ordered) - 1)
        lo, hi = ordered[math.floor(pos)], ordered[math.ceil(pos)]
        assert g == pytest.approx(lo + (hi - lo) * (pos - math.floor(pos)))


def test_pairwise_correlation_drops_missing_pairs(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (None, 9.0)], "a double, b double")
    cells = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] == pytest.approx(0.5)
    assert cells[("b", "a")] == pytest.approx(0.5)
    assert cells[("a", "a")] == 1.0


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 7.0), (1, None)], "a int, b double")
    cells = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] is None and cells[("a", "a")] is None


def test_density_curves_integrate_to_one(spark, small_dir):
    dens = jobs.class_density(spark, small_dir)
    for variable in jobs.KEY_PREDICTORS:
        total = 0.0
        for cls in (0, 1):
            pts = sorted((r.x, r.density) for r in dens.where(
                (F.col("variable") == variable) & (F.col("passed_course") == cls)).collect())
            total += sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
        assert total == pytest.approx(1.0, abs=0.02)


def test_numeric_columns_of_feature_table(spark, small_dir):
    from cohortlens.operators.tables import numeric_columns
    assert numeric_columns(jobs.feature_frame(spark, small_dir)) == jobs.NUMERIC_COLUMNS


def test_crosstab_counts_and_shares(spark):
    from cohortlens.functions.expressions import value_labels
    from cohortlens.operators.tables import crosstab
    df = spark.createDataFrame([("AAA", 1), ("AAA", 0), ("BBB", 0), ("BBB", 0), ("BBB", 1), (None, 1), ("CCC", None)],
                               "m string, y int").withColumn("label", value_labels("y", {1: "Pass (%)", 0: "Fail (%)"}))
    counts = {r.m: (r["Fail (%)"], r["Pass (%)"]) for r in crosstab(df, "m", "label").collect()}
    assert counts == {"AAA": (1, 1), "BBB": (2, 1)}
    shares = {r.m: (r["Fail (%)"], r["Pass (%)"]) for r in crosstab(df, "m", "label", normalize=True, places=2).collect()}
    assert shares == {"AAA": (0.5, 0.5), "BBB": (0.67, 0.33)}


def test_ranked_top_k_with_name_ties(spark):
    from cohortlens.operators.tables import ranked
    df = spark.createDataFrame([("b", 0.2), ("a", 0.2), ("c", 0.5), ("d", 0.1)], "name string, v double")
    top = ranked(df, [F.col("v").desc(), "name"], k=3).collect()
    assert [(r["rank"], r.name) for r in top] == [(1, "c"), (2, "a"), (3, "b")]


def test_unrounded_rates_sum_to_one_and_matrix_is_symmetric(spark, small_dir):
    feats = jobs.feature_frame(spark, small_dir)
    for r in stats.outcome_rates(feats, "code_module", places=6).collect():
        assert r.fail_rate + r.pass_rate == pytest.approx(1.0, abs=2e-6)
    cells = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(feats, jobs.NUMERIC_COLUMNS).collect()}
    assert len(cells) == len(jobs.NUMERIC_COLUMNS) ** 2
    for (a, b), r in cells.items():
        assert r == cells[(b, a)]
        assert r is None or -1.0 <= r <= 1.0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=80))
def test_exact_quantiles_match_brute_force(spark, values):
    import numpy as np
    df = spark.createDataFrame([(v,) for v in values], "x int")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "x", probs, buckets=8, values_per_bucket=4)
    assert got == pytest.approx(list(np.quantile(np.array(values, dtype=float), probs)))

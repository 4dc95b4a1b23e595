"""Physical-plan checks: no Python evaluation, pushed-down scans, bounded windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cohortlens.plans import features, quality, reports
from cohortlens.operators import stats


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def feature_plan(spark, small_dir):
    return plan_text(features.feature_frame(spark, small_dir))


def test_feature_plan_stays_in_the_jvm(feature_plan):
    assert "EvalPython" not in feature_plan and "PythonUDF" not in feature_plan


def test_click_scan_gets_the_cutoff_bound_and_pruned_columns(feature_plan):
    scans = re.findall(r"Scan parquet .*?student_vle.*?ReadSchema: (struct<[^>]*>)", feature_plan, re.S)
    pushed = re.findall(r"PushedFilters: \[([^\]]*LessThanOrEqual\(date,[^\]]*)\]", feature_plan)
    assert pushed, "the static cutoff bound should reach the click-log scan"
    assert scans
    for schema in scans:
        assert "id_site" not in schema


def test_course_lookup_is_broadcast(feature_plan):
    assert "BroadcastHashJoin" in feature_plan


def test_reports_have_no_python_and_no_global_window(spark, small_dir):
    feats = features.feature_frame(spark, small_dir)
    for df in [stats.correlation_matrix(feats, reports.NUMERIC_COLUMNS),
               stats.stacked_outcome_rates(feats, {f: feats[f] for f in ["code_module", "imd_band"]}),
               features.cutoff_fraction_sweep(spark, small_dir)]:
        text = plan_text(df)
        assert "EvalPython" not in text
        assert "Window" not in text


def click_scans(df) -> int:
    return len(re.findall(r"Location: [^\n]*student_vle\.parquet", plan_text(df)))


def test_reference_check_scans_the_click_log_once(spark, small_dir):
    assert click_scans(quality.orphan_reference_report(spark, small_dir)) == 1


def test_sweep_scans_the_click_log_once_and_copies_no_click(spark, small_dir):
    sweep = features.cutoff_fraction_sweep(spark, small_dir)
    assert click_scans(sweep) == 1
    # Each click meets one row of its course run, with a cutoff for each fraction beside each other.
    assert re.search(r"_cutoff0.*_cutoff1.*_cutoff2", plan_text(sweep))

"""Feature jobs against their expected-result SQL, on the small and the odd table sets."""

from __future__ import annotations

import pytest

from cohortlens.plans import feature_sql as sql
from cohortlens.plans import features as jobs
from comparing import assert_same_rows, duck_for

CASES = [
    (jobs.course_cutoffs, sql.COURSE_CUTOFFS_SQL),
    (jobs.early_click_records, sql.EARLY_CLICK_RECORDS_SQL),
    (jobs.submission_context, sql.SUBMISSION_CONTEXT_SQL),
    (jobs.early_submissions, sql.EARLY_SUBMISSIONS_SQL),
    (jobs.engagement_features, sql.ENGAGEMENT_FEATURES_SQL),
    (jobs.assessment_features, sql.ASSESSMENT_FEATURES_SQL),
    (jobs.enrolment_context, sql.ENROLMENT_CONTEXT_SQL),
    (jobs.active_enrolments, sql.ACTIVE_ENROLMENTS_SQL),
    (jobs.encoded_student_info, sql.ENCODED_STUDENT_INFO_SQL),
    (jobs.enrolment_features, sql.ENROLMENT_FEATURES_SQL),
    (jobs.cutoff_fraction_sweep, sql.CUTOFF_FRACTION_SWEEP_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_job_matches_sql_on_odd_tables(spark, odd_dir, job, expected_sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), expected_sql)


def test_feature_table_schema_and_laws(spark, small_dir):
    feats = jobs.enrolment_features(spark, small_dir)
    assert [f.name for f in feats.schema.fields] == jobs.ops.FEATURE_COLUMNS
    types = {f.name: f.dataType.simpleString() for f in feats.schema.fields}
    assert types["sum_click"] == "bigint" and types["days_clicked"] == "bigint"
    assert types["early_failed_assessment"] == "int" and types["passed_course"] == "int"
    bad = feats.where("sum_click IS NULL OR days_clicked IS NULL OR early_failed_assessment IS NULL "
                      "OR date_registration IS NULL OR (has_early_assessment = 1) <> "
                      "(early_weighted_avg_score IS NOT NULL)").count()
    assert bad == 0


def test_sweep_row_at_quarter_matches_feature_table(spark, small_dir):
    sweep = {r.fraction: r for r in jobs.cutoff_fraction_sweep(spark, small_dir).collect()}
    feats = jobs.feature_frame(spark, small_dir)
    assert sweep[0.25].feature_rows == feats.count()
    assert sweep[0.25].total_clicks == feats.agg({"sum_click": "sum"}).first()[0]

"""Engagement-kind reports against their expected-result SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import engagement as jobs
from cohortlens.plans import engagement_sql as sql
from comparing import assert_same_rows, duck_for


@pytest.mark.parametrize("job,expected_sql", [(jobs.early_activity_by_type, sql.EARLY_ACTIVITY_BY_TYPE_SQL),
                                           (jobs.submission_timeliness, sql.SUBMISSION_TIMELINESS_SQL),
                                           (jobs.early_weekly_engagement, sql.EARLY_WEEKLY_ENGAGEMENT_SQL),
                                           (jobs.inactivity_risk, sql.INACTIVITY_RISK_SQL)],
                         ids=["early_activity_by_type", "submission_timeliness", "early_weekly_engagement",
                              "inactivity_risk"])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_engagement_reports_match_sql(spark, odd_dir, small_dir, job, expected_sql, which):
    folder = odd_dir if which == "odd" else small_dir
    assert_same_rows(job(spark, folder), duck_for(folder), expected_sql)


@pytest.mark.parametrize("days,first,last,silent", [
    ([], 0, 9, 10), ([0, 9], 0, 9, 8), ([4], 0, 9, 5), ([-3, 12], 0, 9, 10), ([2, 1, 0], 0, 2, 0), ([5], 5, 5, 0)])
def test_longest_silence(spark, days, first, last, silent):
    df = spark.createDataFrame([(days, first, last)], "days array<int>, first int, last int")
    assert df.select(jobs.longest_silence(*map(F.col, df.columns))).first()[0] == silent

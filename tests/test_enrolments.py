"""Explanations of the model, repaired enrolments, withdrawals and damaged CSV files."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from cohortlens.plans import enrolments, enrolments_sql, quality
from cohortlens.plans.model import ForestSettings, fit_forest, score
from cohortlens.sources.csv import COURSE_FILES
from cohortlens.sources.tables import TABLE_TYPES
from comparing import assert_same_rows, duck_for


@pytest.mark.parametrize("job, sql", [
    (enrolments.clean_enrolments, enrolments_sql.CLEAN_ENROLMENTS_SQL), (enrolments.withdrawal_timeline, enrolments_sql.WITHDRAWAL_TIMELINE_SQL)])
def test_enrolment_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_damaged_numbers_are_reported_and_load_as_null(spark, tmp_path):
    # Files made up for the test, with a damaged number, missing values and a whole number written as a decimal.
    for name, file in COURSE_FILES.items():
        columns = [c for c, _ in TABLE_TYPES[name]]
        lines = [",".join(columns)]
        if name == "courses":
            lines += ["AAA,2020J,13x", "NA,2020J,269.0", '"None","",', "BBB,2020B,2.5"]
        (tmp_path / file).write_text("\n".join(lines) + "\n")
    report = {(r.file_name, r.column_name): (r.row_count, r.missing, r.rejected) for r in quality.csv_import_report(spark, str(tmp_path)).collect()}
    assert len(report) == sum(map(len, TABLE_TYPES.values()))
    assert {k[1]: v for k, v in report.items() if k[0] == "courses.csv"} == {
        "code_module": (4, 2, 0), "code_presentation": (4, 1, 0), "module_presentation_length": (4, 1, 2)}
    assert report["studentVLE.csv", "date"] == (0, 0, 0) and os.listdir(tmp_path)


def test_exported_tokens_come_back_as_null(spark):
    table = spark.createDataFrame([("NA", " NA", 1), ("None", "x", None)], "a string, b string, n int")
    types = [("a", "string"), ("b", "string"), ("n", "int")]
    assert sorted(map(tuple, quality.export_and_read_back(table, types, "tokens").collect()), key=repr) == [(None, " NA", 1), (None, "x", None)]

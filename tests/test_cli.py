"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

import os

from cohortlens import cli


def test_cli_writes_job_result(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "rates")
    assert cli.main(["outcome_by_module", small_dir, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {"code_module", "fail_rate", "pass_rate"} <= set(rows[0].asDict())


def test_cli_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "enrolment_features" in names and "risk_model" in names

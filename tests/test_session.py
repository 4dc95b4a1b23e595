"""Tables that a job stores on its way to a result."""

from __future__ import annotations

import os

import pytest

from cohortlens.session import materialize, new_output_dir, passing_tables, write_parquet


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_passing_tables_are_removed(spark):
    before = materialize(spark.range(5), "before")
    with passing_tables(spark):
        passing = materialize(before.where("id > 1"), "passing")
        folder = _folder(passing)
        result = write_parquet(passing.where("id > 2"), new_output_dir(spark, "result"))
    after = materialize(result, "after")
    assert not os.path.exists(folder)
    assert [df.count() for df in (before, result, after)] == [5, 2, 2]


def test_passing_tables_are_removed_after_an_error(spark):
    with pytest.raises(ValueError), passing_tables(spark):
        folder = _folder(materialize(spark.range(3), "passing"))
        raise ValueError
    assert not os.path.exists(folder)

"""Results that must not depend on how rows are spread over tasks, and text that files must keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.stats import class_density, correlation_matrix
from cohortlens.plans.quality import export_and_read_back


def test_a_constant_column_over_several_tasks_has_no_correlation(spark):
    df = spark.range(0, 147, 1, 3).select(F.lit(7.3).alias("same"), F.sin("id").alias("other"))
    found = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["same", "other"]).collect()}
    assert found["same", "same"] is found["same", "other"] is found["other", "same"] is None
    assert found["other", "other"] == 1.0


def test_a_constant_class_has_no_density(spark):
    df = spark.range(0, 147, 1, 3).select(F.lit(1).alias("passed_course"), F.lit(7.3).alias("x"))
    assert class_density(df, ["x"]).count() == 0


def test_csv_keeps_line_breaks_and_words_for_missing(spark):
    rows = [(1, "two\nlines"), (2, "None"), (3, "NA"), (4, None), (5, ' "quoted", and spaced ')]
    df = spark.createDataFrame(rows, "id long, text string")
    types = [("id", "bigint"), ("text", "string")]
    assert sorted(map(tuple, export_and_read_back(df, types, "csv_test", tokens=[""]).collect())) == rows
    with_tokens = {r.id: r.text for r in export_and_read_back(df, types, "csv_test").collect()}
    assert with_tokens == dict(rows) | {2: None, 3: None}


def test_undeclared_csv_columns_take_the_type_of_all_their_values(spark):
    from cohortlens.sources.csv import value_types
    df = spark.createDataFrame([("1", "1", "1", "1d"), (None, "-2.5e1", "x", "2"), ("007", None, "3", "3")],
                               "whole string, decimal string, mixed string, suffixed string")
    assert value_types(df, df.columns) == {"whole": "bigint", "decimal": "double", "mixed": "string",
                                           "suffixed": "string"}

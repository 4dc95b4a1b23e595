"""Data-quality jobs against their expected-result SQL, and CSV round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cohortlens.plans import quality as jobs
from cohortlens.plans import quality_sql as sql
from cohortlens.session import new_output_dir
from cohortlens.sources import csv
from cohortlens.sources.csv import COURSE_FILES, import_course_tables, read_csv, write_csv
from cohortlens.sources.tables import TABLE_TYPES, catalog_report, read_table, table_path
from comparing import assert_same_rows, duck_for

CASES = [
    (jobs.load_catalog, sql.LOAD_CATALOG_SQL),
    (jobs.table_profile, sql.TABLE_PROFILE_SQL),
    (jobs.column_info, sql.COLUMN_INFO_SQL),
    (jobs.key_integrity_report, sql.KEY_INTEGRITY_REPORT_SQL),
    (jobs.orphan_reference_report, sql.ORPHAN_REFERENCE_REPORT_SQL),
    (jobs.missing_summary, sql.MISSING_SUMMARY_SQL),
    (jobs.combined_dataset_export, sql.COMBINED_DATASET_EXPORT_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql_on_odd_tables(spark, odd_dir, job, expected_sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), expected_sql)


def test_catalog_reports_missing_table_and_continues(spark, small_dir):
    report = {r.table_name: r for r in catalog_report(spark, small_dir, ["courses", "no_such_table"]).collect()}
    assert report["courses"].loaded and report["courses"].row_count > 0
    assert not report["no_such_table"].loaded and report["no_such_table"].row_count is None


def test_missing_values_law(spark, small_dir):
    rows = {(r.stage, r.column_name): r.missing_count for r in jobs.missing_summary(spark, small_dir).collect()}
    for c in ["date_registration", "sum_click", "days_clicked", "early_failed_assessment", "imd_band",
              "age_band", "highest_education", "enrolment_instance_id", "has_early_assessment"]:
        assert rows[("after_fill", c)] == 0
    for (stage, c), n in rows.items():
        if stage == "after_fill":
            assert n <= rows[("before_fill", c)]


def test_csv_tokens_become_null_and_spaces_survive(spark, tmp_path):
    # Hand-written CSV made up for the test: missing-value tokens and a band with a trailing space.
    path = os.path.join(str(tmp_path), "tokens.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b,n\nNA,\"55<= \",1\n,null,x\n\" Pass\",Région Côtière,#N/A\n")
    got = read_csv(spark, path, [("a", "string"), ("b", "string"), ("n", "int")]).collect()
    assert got == [Row(a=None, b="55<= ", n=1), Row(a=None, b=None, n=None),
                   Row(a=" Pass", b="Région Côtière", n=None)]


def test_student_info_csv_round_trip_is_exact(spark, odd_dir):
    info = spark.read.parquet(f"{odd_dir}/student_info.parquet")
    path = new_output_dir(spark, "student_info_csv")
    write_csv(info, path)
    back = read_csv(spark, path, TABLE_TYPES["student_info"])
    assert jobs.csv_round_trip_mismatches(info, back).count() == 0


def test_one_large_click_file_is_imported_by_several_tasks(spark, small_dir):
    csv_folder, folder = new_output_dir(spark, "course_csv"), new_output_dir(spark, "course_tables")
    for name, file in COURSE_FILES.items():
        write_csv(read_table(spark, small_dir, name).coalesce(1), f"{csv_folder}/{file}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        import_course_tables(spark, csv_folder, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    clicks, given = spark.read.parquet(table_path(folder, "student_vle")), read_table(spark, small_dir, "student_vle")
    assert len(clicks.inputFiles()) > 1
    assert clicks.count() == given.count() and clicks.exceptAll(given.select(clicks.columns)).isEmpty()


def test_only_columns_with_nulls_are_searched_for_rejected_fields(spark, small_dir, monkeypatch):
    csv_folder, folder, searched = new_output_dir(spark, "course_csv"), new_output_dir(spark, "course_tables"), {}
    for name, file in COURSE_FILES.items():
        table = read_table(spark, small_dir, name)
        if name == "student_vle":  # days made up for the test: damaged, missing, and a whole number written as a decimal
            table = table.withColumn("date", F.when(F.col("date") == 1, "1x").when(F.col("date") == 2, "NA").when(F.col("date") == 3, "3.0")
                                     .otherwise(F.col("date").cast("string")))
        write_csv(table, f"{csv_folder}/{file}")

    def search(spark, path, types, line_breaks=True, find=csv.rejected_fields):
        searched[os.path.basename(path)] = [col for col, _ in types]
        return find(spark, path, types, line_breaks)

    monkeypatch.setattr(csv, "rejected_fields", search)
    report = {(r.file_name, r.column_name): r for r in import_course_tables(spark, csv_folder, folder).collect()}
    assert searched["studentVLE.csv"] == ["date", "sum_click"] and searched["assessments.csv"] == ["date"]
    clicks = read_table(spark, small_dir, "student_vle")
    days = report["studentVLE.csv", "date"]
    assert (days.row_count, days.rejected, days.missing) == (clicks.count(), clicks.where("date = 1").count(), clicks.where("date = 2").count())
    assert days.rejected > 0 and days.missing > 0
    rejected = spark.read.parquet(table_path(folder, "rejected_values"))
    assert rejected.distinct().collect() == [Row(file_name="studentVLE.csv", column_name="date", raw_text="1x")]


def test_loaded_tables_stay_available_as_views(spark, small_dir):
    catalog_report(spark, small_dir, ["courses", "assessments"])
    assert spark.sql("SELECT count(*) AS n FROM courses").first().n > 0
    assert spark.sql("SELECT count(*) AS n FROM assessments").first().n > 0

"""Hand-checked expectations on a tiny invented course catalogue (all rows made up for the test).

Each enrolment pins one rule: events on the cutoff day count and negative days
count; leaving exactly on the cutoff keeps the row; a NULL assessment type is not
an exam; zero total weight gives a NULL average with a fail flag still possible;
unlisted band spellings code as -1; a missing registration day drops the row;
rows of an unknown run or assessment vanish.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from cohortlens.operators import features
from cohortlens.sources.tables import TABLE_TYPES, bind_declared_types


def _table(spark, name, rows, columns):
    schema = ", ".join(f"{c} {dict(TABLE_TYPES[name])[c]}" for c in columns)
    return bind_declared_types(spark.createDataFrame(rows, schema), [(c, t) for c, t in TABLE_TYPES[name]
                                                                     if c in columns])


@pytest.fixture(scope="module")
def tables(spark):
    courses = _table(spark, "courses", [("AAA", "2013J", 200), ("BBB", "2014B", 241)],
                     ["code_module", "code_presentation", "module_presentation_length"])
    assessments = _table(spark, "assessments", [
        ("AAA", "2013J", 1, "TMA", 20, 10.0), ("AAA", "2013J", 2, "TMA", 80, 30.0),
        ("AAA", "2013J", 3, "Exam", None, 100.0), ("BBB", "2014B", 4, "CMA", 15, 0.0),
        ("BBB", "2014B", 5, None, 30, 20.0)],
        ["code_module", "code_presentation", "id_assessment", "assessment_type", "date", "weight"])
    info_cols = ["code_module", "code_presentation", "id_student", "gender", "region", "highest_education",
                 "imd_band", "age_band", "num_of_prev_attempts", "studied_credits", "disability", "final_result"]
    info = _table(spark, "student_info", [
        ("AAA", "2013J", 1, "M", "North", "HE Qualification", "90-100%", "0-35", 0, 60, "N", "Pass"),
        ("AAA", "2013J", 2, "F", "South", "A Level or Equivalent", None, "35-55", 1, 120, "Y", "Withdrawn"),
        ("AAA", "2013J", 3, "F", "East", "Lower Than A Level", "20-30%", "0-35", 0, 60, "N", "Withdrawn"),
        ("BBB", "2014B", 1, "M", "North", "HE Qualification", "90-100%", "0-35", 0, 60, "N", "Fail"),
        ("BBB", "2014B", 4, "F", "West", "Post Graduate Qualification", "10-20", "55<=", 0, 30, "N",
         "Distinction"),
        ("BBB", "2014B", 5, "M", "South", "No Formal quals", "0-10%", "0-35", 2, 90, "N", "Fail"),
        ("BBB", "2014B", 6, "M", "South", "No Formal quals", "0-10%", "35-55", 1, 60, "Y", "Fail")], info_cols)
    registration = _table(spark, "student_registration", [
        ("AAA", "2013J", 1, -30, None), ("AAA", "2013J", 2, -10, 50), ("AAA", "2013J", 3, -20, 49),
        ("BBB", "2014B", 1, -5, None), ("BBB", "2014B", 4, -60, None), ("BBB", "2014B", 5, None, None),
        ("BBB", "2014B", 6, 3, None)],
        ["code_module", "code_presentation", "id_student", "date_registration", "date_unregistration"])
    submissions = _table(spark, "student_assessment", [
        (1, 1, 18, 0, 80.0), (2, 1, 50, 0, 40.0), (3, 1, 45, 0, 10.0), (1, 2, 20, 0, 39.0),
        (2, 2, 51, 0, 90.0), (4, 1, 14, 0, 30.0), (5, 4, 60, 0, 70.0), (4, 4, 15, 0, None), (99, 6, 10, 0, 55.0)],
        ["id_assessment", "id_student", "date_submitted", "is_banked", "score"])
    clicks = _table(spark, "student_vle", [
        ("AAA", "2013J", 1, 7, -5, 3), ("AAA", "2013J", 1, 7, 50, 4), ("AAA", "2013J", 1, 7, 50, 2),
        ("AAA", "2013J", 1, 7, 51, 100), ("AAA", "2013J", 2, 7, 1, 1), ("AAA", "2013J", 2, 7, 1, 1),
        ("AAA", "2013J", 3, 7, 2, 7), ("BBB", "2014B", 1, 8, 60, 5), ("BBB", "2014B", 1, 8, 61, 50),
        ("BBB", "2014B", 4, 8, 0, 20), ("CCC", "2014B", 6, 9, 1, 9)],
        ["code_module", "code_presentation", "id_student", "id_site", "date", "sum_click"])
    return {"courses": courses, "assessments": assessments, "student_info": info,
            "student_registration": registration, "student_assessment": submissions, "student_vle": clicks}


EXPECTED = [
    Row(passed_course=1, enrolment_instance_id="1_AAA_2013J", date_registration=-30, gender=1, age_band=0,
        region="North", imd_band=9, highest_education=3, disability=0, studied_credits=60,
        num_of_prev_attempts=0, sum_click=9, days_clicked=2, has_early_assessment=1,
        early_weighted_avg_score=50.0, early_failed_assessment=0, code_module="AAA", code_presentation="2013J"),
    Row(passed_course=0, enrolment_instance_id="2_AAA_2013J", date_registration=-10, gender=0, age_band=1,
        region="South", imd_band=10, highest_education=2, disability=1, studied_credits=120,
        num_of_prev_attempts=1, sum_click=2, days_clicked=1, has_early_assessment=1,
        early_weighted_avg_score=39.0, early_failed_assessment=1, code_module="AAA", code_presentation="2013J"),
    Row(passed_course=0, enrolment_instance_id="1_BBB_2014B", date_registration=-5, gender=1, age_band=0,
        region="North", imd_band=9, highest_education=3, disability=0, studied_credits=60,
        num_of_prev_attempts=0, sum_click=5, days_clicked=1, has_early_assessment=0,
        early_weighted_avg_score=None, early_failed_assessment=1, code_module="BBB", code_presentation="2014B"),
    Row(passed_course=1, enrolment_instance_id="4_BBB_2014B", date_registration=-60, gender=0, age_band=-1,
        region="West", imd_band=-1, highest_education=4, disability=0, studied_credits=30,
        num_of_prev_attempts=0, sum_click=20, days_clicked=1, has_early_assessment=1,
        early_weighted_avg_score=70.0, early_failed_assessment=0, code_module="BBB", code_presentation="2014B"),
    Row(passed_course=0, enrolment_instance_id="6_BBB_2014B", date_registration=3, gender=1, age_band=1,
        region="South", imd_band=0, highest_education=0, disability=1, studied_credits=60,
        num_of_prev_attempts=1, sum_click=0, days_clicked=0, has_early_assessment=0,
        early_weighted_avg_score=None, early_failed_assessment=0, code_module="BBB", code_presentation="2014B"),
]


def test_feature_table_matches_hand_derived_rows(tables):
    got = features.enrolment_feature_frame(tables).collect()
    assert sorted(got, key=lambda r: r.enrolment_instance_id) == \
        sorted(EXPECTED, key=lambda r: r.enrolment_instance_id)


def test_later_events_never_change_features(spark, tables):
    late_clicks = spark.createDataFrame([("AAA", "2013J", 1, 7, 51, 1000), ("BBB", "2014B", 4, 8, 200, 5)],
                                        tables["student_vle"].schema)
    late_work = spark.createDataFrame([(1, 1, 51, 0, 0.0), (5, 4, 61, 0, 0.0)], tables["student_assessment"].schema)
    more = dict(tables, student_vle=tables["student_vle"].unionByName(late_clicks),
                student_assessment=tables["student_assessment"].unionByName(late_work))
    assert sorted(features.enrolment_feature_frame(more).collect()) == \
        sorted(features.enrolment_feature_frame(tables).collect())

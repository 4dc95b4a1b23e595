"""Approximate summaries checked against exact answers with their stated error bounds."""

from __future__ import annotations

import pytest

from cohortlens.plans import approximate as jobs
from cohortlens.plans.feature_sql import ENROLMENT_FEATURES_SQL
from comparing import duck_for


def _rank_ok(values: list[float], q: float, edge: float, tol: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for v in values if v <= edge)
    above = sum(1 for v in values if v >= edge)
    return edge in values and below >= (q - tol) * n and above >= (1 - q - tol) * n


def test_approx_quartile_edges_within_rank_error(spark, odd_dir):
    con = duck_for(odd_dir)
    values = [float(r[0]) for r in con.execute(f"SELECT sum_click FROM ({ENROLMENT_FEATURES_SQL})").fetchall()]
    rows = sorted(jobs.approx_click_quartile_edges(spark, odd_dir).collect())
    assert [r.quantile for r in rows] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert rows[0].edge == min(values) and rows[-1].edge == max(values)
    for r in rows:
        assert _rank_ok(values, r.quantile, r.edge)
    assert [r.edge for r in rows] == sorted(r.edge for r in rows)


def test_approx_course_percentiles_within_rank_error(spark, odd_dir):
    con = duck_for(odd_dir)
    per_run = {}
    for m, p, s in con.execute(f"SELECT code_module, code_presentation, sum_click "
                               f"FROM ({ENROLMENT_FEATURES_SQL})").fetchall():
        per_run.setdefault((m, p), []).append(float(s))
    got = jobs.approx_course_click_percentiles(spark, odd_dir).collect()
    assert len(got) == len(per_run)
    for r in got:
        values = per_run[(r.code_module, r.code_presentation)]
        assert r.enrolments == len(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.9, r.p90) and r.p50 <= r.p90


def test_site_reach_counts(spark, small_dir):
    con = duck_for(small_dir)
    exact = {s: (n, c, d) for s, n, c, d in con.execute(
        "SELECT id_site, count(*), coalesce(sum(sum_click), 0), count(DISTINCT id_student) "
        "FROM student_vle GROUP BY id_site").fetchall()}
    got = jobs.approx_site_reach(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, clicks, students = exact[r.id_site]
        assert (r.click_rows, r.total_clicks) == (n, clicks)
        if students < 100:
            assert r.approx_students == students
        else:
            assert r.approx_students == pytest.approx(students, rel=0.05)

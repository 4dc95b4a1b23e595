"""Expected-result SQL for the deterministic parts of the model job (DuckDB, views named like the tables).

The long design matrix and the seeded split follow from the data alone; the
forest's outputs do not, so they have no SQL here.
"""

from cohortlens.plans.feature_sql import ENROLMENT_FEATURES_SQL

_NUMERIC = ["date_registration", "gender", "age_band", "imd_band", "highest_education", "disability",
            "studied_credits", "num_of_prev_attempts", "sum_click", "days_clicked", "has_early_assessment",
            "early_weighted_avg_score", "early_failed_assessment"]

_numeric_rows = "\nUNION ALL\n".join(
    f"SELECT enrolment_instance_id, '{c}' AS feature, {i} AS position, CAST({c} AS DOUBLE) AS value FROM features"
    for i, c in enumerate(_NUMERIC))

ONE_HOT_DESIGN_MATRIX_SQL = f"""
WITH features AS MATERIALIZED ({ENROLMENT_FEATURES_SQL}),
lv AS (
  SELECT 'region' AS col, region AS level FROM (SELECT DISTINCT region FROM student_info WHERE region IS NOT NULL)
  UNION ALL SELECT 'code_module', code_module FROM (SELECT DISTINCT code_module FROM features)
  UNION ALL SELECT 'code_presentation', code_presentation FROM (SELECT DISTINCT code_presentation FROM features)),
ranked AS (
  SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY level) - 1 AS k,
         CASE col WHEN 'region' THEN 0 WHEN 'code_module' THEN 1 ELSE 2 END AS col_order FROM lv),
kept AS (SELECT col, level, col_order, k FROM ranked WHERE k >= 1),
sizes AS (SELECT col_order, count(*) AS n FROM kept GROUP BY col_order),
offsets AS (
  SELECT a.col_order, {len(_NUMERIC)} + coalesce(sum(b.n), 0) AS base
  FROM (SELECT DISTINCT col_order FROM kept) a LEFT JOIN sizes b ON b.col_order < a.col_order
  GROUP BY a.col_order),
positions AS (
  SELECT k.col, k.level, CAST(o.base + k.k - 1 AS INTEGER) AS position
  FROM kept k JOIN offsets o USING (col_order)),
indicators AS (
  SELECT f.enrolment_instance_id, p.col || '_' || p.level AS feature, p.position, 1.0 AS value
  FROM features f JOIN positions p
    ON (p.col = 'region' AND f.region = p.level)
    OR (p.col = 'code_module' AND f.code_module = p.level)
    OR (p.col = 'code_presentation' AND f.code_presentation = p.level))
{_numeric_rows}
UNION ALL
SELECT enrolment_instance_id, feature, position, CAST(value AS DOUBLE) FROM indicators
"""

STRATIFIED_SPLIT_SQL = f"""
WITH features AS MATERIALIZED ({ENROLMENT_FEATURES_SQL}),
labelled AS (SELECT enrolment_instance_id, passed_course FROM features WHERE passed_course IS NOT NULL),
sizes AS (SELECT passed_course, count(*) AS n_c FROM labelled GROUP BY passed_course),
total AS (SELECT sum(n_c) AS n, CAST(ceil(CAST(sum(n_c) AS DECIMAL(38, 0)) * 0.2) AS BIGINT) AS t FROM sizes),
shares AS (
  SELECT s.passed_course, (t.t * s.n_c) // t.n AS base, (t.t * s.n_c) % t.n AS rem, t.t
  FROM sizes s, total t),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, passed_course) AS by_rem,
         t - sum(base) OVER () AS leftover FROM shares),
quotas AS (SELECT passed_course, base + CASE WHEN by_rem <= leftover THEN 1 ELSE 0 END AS quota FROM ordered),
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.passed_course
                                 ORDER BY md5('42:' || l.enrolment_instance_id), l.enrolment_instance_id) AS r
  FROM labelled l)
SELECT r.enrolment_instance_id, r.passed_course, r.r <= q.quota AS in_test
FROM ranked r JOIN quotas q USING (passed_course)
"""

"""Expected-result SQL for the engagement-kind reports (DuckDB, views named like the tables)."""

from cohortlens.plans.feature_sql import EARLY_CLICK_RECORDS_SQL, EARLY_SUBMISSIONS_SQL

_KEPT = """
kept AS (
  SELECT i.id_student, i.code_module, i.code_presentation, r.date_registration,
         CAST(0.25 AS DOUBLE) * c.module_presentation_length AS early_cutoff,
         CAST(CASE WHEN i.final_result IS NULL THEN NULL
                   WHEN i.final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS INTEGER) AS passed_course
  FROM student_info i
  JOIN student_registration r
    ON r.id_student = i.id_student AND r.code_module = i.code_module AND r.code_presentation = i.code_presentation
  LEFT JOIN courses c ON c.code_module = i.code_module AND c.code_presentation = i.code_presentation
  WHERE r.date_registration IS NOT NULL
    AND (r.date_unregistration IS NULL
         OR r.date_unregistration >= CAST(0.25 AS DOUBLE) * c.module_presentation_length))"""

EARLY_ACTIVITY_BY_TYPE_SQL = f"""
WITH {_KEPT.strip()},
per_type AS (
  SELECT e.id_student, e.code_module, e.code_presentation, v.activity_type,
         coalesce(sum(e.sum_click), 0) AS type_clicks
  FROM ({EARLY_CLICK_RECORDS_SQL}) e JOIN vle v ON v.id_site = e.id_site
  GROUP BY e.id_student, e.code_module, e.code_presentation, v.activity_type)
SELECT p.activity_type, CAST(count(*) AS BIGINT) AS enrolments, CAST(count(k.passed_course) AS BIGINT) AS labelled,
       CASE WHEN count(k.passed_course) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE k.passed_course = 1) AS DOUBLE) / count(k.passed_course) END AS pass_rate,
       avg(p.type_clicks) AS mean_clicks
FROM kept k JOIN per_type p
  ON p.id_student = k.id_student AND p.code_module = k.code_module AND p.code_presentation = k.code_presentation
GROUP BY p.activity_type
"""

SUBMISSION_TIMELINESS_SQL = f"""
WITH {_KEPT.strip()},
timed AS (
  SELECT s.*, CASE WHEN s.due IS NULL THEN 'no_due_day' WHEN s.date_submitted < s.due THEN 'before_due'
                   WHEN s.date_submitted = s.due THEN 'on_due' ELSE 'after_due' END AS timing
  FROM (SELECT e.*, a.date AS due FROM ({EARLY_SUBMISSIONS_SQL}) e
        JOIN assessments a ON a.id_assessment = e.id_assessment) s)
SELECT t.timing, CAST(count(*) AS BIGINT) AS submissions,
       CAST(count(DISTINCT (t.id_student, t.code_module, t.code_presentation)) AS BIGINT) AS enrolments,
       avg(t.score) AS mean_score,
       CAST(count(*) FILTER (WHERE t.failed_assessment = 1) AS DOUBLE) / count(*) AS fail_share,
       CAST(count(DISTINCT (t.id_student, t.code_module, t.code_presentation)) FILTER (WHERE k.passed_course = 1) AS DOUBLE)
         / nullif(count(DISTINCT (t.id_student, t.code_module, t.code_presentation)) FILTER (WHERE k.passed_course IS NOT NULL), 0) AS pass_rate
FROM timed t JOIN kept k
  ON k.id_student = t.id_student AND k.code_module = t.code_module AND k.code_presentation = t.code_presentation
GROUP BY t.timing
"""

EARLY_WEEKLY_ENGAGEMENT_SQL = f"""
WITH {_KEPT.strip()},
labelled AS (SELECT * FROM kept WHERE passed_course IS NOT NULL),
per_week AS (
  SELECT id_student, code_module, code_presentation, CAST(floor(date / 7) AS INTEGER) AS week,
         coalesce(sum(sum_click), 0) AS clicks
  FROM ({EARLY_CLICK_RECORDS_SQL}) e
  GROUP BY id_student, code_module, code_presentation, CAST(floor(date / 7) AS INTEGER)),
weekly AS (
  SELECT w.week, l.passed_course, count(*) AS active_enrolments, sum(w.clicks) AS clicks
  FROM labelled l JOIN per_week w
    ON w.id_student = l.id_student AND w.code_module = l.code_module AND w.code_presentation = l.code_presentation
  GROUP BY w.week, l.passed_course)
SELECT w.week, w.passed_course, CAST(count(*) AS BIGINT) AS enrolments,
       CAST(w.active_enrolments AS BIGINT) AS active_enrolments,
       CAST(w.clicks AS DOUBLE) / count(*) AS mean_clicks
FROM weekly w JOIN labelled l ON l.passed_course = w.passed_course AND l.early_cutoff >= 7 * w.week
GROUP BY w.week, w.passed_course, w.active_enrolments, w.clicks
"""

INACTIVITY_RISK_SQL = f"""
WITH {_KEPT.strip()},
spans AS (
  SELECT row_number() OVER () AS n, *, greatest(0, date_registration) AS first_day, floor(early_cutoff) AS last_day
  FROM kept WHERE passed_course IS NOT NULL),
silent AS (
  SELECT s.n, d.day, d.day - row_number() OVER (PARTITION BY s.n ORDER BY d.day) AS stretch
  FROM spans s JOIN (SELECT unnest(range(0, 1000)) AS day) d ON d.day BETWEEN s.first_day AND s.last_day
  WHERE NOT EXISTS (SELECT 1 FROM ({EARLY_CLICK_RECORDS_SQL}) e
                    WHERE e.id_student = s.id_student AND e.code_module = s.code_module
                      AND e.code_presentation = s.code_presentation AND e.date = d.day)),
longest AS (SELECT n, max(days) AS days FROM (SELECT n, stretch, count(*) AS days FROM silent GROUP BY n, stretch)
            GROUP BY n),
gaps AS (
  SELECT CAST(floor(coalesce(l.days, 0) / 7) AS INTEGER) AS gap_weeks, s.passed_course
  FROM spans s LEFT JOIN longest l USING (n) WHERE s.first_day <= s.last_day),
counts AS (SELECT gap_weeks, count(*) AS total, count(*) FILTER (WHERE passed_course = 1) AS passed
           FROM gaps GROUP BY gap_weeks)
SELECT gap_weeks, o.label AS passed_course_label, CAST(o.n AS BIGINT) AS enrolments,
       round_even(CAST(o.n AS DOUBLE) / total * 100, 0) / 100 AS share
FROM (SELECT gap_weeks, total, unnest([{{'label': 'Pass (%)', 'n': passed}},
                                       {{'label': 'Fail (%)', 'n': total - passed}}]) AS o FROM counts)
"""

"""Expected-result SQL for the feature jobs, written for DuckDB over views named like the tables.

Each constant states what one feature job returns, independently of the Spark
plan, and the tests compare the job with it.  ``FEATURE_CTE`` is the shared
definition of the enrolment feature table (view ``features``) that the report
SQL elsewhere builds on.
"""

_CUTOFF = "CAST({fraction} AS DOUBLE) * module_presentation_length"

COURSE_CUTOFFS_SQL = f"""
SELECT code_module, code_presentation, module_presentation_length,
       {_CUTOFF.format(fraction=0.25)} AS early_cutoff
FROM courses
"""

EARLY_CLICK_RECORDS_SQL = f"""
SELECT v.code_module, v.code_presentation, v.id_student, v.id_site, v.date, v.sum_click,
       {_CUTOFF.format(fraction=0.25)} AS early_cutoff
FROM student_vle v
JOIN courses c ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation
WHERE c.module_presentation_length IS NOT NULL AND v.date <= {_CUTOFF.format(fraction=0.25)}
"""

SUBMISSION_CONTEXT_SQL = f"""
SELECT s.id_assessment, s.id_student, s.date_submitted, s.is_banked, s.score,
       a.code_module, a.code_presentation, a.assessment_type, a.date, a.weight,
       {_CUTOFF.format(fraction=0.25)} AS early_cutoff
FROM student_assessment s
LEFT JOIN assessments a ON a.id_assessment = s.id_assessment
LEFT JOIN courses c ON c.code_module = a.code_module AND c.code_presentation = a.code_presentation
"""

EARLY_SUBMISSIONS_SQL = f"""
SELECT id_assessment, id_student, code_module, code_presentation, assessment_type, weight,
       date_submitted, score, early_cutoff,
       CAST(CASE WHEN score < 40 THEN 1 ELSE 0 END AS INTEGER) AS failed_assessment,
       score * weight AS weighted_score
FROM ({SUBMISSION_CONTEXT_SQL}) x
WHERE assessment_type IS DISTINCT FROM 'Exam' AND date_submitted <= early_cutoff AND score IS NOT NULL
"""

ENGAGEMENT_FEATURES_SQL = f"""
SELECT id_student, code_module, code_presentation,
       CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS sum_click,
       CAST(count(DISTINCT date) AS BIGINT) AS days_clicked
FROM ({EARLY_CLICK_RECORDS_SQL}) e
GROUP BY id_student, code_module, code_presentation
"""

ASSESSMENT_FEATURES_SQL = f"""
SELECT id_student, code_module, code_presentation,
       CASE WHEN sum(weight) = 0 THEN NULL ELSE sum(weighted_score) / sum(weight) END
           AS early_weighted_avg_score,
       CAST(max(failed_assessment) AS INTEGER) AS early_failed_assessment
FROM ({EARLY_SUBMISSIONS_SQL}) e
GROUP BY id_student, code_module, code_presentation
"""

ENROLMENT_CONTEXT_SQL = f"""
SELECT i.code_module, i.code_presentation, i.id_student, i.final_result,
       r.date_registration, r.date_unregistration, c.module_presentation_length,
       {_CUTOFF.format(fraction=0.25)} AS early_cutoff
FROM student_info i
LEFT JOIN student_registration r
  ON r.id_student = i.id_student AND r.code_module = i.code_module
 AND r.code_presentation = i.code_presentation
LEFT JOIN courses c ON c.code_module = i.code_module AND c.code_presentation = i.code_presentation
"""

ACTIVE_ENROLMENTS_SQL = f"""
SELECT * FROM ({ENROLMENT_CONTEXT_SQL}) x
WHERE date_unregistration IS NULL OR date_unregistration >= early_cutoff
"""

# Encodings of the demographic and outcome text, as CASE expressions over student_info columns.
_ENCODINGS = """
       CAST(CASE WHEN i.gender = 'M' THEN 1 WHEN i.gender = 'F' THEN 0 END AS INTEGER) AS gender,
       CAST(CASE WHEN i.disability = 'Y' THEN 1 WHEN i.disability = 'N' THEN 0 END AS INTEGER) AS disability,
       CAST(CASE i.age_band WHEN '0-35' THEN 0 WHEN '35-55' THEN 1 WHEN '55<= ' THEN 2 ELSE -1 END
            AS INTEGER) AS age_band,
       CAST(CASE i.highest_education WHEN 'No Formal quals' THEN 0 WHEN 'Lower Than A Level' THEN 1
            WHEN 'A Level or Equivalent' THEN 2 WHEN 'HE Qualification' THEN 3
            WHEN 'Post Graduate Qualification' THEN 4 ELSE -1 END AS INTEGER) AS highest_education,
       CAST(CASE coalesce(i.imd_band, 'Unknown') WHEN '0-10%' THEN 0 WHEN '10-20%' THEN 1
            WHEN '20-30%' THEN 2 WHEN '30-40%' THEN 3 WHEN '40-50%' THEN 4 WHEN '50-60%' THEN 5
            WHEN '60-70%' THEN 6 WHEN '70-80%' THEN 7 WHEN '80-90%' THEN 8 WHEN '90-100%' THEN 9
            WHEN 'Unknown' THEN 10 ELSE -1 END AS INTEGER) AS imd_band,
       CAST(CASE WHEN i.final_result IS NULL THEN NULL
                 WHEN i.final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS INTEGER) AS passed_course"""

ENCODED_STUDENT_INFO_SQL = f"""
SELECT i.id_student, i.code_module, i.code_presentation, {_ENCODINGS}
FROM student_info i
"""


def combined_sql(fraction: float, pass_mark: float = 40.0) -> str:
    """Expected-result SQL of the combined enrolment table (before registration filter and filling)."""
    cut = _CUTOFF.format(fraction=fraction)
    return f"""
WITH cut AS (
  SELECT code_module, code_presentation, module_presentation_length, {cut} AS early_cutoff FROM courses),
eng AS (
  SELECT v.id_student, v.code_module, v.code_presentation,
         CAST(coalesce(sum(v.sum_click), 0) AS BIGINT) AS sum_click,
         CAST(count(DISTINCT v.date) AS BIGINT) AS days_clicked
  FROM student_vle v JOIN cut c ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation
  WHERE v.date <= c.early_cutoff
  GROUP BY v.id_student, v.code_module, v.code_presentation),
sub AS (
  SELECT s.id_student, a.code_module, a.code_presentation, a.weight, s.score * a.weight AS ws,
         CASE WHEN s.score < {pass_mark} THEN 1 ELSE 0 END AS failed
  FROM student_assessment s
  LEFT JOIN assessments a ON a.id_assessment = s.id_assessment
  LEFT JOIN cut c ON c.code_module = a.code_module AND c.code_presentation = a.code_presentation
  WHERE a.assessment_type IS DISTINCT FROM 'Exam' AND s.date_submitted <= c.early_cutoff
    AND s.score IS NOT NULL),
ass AS (
  SELECT id_student, code_module, code_presentation,
         CASE WHEN sum(weight) = 0 THEN NULL ELSE sum(ws) / sum(weight) END AS early_weighted_avg_score,
         CAST(max(failed) AS INTEGER) AS early_failed_assessment
  FROM sub GROUP BY id_student, code_module, code_presentation),
ctx AS (
  SELECT i.*, r.date_registration, r.date_unregistration, c.module_presentation_length, c.early_cutoff
  FROM student_info i
  LEFT JOIN student_registration r
    ON r.id_student = i.id_student AND r.code_module = i.code_module
   AND r.code_presentation = i.code_presentation
  LEFT JOIN cut c ON c.code_module = i.code_module AND c.code_presentation = i.code_presentation
  WHERE r.date_unregistration IS NULL OR r.date_unregistration >= c.early_cutoff)
SELECT i.code_module, i.code_presentation, i.id_student,
       CAST(CASE WHEN i.gender = 'M' THEN 1 WHEN i.gender = 'F' THEN 0 END AS INTEGER) AS gender,
       i.region,
       CAST(CASE i.highest_education WHEN 'No Formal quals' THEN 0 WHEN 'Lower Than A Level' THEN 1
            WHEN 'A Level or Equivalent' THEN 2 WHEN 'HE Qualification' THEN 3
            WHEN 'Post Graduate Qualification' THEN 4 ELSE -1 END AS INTEGER) AS highest_education,
       CAST(CASE coalesce(i.imd_band, 'Unknown') WHEN '0-10%' THEN 0 WHEN '10-20%' THEN 1
            WHEN '20-30%' THEN 2 WHEN '30-40%' THEN 3 WHEN '40-50%' THEN 4 WHEN '50-60%' THEN 5
            WHEN '60-70%' THEN 6 WHEN '70-80%' THEN 7 WHEN '80-90%' THEN 8 WHEN '90-100%' THEN 9
            WHEN 'Unknown' THEN 10 ELSE -1 END AS INTEGER) AS imd_band,
       CAST(CASE i.age_band WHEN '0-35' THEN 0 WHEN '35-55' THEN 1 WHEN '55<= ' THEN 2 ELSE -1 END
            AS INTEGER) AS age_band,
       i.num_of_prev_attempts, i.studied_credits,
       CAST(CASE WHEN i.disability = 'Y' THEN 1 WHEN i.disability = 'N' THEN 0 END AS INTEGER) AS disability,
       i.final_result, i.date_registration, i.date_unregistration, i.module_presentation_length,
       i.early_cutoff, e.sum_click, e.days_clicked, a.early_weighted_avg_score,
       a.early_failed_assessment,
       CAST(i.id_student AS VARCHAR) || '_' || i.code_module || '_' || i.code_presentation
           AS enrolment_instance_id,
       CAST(CASE WHEN a.early_weighted_avg_score IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_early_assessment,
       CAST(CASE WHEN i.final_result IS NULL THEN NULL
                 WHEN i.final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS INTEGER) AS passed_course
FROM ctx i
LEFT JOIN eng e ON e.id_student = i.id_student AND e.code_module = i.code_module
               AND e.code_presentation = i.code_presentation
LEFT JOIN ass a ON a.id_student = i.id_student AND a.code_module = i.code_module
               AND a.code_presentation = i.code_presentation
"""


def features_sql(fraction: float, pass_mark: float = 40.0) -> str:
    """Expected-result SQL of the enrolment feature table at one cutoff fraction."""
    return f"""
SELECT passed_course, enrolment_instance_id, date_registration, gender, age_band, region, imd_band,
       highest_education, disability, studied_credits, num_of_prev_attempts,
       coalesce(sum_click, 0) AS sum_click, coalesce(days_clicked, 0) AS days_clicked,
       has_early_assessment, early_weighted_avg_score,
       CAST(coalesce(early_failed_assessment, 0) AS INTEGER) AS early_failed_assessment,
       code_module, code_presentation
FROM ({combined_sql(fraction, pass_mark)}) c
WHERE date_registration IS NOT NULL
"""


COMBINED_DATASET_SQL = f"""
SELECT code_module, code_presentation, id_student, gender, region, highest_education, imd_band, age_band,
       num_of_prev_attempts, studied_credits, disability, final_result, date_registration,
       date_unregistration, module_presentation_length, early_cutoff,
       coalesce(sum_click, 0) AS sum_click, coalesce(days_clicked, 0) AS days_clicked,
       early_weighted_avg_score, CAST(coalesce(early_failed_assessment, 0) AS INTEGER) AS early_failed_assessment,
       enrolment_instance_id, has_early_assessment, passed_course
FROM ({combined_sql(0.25)}) c
WHERE date_registration IS NOT NULL
"""

ENROLMENT_FEATURES_SQL = features_sql(0.25)

# Prefix for report SQL: the feature table as a view named ``features``.
FEATURE_CTE = f"WITH features AS ({ENROLMENT_FEATURES_SQL})\n"

CUTOFF_FRACTION_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({f} AS DOUBLE) AS fraction, CAST(count(*) AS BIGINT) AS feature_rows,
       CAST(count(*) FILTER (WHERE passed_course = 1) AS BIGINT) AS passed,
       CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS total_clicks,
       CAST(count(*) FILTER (WHERE sum_click > 0) AS BIGINT) AS with_clicks,
       CAST(count(*) FILTER (WHERE has_early_assessment = 1) AS BIGINT) AS with_score,
       CAST(count(*) FILTER (WHERE early_failed_assessment = 1) AS BIGINT) AS early_failed
FROM ({features_sql(f)}) f{i}""" for i, f in enumerate([0.1, 0.25, 0.5]))

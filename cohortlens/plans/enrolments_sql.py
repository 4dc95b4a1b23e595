"""SQL that states the results of the jobs on enrolment records."""

from __future__ import annotations

from cohortlens.plans.enrolments import INFO_COLUMNS, LEVELS

_KEY = "id_student, code_module, code_presentation"


def _level(column: str) -> str:
    plain = "lower(regexp_replace({}, '[\\s%]', '', 'g'))".format
    cases = " ".join(f"WHEN {plain(column)} = {plain(repr(v))} THEN {v!r}" for v in LEVELS[column])
    return f"CASE {cases} ELSE {column} END AS {column}"


CLEAN_ENROLMENTS_SQL = f"""
WITH spellings AS (
    SELECT region, lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS key, count(*) AS n FROM student_info WHERE region IS NOT NULL GROUP BY region),
best AS (SELECT key, first(region ORDER BY n DESC, region) AS best FROM spellings GROUP BY key),
regions AS (SELECT region, best FROM spellings JOIN best USING (key)),
info AS (SELECT DISTINCT {", ".join("coalesce(best, region) AS region" if c == "region" else _level(c) if c in LEVELS else c for c in INFO_COLUMNS)}
         FROM student_info LEFT JOIN regions USING (region)),
registration AS (SELECT DISTINCT {_KEY}, date_registration, date_unregistration FROM student_registration),
several AS (SELECT {_KEY} FROM info GROUP BY ALL HAVING count(*) > 1 UNION SELECT {_KEY} FROM registration GROUP BY ALL HAVING count(*) > 1)
SELECT {_KEY}, {", ".join(c for c in INFO_COLUMNS if c not in _KEY)}, date_registration, date_unregistration
FROM info LEFT JOIN registration USING ({_KEY}) ANTI JOIN several USING ({_KEY})
"""

WITHDRAWAL_TIMELINE_SQL = """
WITH rows AS (
    SELECT code_module, date_registration AS first, least(module_presentation_length, coalesce(date_unregistration, module_presentation_length)) AS last,
           coalesce(date_unregistration <= module_presentation_length, false) AS left_early
    FROM student_info JOIN student_registration USING (id_student, code_module, code_presentation) JOIN courses USING (code_module, code_presentation)
    WHERE date_registration IS NOT NULL AND module_presentation_length IS NOT NULL),
days AS (SELECT code_module, last AS day, count(*) AS withdrew FROM rows WHERE left_early AND first <= last AND last >= 0 GROUP BY ALL),
counted AS (SELECT d.code_module, d.day, count(*) AS at_risk, any_value(withdrew) AS withdrew
            FROM days d JOIN rows r ON r.code_module = d.code_module AND r.first <= d.day AND d.day <= r.last GROUP BY ALL)
SELECT code_module, day, at_risk, withdrew,
       product(1 - withdrew / at_risk) OVER (PARTITION BY code_module ORDER BY day) AS retained
FROM counted
"""

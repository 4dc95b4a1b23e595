"""cohortlens: early-warning analytics for course enrolments on Apache Spark.

The library turns a course catalogue, enrolment records, scored submissions and a
daily click log into one feature row per enrolment as of an early cutoff day, then
profiles, tabulates, models and explains those rows.  Everything is expressed as
DataFrame plans so Catalyst can prune, push down and pick join strategies.

Sub-packages:

* ``sources``   - typed readers for the seven course tables and CSV import/export.
* ``functions`` - Column expressions (cutoffs, encoders, rounding, keys).
* ``operators`` - reusable DataFrame operators (features, rates, quantiles,
  correlation, sampling, metrics, profiling, sketches).
* ``plans``     - end-to-end jobs of the form ``job(spark, folder) -> DataFrame``.
* ``streaming`` - incremental versions of the feature aggregates.
"""

ENROLMENT_KEY = ["id_student", "code_module", "code_presentation"]
COURSE_KEY = ["code_module", "code_presentation"]

__all__ = ["ENROLMENT_KEY", "COURSE_KEY"]

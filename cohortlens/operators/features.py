"""Early-warning feature operators.

The feature job keeps only what was known by an early cutoff day of each course
run (a fraction of the run's length) and condenses it into one row per enrolment:

* clicks on or before the cutoff -> total clicks and distinct active days;
* scored, non-exam work submitted by the cutoff -> weighted average score and a
  flag for any failed piece of work;
* enrolments still registered at the cutoff, with a registration day, get those
  features, encoded demographics and a pass/fail label.

Every operator accepts one cutoff fraction or several.  With several, the cutoff
table carries a ``fraction`` column and all features are keyed by fraction as well, so
a sweep over fractions scans each fact table once.  Clicks are added up per day first, for
all fractions side by side, so no click row is copied.

Plan shape: the course table (one row per course run) is broadcast after a size
check; fact tables are aggregated per enrolment before any join to enrolment
rows, so the only large shuffles are the partial-aggregate exchanges keyed by
enrolment.  All enrolment-keyed frames use the same key order, so the final
joins reuse the aggregates' hash partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import COURSE_KEY, ENROLMENT_KEY
from cohortlens.functions.expressions import (
    AGE_BANDS, EDUCATION_LEVELS, IMD_BANDS, PASSING_RESULTS, binary_code, below_flag,
    composite_key, cutoff_day, fill_missing, member_flag, ordinal_code, presence_flag, safe_ratio,
)
from cohortlens.operators.joins import BROADCAST_ROW_LIMIT, sized_broadcast

DEFAULT_FRACTION = 0.25
DEFAULT_PASS_MARK = 40.0

# Column order of the enrolment feature table.
FEATURE_COLUMNS = [
    "passed_course", "enrolment_instance_id", "date_registration", "gender", "age_band",
    "region", "imd_band", "highest_education", "disability", "studied_credits",
    "num_of_prev_attempts", "sum_click", "days_clicked", "has_early_assessment",
    "early_weighted_avg_score", "early_failed_assessment", "code_module", "code_presentation",
]

# Column order of the combined enrolment table (all working columns, before projection).
COMBINED_COLUMNS = [
    "code_module", "code_presentation", "id_student", "gender", "region", "highest_education",
    "imd_band", "age_band", "num_of_prev_attempts", "studied_credits", "disability",
    "final_result", "date_registration", "date_unregistration", "module_presentation_length",
    "early_cutoff", "sum_click", "days_clicked", "early_weighted_avg_score",
    "early_failed_assessment", "enrolment_instance_id", "has_early_assessment", "passed_course",
]


def _fractions(fraction: float | Sequence[float]) -> list[float] | None:
    """None for a single fraction, else the list of fractions."""
    if isinstance(fraction, (int, float)):
        return None
    return [float(f) for f in fraction]


def cutoff_table(courses: DataFrame, fraction: float | Sequence[float] = DEFAULT_FRACTION) -> DataFrame:
    """Course runs with their cutoff day; one row per run, or per run and fraction for a list."""
    fractions = _fractions(fraction)
    base = courses.select(*COURSE_KEY, "module_presentation_length")
    if fractions is None:
        return base.withColumn("early_cutoff", cutoff_day("module_presentation_length", fraction))
    return (base.withColumn("fraction", F.explode(F.array(*[F.lit(f) for f in fractions])))
                .withColumn("early_cutoff", cutoff_day("module_presentation_length", F.col("fraction"))))


def course_cutoffs(courses: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Every course row with its unrounded cutoff day (NULL when the length is NULL)."""
    return courses.withColumn("early_cutoff", cutoff_day("module_presentation_length", fraction))


@dataclass
class Cutoffs:
    """A cutoff table ready for joining: size-checked broadcast marks and a static day bound."""
    table: DataFrame
    known: DataFrame
    latest: int | None
    extra_keys: list[str]


def prepare_cutoffs(cutoffs: DataFrame | Cutoffs, max_rows: int = BROADCAST_ROW_LIMIT) -> Cutoffs:
    """Check the cutoff table's size and latest cutoff in one small aggregate.

    The table is marked for broadcast only if it holds at most ``max_rows`` rows.  The
    latest whole cutoff day is a static bound Parquet can skip row groups with.
    """
    if isinstance(cutoffs, Cutoffs):
        return cutoffs
    rows, latest = cutoffs.agg(F.count(F.lit(1)), F.max("early_cutoff")).first()
    mark = F.broadcast if rows <= max_rows else (lambda df: df)
    known = cutoffs.where(F.col("early_cutoff").isNotNull()).drop("module_presentation_length")
    return Cutoffs(table=mark(cutoffs), known=mark(known),
                   latest=None if latest is None else int(math.floor(latest)),
                   extra_keys=["fraction"] if "fraction" in cutoffs.columns else [])


def early_clicks(student_vle: DataFrame, cutoffs: DataFrame | Cutoffs) -> DataFrame:
    """Click records on or before their run's cutoff (negative days count, repeats kept).

    Records of runs missing from ``cutoffs`` or with a NULL length drop out.  A static
    ``date <= latest cutoff`` filter is added first; it never changes the result but
    reaches the Parquet scan, which can skip row groups of late days.
    """
    cut = prepare_cutoffs(cutoffs)
    bound = F.lit(False) if cut.latest is None else (F.col("date") <= F.lit(cut.latest))
    joined = student_vle.where(bound).join(cut.known, COURSE_KEY, "inner")
    cols = [*COURSE_KEY] + [c for c in student_vle.columns if c not in COURSE_KEY] + cut.extra_keys + ["early_cutoff"]
    return joined.where(F.col("date") <= F.col("early_cutoff")).select(*cols)


def early_click_records(student_vle: DataFrame, courses: DataFrame,
                        fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Click records that fall on or before their course run's cutoff day."""
    return early_clicks(student_vle, cutoff_table(courses, fraction))


def engagement_features(clicks: DataFrame) -> DataFrame:
    """Per enrolment with early records: total clicks (NULLs ignored, 0 if all NULL) and distinct days."""
    keys = ENROLMENT_KEY + (["fraction"] if "fraction" in clicks.columns else [])
    return clicks.groupBy(*keys).agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("sum_click"),
        F.countDistinct("date").cast("bigint").alias("days_clicked"),
    )


def engagement_at_cutoffs(student_vle: DataFrame, courses: DataFrame, fractions: Sequence[float],
                          latest: int | None) -> DataFrame:
    """``engagement_features`` for each of several cutoff ``fractions``; none is later than day ``latest``."""
    runs = courses.where(F.col("module_presentation_length").isNotNull()).select(
        *COURSE_KEY, *[cutoff_day("module_presentation_length", f).alias(f"_cutoff{i}") for i, f in enumerate(fractions)])
    bound = F.lit(False) if latest is None else (F.col("date") <= F.lit(latest))
    early = [F.col("date") <= F.col(f"_cutoff{i}") for i in range(len(fractions))]
    days = student_vle.where(bound).join(sized_broadcast(runs), COURSE_KEY).groupBy(*ENROLMENT_KEY, "date").agg(
        *[F.sum(F.when(e, F.col("sum_click"))).alias(f"_clicks{i}") for i, e in enumerate(early)],
        *[F.max(e.cast("int")).alias(f"_active{i}") for i, e in enumerate(early)])
    totals = days.groupBy(*ENROLMENT_KEY).agg(
        *[F.sum(f"{c}{i}").alias(f"{c}{i}") for c in ("_clicks", "_active") for i in range(len(fractions))])
    rows = [F.struct(F.lit(float(f)).alias("fraction"), F.coalesce(f"_clicks{i}", F.lit(0)).cast("bigint").alias("sum_click"),
                     F.col(f"_active{i}").cast("bigint").alias("days_clicked")) for i, f in enumerate(fractions)]
    return totals.select(*ENROLMENT_KEY, F.inline(F.array(*rows))).where(F.col("days_clicked") > 0)


def submission_context(student_assessment: DataFrame, assessments: DataFrame,
                       cutoffs: DataFrame | Cutoffs) -> DataFrame:
    """Every submission with its assessment's run, type, due day and weight, and the run's cutoff.

    Unknown assessment ids keep their row with NULLs in the added columns.
    """
    cut = prepare_cutoffs(cutoffs)
    lookup = assessments.select("id_assessment", *COURSE_KEY, "assessment_type", "date", "weight")
    ctx = student_assessment.join(sized_broadcast(lookup), "id_assessment", "left")
    ctx = ctx.join(cut.table.drop("module_presentation_length"), COURSE_KEY, "left")
    cols = ["id_assessment", "id_student", "date_submitted", "is_banked", "score", *COURSE_KEY,
            "assessment_type", "date", "weight"] + cut.extra_keys + ["early_cutoff"]
    return ctx.select(*cols)


def early_submissions(context: DataFrame, pass_mark: float = DEFAULT_PASS_MARK) -> DataFrame:
    """Scored, non-exam submissions handed in by the cutoff, with a fail flag and weighted score.

    A NULL assessment type is not an exam and is kept; a NULL cutoff drops the row;
    the due day plays no part.
    """
    extra = [c for c in ["fraction"] if c in context.columns]
    kept = context.where(
        ~F.col("assessment_type").eqNullSafe("Exam")
        & (F.col("date_submitted") <= F.col("early_cutoff"))
        & F.col("score").isNotNull())
    return kept.select(
        "id_assessment", "id_student", *COURSE_KEY, "assessment_type", "weight",
        "date_submitted", "score", *extra, "early_cutoff",
        below_flag("score", pass_mark).alias("failed_assessment"),
        (F.col("score") * F.col("weight")).alias("weighted_score"),
    )


def early_work(student_assessment: DataFrame, assessments: DataFrame, cutoffs: DataFrame | Cutoffs,
               pass_mark: float = DEFAULT_PASS_MARK) -> DataFrame:
    """``early_submissions`` of ``submission_context``, with a pushed-down bound on the submission day."""
    cut = prepare_cutoffs(cutoffs)
    bound = F.lit(False) if cut.latest is None else (F.col("date_submitted") <= F.lit(cut.latest))
    scored = student_assessment.where(F.col("score").isNotNull() & bound)
    return early_submissions(submission_context(scored, assessments, cut), pass_mark)


def assessment_features(submissions: DataFrame) -> DataFrame:
    """Per enrolment with early work: weighted average score (NULL if all weights are 0) and fail flag."""
    keys = ENROLMENT_KEY + (["fraction"] if "fraction" in submissions.columns else [])
    return submissions.groupBy(*keys).agg(
        safe_ratio(F.sum("weighted_score"), F.sum("weight")).alias("early_weighted_avg_score"),
        F.max("failed_assessment").cast("int").alias("early_failed_assessment"),
    )


def enrolment_context(student_info: DataFrame, student_registration: DataFrame,
                      cutoffs: DataFrame | Cutoffs, fractions: Sequence[float] | None = None) -> DataFrame:
    """Every student_info row with registration days, course length and cutoff (repeated keys multiply).

    For a sweep (``fractions`` given, ``cutoffs`` keyed by fraction too) every row appears
    once per fraction, also for runs the course table lacks.
    """
    registration = student_registration.select(*ENROLMENT_KEY, "date_registration", "date_unregistration")
    ctx = student_info.join(registration, ENROLMENT_KEY, "left")
    keys = list(COURSE_KEY)
    if fractions is not None:
        ctx = ctx.withColumn("fraction", F.explode(F.array(*[F.lit(float(f)) for f in fractions])))
        keys.append("fraction")
    return ctx.join(prepare_cutoffs(cutoffs).table, keys, "left")


def active_enrolments(context: DataFrame) -> DataFrame:
    """Rows still registered at the cutoff: never withdrew, or withdrew on or after the cutoff day."""
    return context.where(F.col("date_unregistration").isNull()
                         | (F.col("date_unregistration") >= F.col("early_cutoff")))


def encoded_columns() -> dict[str, object]:
    """Integer codes of the demographic and outcome text columns of student_info."""
    return {
        "gender": binary_code("gender", "M", "F"),
        "disability": binary_code("disability", "Y", "N"),
        "age_band": ordinal_code("age_band", AGE_BANDS),
        "highest_education": ordinal_code("highest_education", EDUCATION_LEVELS),
        "imd_band": ordinal_code(fill_missing("imd_band", "Unknown"), IMD_BANDS),
        "passed_course": member_flag("final_result", PASSING_RESULTS),
    }


def encode_student_info(student_info: DataFrame) -> DataFrame:
    """student_info with its demographic text replaced by codes and a pass/fail label added."""
    return student_info.withColumns(encoded_columns())


def combined_enrolments(tables: dict[str, DataFrame], fraction: float | Sequence[float] = DEFAULT_FRACTION,
                        pass_mark: float = DEFAULT_PASS_MARK) -> DataFrame:
    """Enrolments still registered at the cutoff, encoded, with early features joined but not yet filled.

    Rows without a registration day are still present and enrolments without
    early clicks or work have NULL features; ``fill_features`` finishes the job.
    """
    cutoffs = prepare_cutoffs(cutoff_table(tables["courses"], fraction))
    extra = cutoffs.extra_keys
    keys = ENROLMENT_KEY + extra
    fractions = _fractions(fraction)
    if fractions is None:
        engagement = engagement_features(early_clicks(tables["student_vle"], cutoffs))
    else:
        engagement = engagement_at_cutoffs(tables["student_vle"], tables["courses"], fractions, cutoffs.latest)
    work = assessment_features(early_work(tables["student_assessment"], tables["assessments"],
                                          cutoffs, pass_mark))
    active = active_enrolments(enrolment_context(tables["student_info"], tables["student_registration"],
                                                 cutoffs, fractions))
    joined = active.join(engagement, keys, "left").join(work, keys, "left")
    derived = dict(encoded_columns())
    derived["enrolment_instance_id"] = composite_key("id_student", "code_module", "code_presentation")
    derived["has_early_assessment"] = presence_flag("early_weighted_avg_score")
    return joined.withColumns(derived).select(*extra, *COMBINED_COLUMNS)


def fill_features(combined: DataFrame) -> DataFrame:
    """Drop rows without a registration day; missing clicks, days and fail flag become 0."""
    return (combined.where(F.col("date_registration").isNotNull())
            .fillna(0, subset=["sum_click", "days_clicked", "early_failed_assessment"]))


def feature_projection(filled: DataFrame) -> DataFrame:
    """The enrolment feature table's columns in their fixed order (plus ``fraction`` for a sweep)."""
    extra = [c for c in ["fraction"] if c in filled.columns]
    return filled.select(*extra, *FEATURE_COLUMNS)


def enrolment_feature_frame(tables: dict[str, DataFrame], fraction: float | Sequence[float] = DEFAULT_FRACTION,
                            pass_mark: float = DEFAULT_PASS_MARK) -> DataFrame:
    """The lazy plan of the enrolment feature table: one row per kept enrolment row."""
    return feature_projection(fill_features(combined_enrolments(tables, fraction, pass_mark)))

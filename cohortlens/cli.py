"""Command-line runner: ``python -m cohortlens.cli JOB FOLDER OUTPUT [--format parquet|csv]``.

Runs one job over the course tables in FOLDER and writes its result to OUTPUT, a
new folder.  ``python -m cohortlens.cli --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from cohortlens.plans import approximate, engagement, enrolments, explain, features, model, quality, reports, segments
from cohortlens.session import build_session
from cohortlens.sources.csv import write_csv
from cohortlens.streaming import features as streams

JOBS = {
    **{name: getattr(features, name) for name in [
        "course_cutoffs", "early_click_records", "submission_context", "early_submissions",
        "engagement_features", "assessment_features", "enrolment_context", "active_enrolments",
        "encoded_student_info", "enrolment_features", "cutoff_fraction_sweep",
        "features_from_csv"]},
    **{name: getattr(reports, name) for name in [
        "outcome_by_early_failure", "outcome_by_prev_attempts", "outcome_by_click_quartile",
        "outcome_by_imd_band", "outcome_by_module", "outcome_by_presentation", "risk_factor_report",
        "outcome_class_balance", "outcome_by_demographics", "outcome_by_assessment_presence",
        "click_quartile_edges", "click_quartiles", "numeric_correlation_matrix", "pair_distribution",
        "class_density", "feature_means_by_outcome", "course_outcome_summary", "cutoff_attrition",
        "click_cutoff_reduction"]},
    **{name: getattr(quality, name) for name in [
        "load_catalog", "table_profile", "column_info", "key_integrity_report", "orphan_reference_report",
        "missing_summary", "combined_dataset_export"]},
    **{name: getattr(model, name) for name in [
        "one_hot_design_matrix", "stratified_split", "risk_model", "forest_test_predictions",
        "classification_report", "roc_auc", "feature_importance", "top_feature_correlation",
        "at_risk_scoring", "cutoff_sweep_auc", "smote_oversample", "balanced_risk_model",
        "risk_errors_by_group", "next_presentation_forecast"]},
    **{name: getattr(approximate, name) for name in [
        "approx_click_quartile_edges", "approx_course_click_percentiles", "approx_site_reach"]},
    **{name: getattr(engagement, name) for name in ["early_activity_by_type", "submission_timeliness",
                                                              "early_weekly_engagement", "inactivity_risk"]},
    **{name: getattr(explain, name) for name in ["at_risk_reasons", "risk_factor_odds"]},
    **{name: getattr(enrolments, name) for name in ["clean_enrolments", "withdrawal_timeline"]},
    "csv_import_report": quality.csv_import_report,
    "engagement_clustering": segments.engagement_clustering,
    "early_engagement_stream": streams.early_engagement_stream,
    "early_assessment_stream": streams.early_assessment_stream,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for each course table")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.folder and args.output) or args.job not in JOBS:
        parser.error("give a known JOB, a FOLDER and an OUTPUT folder")
    spark = build_session(args.master or "local[*]")
    result = JOBS[args.job](spark, args.folder)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

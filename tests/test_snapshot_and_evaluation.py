"""Snapshot-line parsing, model evaluation and search-log reports against DuckDB."""

import pytest

from gradeline.plans import evaluation, snapshots
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("snapshot_run_catalog", snapshots.snapshot_run_catalog, snapshots.SNAPSHOT_RUN_CATALOG_SQL),
    ("parse_ungraded_lines", snapshots.parse_ungraded_lines, snapshots.PARSE_UNGRADED_LINES_SQL),
    ("parse_graded_lines", snapshots.parse_graded_lines, snapshots.PARSE_GRADED_LINES_SQL),
    ("model_input_rows", snapshots.model_input_rows, snapshots.MODEL_INPUT_ROWS_SQL),
    ("snapshot_line_quarantine", snapshots.snapshot_line_quarantine, snapshots.SNAPSHOT_LINE_QUARANTINE_SQL),
    ("snapshot_grade_counts", snapshots.snapshot_grade_counts, snapshots.SNAPSHOT_GRADE_COUNTS_SQL),
    ("snapshot_changes", snapshots.snapshot_changes, snapshots.SNAPSHOT_CHANGES_SQL),
    ("probability_calibration", evaluation.probability_calibration, evaluation.PROBABILITY_CALIBRATION_SQL),
    ("model_metrics", evaluation.model_metrics, evaluation.MODEL_METRICS_SQL),
    ("class_report", evaluation.class_report, evaluation.CLASS_REPORT_SQL),
    ("confusion_matrix", evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    ("best_scored_model", evaluation.best_scored_model, evaluation.BEST_SCORED_MODEL_SQL),
    ("trial_leaderboard", evaluation.trial_leaderboard, evaluation.TRIAL_LEADERBOARD_SQL),
    ("best_trial", evaluation.best_trial, evaluation.BEST_TRIAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_matches_sql(query(spark, root), root, sql)

"""Reports over raw violations and inspection groups, checked against DuckDB."""

import pytest

from gradeline.plans import enrichment, etl, inspections
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("clean_violations", inspections.clean_violations, inspections.CLEAN_VIOLATIONS_SQL),
    ("null_row_quarantine", inspections.null_row_quarantine, inspections.NULL_ROW_QUARANTINE_SQL),
    ("critical_flag_profile", inspections.critical_flag_profile, inspections.CRITICAL_FLAG_PROFILE_SQL),
    ("inspection_code_sets", inspections.inspection_code_sets, inspections.INSPECTION_CODE_SETS_SQL),
    ("graded_rows", inspections.graded_rows, inspections.GRADED_ROWS_SQL),
    ("ungraded_rows", inspections.ungraded_rows, inspections.UNGRADED_ROWS_SQL),
    (
        "ungraded_with_missing_grades",
        inspections.ungraded_with_missing_grades,
        inspections.UNGRADED_WITH_MISSING_GRADES_SQL,
    ),
    ("split_inspections", inspections.split_inspections, inspections.SPLIT_INSPECTIONS_SQL),
    ("repeated_output_rows", inspections.repeated_output_rows, inspections.REPEATED_OUTPUT_ROWS_SQL),
    ("codes_per_inspection", inspections.codes_per_inspection, inspections.CODES_PER_INSPECTION_SQL),
    (
        "grade_mix_by_inspection_type",
        inspections.grade_mix_by_inspection_type,
        inspections.GRADE_MIX_BY_INSPECTION_TYPE_SQL,
    ),
    ("code_frequency_by_grade", inspections.code_frequency_by_grade, inspections.CODE_FREQUENCY_BY_GRADE_SQL),
    ("code_pair_counts", inspections.code_pair_counts, inspections.CODE_PAIR_COUNTS_SQL),
    ("monthly_grade_trend", inspections.monthly_grade_trend, inspections.MONTHLY_GRADE_TREND_SQL),
    (
        "score_distribution_by_grade",
        inspections.score_distribution_by_grade,
        inspections.SCORE_DISTRIBUTION_BY_GRADE_SQL,
    ),
    ("shared_name_merges", inspections.shared_name_merges, inspections.SHARED_NAME_MERGES_SQL),
    ("violation_code_catalog", inspections.violation_code_catalog, inspections.VIOLATION_CODE_CATALOG_SQL),
    (
        "establishment_inspection_history",
        inspections.establishment_inspection_history,
        inspections.ESTABLISHMENT_INSPECTION_HISTORY_SQL,
    ),
    (
        "establishment_latest_grade",
        inspections.establishment_latest_grade,
        inspections.ESTABLISHMENT_LATEST_GRADE_SQL,
    ),
    (
        "establishment_grade_changes",
        inspections.establishment_grade_changes,
        inspections.ESTABLISHMENT_GRADE_CHANGES_SQL,
    ),
    ("score_grade_agreement", inspections.score_grade_agreement, inspections.SCORE_GRADE_AGREEMENT_SQL),
    ("recurring_violations", inspections.recurring_violations, inspections.RECURRING_VIOLATIONS_SQL),
    ("ungraded_outcomes", enrichment.ungraded_outcomes, enrichment.UNGRADED_OUTCOMES_SQL),
    ("inspection_history_features", inspections.inspection_history_features, inspections.INSPECTION_HISTORY_FEATURES_SQL),
    ("nearby_citations", inspections.nearby_citations, inspections.NEARBY_CITATIONS_SQL),
    ("current_grade_list_job", enrichment.current_grade_list_job, enrichment.CURRENT_GRADE_LIST_SQL),
    ("recorded_grade_audit", enrichment.recorded_grade_audit, enrichment.RECORDED_GRADE_AUDIT_SQL),
    ("prediction_reasons", enrichment.prediction_reasons, enrichment.PREDICTION_REASONS_SQL),
    ("raw_value_audit", inspections.raw_value_audit, inspections.RAW_VALUE_AUDIT_SQL),
    ("duplicate_raw_rows", inspections.duplicate_raw_rows, inspections.DUPLICATE_RAW_ROWS_SQL),
    ("etl_job", etl.etl_job, etl.ETL_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_matches_sql(query(spark, root), root, sql)

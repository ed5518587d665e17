"""Training rows, the split, naive Bayes and its predictions checked against DuckDB."""

import pytest

from gradeline.plans import enrichment, snapshots, training
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("train_test_split", training.train_test_split, training.TRAIN_TEST_SPLIT_SQL),
    ("feature_vocabulary", training.feature_vocabulary, training.FEATURE_VOCABULARY_SQL),
    ("label_index", training.label_index, training.LABEL_INDEX_SQL),
    ("naive_bayes_model", training.naive_bayes_model, training.NAIVE_BAYES_MODEL_SQL),
    ("score_test_split", training.score_test_split, training.SCORE_TEST_SPLIT_SQL),
    ("naive_bayes_test_metrics", training.naive_bayes_test_metrics, training.NAIVE_BAYES_TEST_METRICS_SQL),
    ("test_class_report", training.test_class_report, training.TEST_CLASS_REPORT_SQL),
    (
        "naive_bayes_smoothing_search",
        training.naive_bayes_smoothing_search,
        training.NAIVE_BAYES_SMOOTHING_SEARCH_SQL,
    ),
    ("predict_grade", enrichment.predict_grade, enrichment.PREDICT_GRADE_SQL),
    (
        "predict_grade_sql_function",
        enrichment.predict_grade_sql_function,
        enrichment.PREDICT_GRADE_SQL_FUNCTION_SQL,
    ),
    ("enriched_grade_summary", enrichment.enriched_grade_summary, enrichment.ENRICHED_GRADE_SUMMARY_SQL),
    ("enrich_missing_grades", enrichment.enrich_missing_grades, enrichment.ENRICH_MISSING_GRADES_SQL),
    ("model_input_rows", snapshots.model_input_rows, snapshots.MODEL_INPUT_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_model_query_matches_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_matches_sql(query(spark, root), root, sql, digits=5)

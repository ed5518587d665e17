"""A saved model is replaced in one step, and only by a better one."""

import pytest

from gradeline.models import persistence
from gradeline.models.linear import LinearGradeModel
from gradeline.models.persistence import load_model, save_model, saved_model_id
from gradeline.plans import enrichment, inspections, training
from tests.conftest import data_dir


def constant_model(bias):
    """A made-up model that knows no feature but the flag and the score."""
    return LinearGradeModel("naive_bayes", ["A", "B", "C"], ["critical_flag", "score"], [[0.0, 0.0]] * 3, [bias, 0.0, 0.0])


def test_an_interrupted_save_changes_nothing(spark, scratch, monkeypatch):
    write, left = persistence.write_text, []

    def failing(*args):
        if not left:
            raise OSError("made up: the store is gone")
        left.pop()
        write(*args)

    monkeypatch.setattr(persistence, "write_text", failing)
    for steps in range(3):
        left[:] = [None] * steps
        with pytest.raises(OSError):
            save_model(spark, constant_model(0.0), scratch)
        assert persistence.current_version(spark, scratch) is None
    left[:] = [None] * 3
    save_model(spark, constant_model(1.0), scratch)
    first = saved_model_id(spark, scratch)
    for steps in range(3):
        left[:] = [None] * steps
        with pytest.raises(OSError):
            save_model(spark, constant_model(2.0), scratch)
        assert load_model(spark, scratch).biases[0] == 1.0 and saved_model_id(spark, scratch) == first
    left[:] = [None] * 3
    version = save_model(spark, constant_model(3.0), scratch)
    assert load_model(spark, scratch).biases[0] == load_model(spark, version).biases[0] == 3.0
    assert saved_model_id(spark, scratch) != first


def test_refresh_keeps_the_better_model(spark, scratch):
    rows = training.fe.training_rows(training.parse_graded_lines(spark, data_dir("sf0.001")))
    save_model(spark, constant_model(20.0), scratch)
    candidates = [("naive_bayes", {"smoothing": 1.0})]
    found = training.refresh_model(spark, load_model(spark, scratch), rows, scratch, candidates)
    assert found["PROMOTED"] and found["NEW_LOG_LOSS"] < found["CURRENT_LOG_LOSS"]
    better = saved_model_id(spark, scratch)
    again = training.refresh_model(spark, load_model(spark, scratch), rows, scratch, candidates)
    assert not again["PROMOTED"] and again["CURRENT_LOG_LOSS"] == again["NEW_LOG_LOSS"] == found["NEW_LOG_LOSS"]
    assert saved_model_id(spark, scratch) == better
    with pytest.raises(ValueError, match="too few"):
        training.refresh_model(spark, constant_model(0.0), rows.limit(0), scratch, candidates)


def test_full_run_grades_every_inspection_without_a_letter(spark):
    root = data_dir("odd")
    found = enrichment.full_grading_run(spark, root)
    expected = inspections.ungraded_with_missing_grades(spark, root).select("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE")
    assert sorted(tuple(r)[:-1] for r in found.collect()) == sorted(map(tuple, expected.collect()))
    assert {r["PREDICTEDGRADE"] for r in found.collect()} <= {"A", "B", "C"}


def test_refresh_job(spark):
    row = training.model_refresh_job(spark, data_dir("sf0.001")).first()
    assert row["PROMOTED"] == (row["NEW_LOG_LOSS"] < row["CURRENT_LOG_LOSS"]) and row["N_TEST"] > 0

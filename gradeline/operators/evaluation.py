"""Evaluation of scored rows: log loss, accuracy, per-class reports, confusion counts.

Input rows carry a true ``label``, class probabilities ``scores`` in the
fixed class order and a ``predicted_label``. Every metric is built from one
aggregation into confusion cells (model, label, predicted) holding counts
and loss sums; the cells are few, so the per-model and per-class numbers are
cheap second-level aggregations over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.functions.columns import log_loss_term
from gradeline.schemas import GRADED_LABELS


def true_class_probability(scores: str = "scores", label: str = "label", classes: list[str] = GRADED_LABELS):
    """The element of ``scores`` that belongs to the row's label (null for any other label)."""
    expr = None
    for i, cls in enumerate(classes):
        branch = F.try_element_at(F.col(scores), F.lit(i + 1))
        expr = F.when(F.col(label) == cls, branch) if expr is None else expr.when(F.col(label) == cls, branch)
    return expr


def confusion_cells(
    scored: DataFrame,
    model: str = "model_name",
    label: str = "label",
    predicted: str = "predicted_label",
    scores: str = "scores",
    classes: list[str] = GRADED_LABELS,
) -> DataFrame:
    """Rows with a label and scores, aggregated per (model, label, predicted):
    row count and the sum of log losses."""
    used = scored.where(F.col(label).isNotNull() & F.col(scores).isNotNull())
    loss = log_loss_term(true_class_probability(scores, label, classes))
    return used.groupBy(
        F.col(model).alias("MODEL_NAME"), F.col(label).alias("LABEL"), F.col(predicted).alias("PREDICTED")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(loss).alias("loss"))


def _per_label(cells: DataFrame) -> DataFrame:
    return cells.groupBy("MODEL_NAME", "LABEL").agg(
        F.sum("n").alias("n"),
        F.sum("loss").alias("loss"),
        F.sum(F.when(F.col("PREDICTED") == F.col("LABEL"), F.col("n")).otherwise(F.lit(0))).alias("correct"),
    )


def model_metrics(cells: DataFrame) -> DataFrame:
    """Per model: rows used, mean log loss, micro accuracy and macro accuracy (mean recall)."""
    return (
        _per_label(cells)
        .groupBy("MODEL_NAME")
        .agg(
            F.sum("n").cast("bigint").alias("N_ROWS"),
            (F.sum("loss") / F.sum("n")).alias("LOG_LOSS"),
            (F.sum("correct") / F.sum("n")).alias("MICRO_ACCURACY"),
            F.avg(F.col("correct") / F.col("n")).alias("MACRO_ACCURACY"),
        )
    )


def class_report(cells: DataFrame) -> DataFrame:
    """Per model and label: rows, recall, precision (null when never predicted) and log loss.

    Each confusion cell is counted twice, once under its true label and once
    under its predicted label, so one aggregation over the (small) cells gives
    both the label's rows and the rows predicted as it, without a join.
    """
    correct = F.when(F.col("PREDICTED") == F.col("LABEL"), F.col("n")).otherwise(F.lit(0))
    roles = F.array(
        F.struct(
            F.col("LABEL").alias("label"), F.col("n").alias("n"), F.col("loss").alias("loss"),
            correct.alias("correct"), F.lit(0).cast("bigint").alias("npred"),
        ),
        F.struct(
            F.col("PREDICTED").alias("label"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("loss"),
            F.lit(0).cast("bigint").alias("correct"), F.col("n").alias("npred"),
        ),
    )
    per_label = (
        cells.select("MODEL_NAME", F.inline(roles))
        .where(F.col("label").isNotNull())
        .groupBy("MODEL_NAME", F.col("label").alias("LABEL"))
        .agg(F.sum("n").alias("n"), F.sum("loss").alias("loss"), F.sum("correct").alias("correct"), F.sum("npred").alias("npred"))
        .where(F.col("n") > 0)
    )
    return per_label.select(
        "MODEL_NAME",
        "LABEL",
        F.col("n").cast("bigint").alias("N_ROWS"),
        (F.col("correct") / F.col("n")).alias("RECALL"),
        F.when(F.col("npred") > 0, F.col("correct") / F.col("npred")).alias("PRECISION"),
        (F.col("loss") / F.col("n")).alias("LOG_LOSS"),
    )


def confusion_matrix(
    scored: DataFrame, model: str = "model_name", label: str = "label", predicted: str = "predicted_label"
) -> DataFrame:
    """Counts of actual against predicted label per model; empty cells are absent."""
    return (
        scored.where(F.col(label).isNotNull() & F.col(predicted).isNotNull())
        .groupBy(F.col(model).alias("MODEL_NAME"), F.col(label).alias("ACTUAL"), F.col(predicted).alias("PREDICTED"))
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )


def calibration(scored: DataFrame, bins: int = 10, classes: list[str] = GRADED_LABELS) -> DataFrame:
    """How often each grade occurs where a model gives it a certain probability.

    Each scored row with a label is a case for every grade. A case's bin is the number of
    bounds (``1/bins``, ``2/bins``, ...) that the stored probability reaches. Stored as a
    single-precision number it never lies between a bound and the double nearest to it, so
    the comparison is exact.
    """
    cases = F.array(*[F.struct(F.lit(c).alias("GRADE"), F.try_element_at("scores", F.lit(k + 1)).cast("double").alias("p")) for k, c in enumerate(classes)])
    used = scored.where("label is not null and scores is not null").select(F.col("model_name").alias("MODEL_NAME"), "label", F.inline(cases))
    reached = sum((F.when(F.col("p") >= k / bins, 1).otherwise(0) for k in range(1, bins)), F.lit(0))
    return used.where("p is not null").groupBy("MODEL_NAME", "GRADE", reached.alias("BIN")).agg(
        F.count("*").alias("CASES"),
        F.avg("p").alias("MEAN_PROBABILITY"),
        F.avg((F.col("label") == F.col("GRADE")).cast("double")).alias("OBSERVED_SHARE"),
    )


def best_model(metrics: DataFrame) -> DataFrame:
    """The model with the lowest log loss, ties to the first name in code-point order."""
    return (
        metrics.orderBy(F.col("LOG_LOSS").asc_nulls_last(), F.col("MODEL_NAME").asc())
        .limit(1)
        .select("MODEL_NAME", "LOG_LOSS", "MICRO_ACCURACY")
    )


def single_model_summary(cells: DataFrame) -> DataFrame:
    """Test-set summary of one model: rows, micro and macro accuracy, log loss."""
    m = model_metrics(cells)
    return m.select(
        F.col("N_ROWS").alias("N_TEST"), "MICRO_ACCURACY", "MACRO_ACCURACY", "LOG_LOSS"
    )


def single_model_class_report(cells: DataFrame, classes: list[str] = GRADED_LABELS) -> DataFrame:
    """Per-label report of one model with the confusion counts folded in as columns."""
    report = class_report(cells)
    folded = cells.groupBy("MODEL_NAME", "LABEL").agg(
        *[
            F.sum(F.when(F.col("PREDICTED") == c, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(f"PREDICTED_{c}")
            for c in classes
        ]
    )
    return report.join(folded, ["MODEL_NAME", "LABEL"]).select(
        "LABEL", "N_ROWS", *[f"PREDICTED_{c}" for c in classes], "RECALL", "PRECISION", "LOG_LOSS"
    )

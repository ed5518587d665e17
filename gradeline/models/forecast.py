"""Forecasting an establishment's next letter grade from what is known of it.

Every input is turned into steps: whether it is missing, and whether it has reached each of a
few thresholds. Inspections with equal steps and grades are counted first, so a fit sees a
weighted table whose size follows from the thresholds, not from the number of inspections.
It is sorted and lies in one partition, so that equal rows give equal weights.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.functions.columns import log_loss_term
from gradeline.schemas import GRADED_LABELS

#: The inputs and the thresholds that make up their steps.
STEPS = {
    "DATES_BEFORE": [1, 2, 4, 8],
    "DAYS_SINCE_LAST": [31, 92, 183, 366],
    "LAST_SCORE": [7, 14, 21, 28],
    "LAST_GRADE": ["B", "C"],
    "CRITICAL_CODES_YEAR": [1, 2, 4, 7],
}
#: Weights of the penalty on squared coefficients that are tried.
PENALTIES = (0.0001, 0.001, 0.01)


def steps_of(thresholds: dict[str, list]) -> Column:
    """The steps of a row, each 0 or 1."""
    reached = [c for name, edges in thresholds.items() for c in (F.col(name).isNull(), *(F.col(name) >= F.lit(edge) for edge in edges))]
    return F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in reached])


class GradeForecast:
    """Class probabilities from a bias for each label and a weight for each label and step."""

    def __init__(self, name: str, labels: list[str], biases: list[float], weights: list[list[float]], thresholds: dict[str, list]):
        self.name, self.labels, self.thresholds = name, list(labels), thresholds
        self.biases, self.weights = [float(b) for b in biases], [[float(w) for w in row] for row in weights]

    def metadata(self) -> dict:
        return {"kind": "forecast", **vars(self)}

    @classmethod
    def from_metadata(cls, meta: dict) -> GradeForecast:
        return cls(**{k: v for k, v in meta.items() if k != "kind"})

    def save_parts(self, path: str) -> None:
        """Nothing is stored beside the metadata."""

    def probabilities(self, steps: str, classes: list[str] = GRADED_LABELS) -> Column:
        """The probability of each of ``classes``; 0 for one that the fitted rows lacked."""
        def score(k: int) -> Column:
            products = F.zip_with(steps, F.array(*[F.lit(w) for w in self.weights[k]]), lambda x, w: x * w)
            return F.aggregate(products, F.lit(self.biases[k]), lambda a, x: a + x)

        def shares(scores: Column) -> Column:
            powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
            total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
            return F.array(*[F.element_at(powers, self.labels.index(c) + 1) / total if c in self.labels else F.lit(0.0) for c in classes])

        return F.element_at(F.transform(F.array(F.array(*[score(k) for k in range(len(self.labels))])), shares), 1)

    def transform(self, rows: DataFrame, classes: list[str] = GRADED_LABELS) -> DataFrame:
        """``rows`` with PREDICTED_GRADE and SCORES."""
        scored = rows.withColumn("_steps", steps_of(self.thresholds))
        scored = scored.withColumn("SCORES", self.probabilities("_steps", classes).cast("array<float>")).drop("_steps")
        place = F.array_position("SCORES", F.array_max("SCORES")).cast("int")
        return scored.withColumn("PREDICTED_GRADE", F.element_at(F.array(*[F.lit(c) for c in classes]), place))


def held_out_from(rows: DataFrame, share: float = 0.2):
    """The date from which on the latest ``share`` of the rows is dated, or None if no earlier row would remain.

    Rows of one date stay together. As many rows as calendar dates reach the driver.
    """
    per_date = sorted(rows.groupBy("INSPECTION_DATE").count().collect(), reverse=True)
    total, seen = sum(n for _, n in per_date), 0
    for date, n in per_date[:-1]:
        seen += n
        if seen >= share * total:
            return date
    return per_date[-2][0] if len(per_date) > 1 else None


def count_steps(rows: DataFrame, late: Column, thresholds: dict[str, list] = STEPS) -> DataFrame:
    """How many ``rows`` share their steps, grade and side of the split, sorted in one partition.

    Only the finished counts move there. Counting in that one task would keep the memory of
    every shuffle partition's count until its end.
    """
    counted = rows.groupBy(late.alias("late"), steps_of(thresholds).alias("steps"), "GRADE").agg(F.count("*").cast("double").alias("n"))
    return counted.repartition(1).sortWithinPartitions("late", "steps", "GRADE")


def fit_forecast(rows: DataFrame, thresholds: dict[str, list] = STEPS, penalties: tuple[float, ...] = PENALTIES) -> tuple[GradeForecast, list[tuple[str, float]]]:
    """The candidate that forecasts the latest fifth of ``rows`` best, fitted on the others.

    Also returns each candidate's log loss on that fifth, the constant grade shares first:
    they win unless another is better. Without rows to learn from, all grades are equally
    likely; without rows to hold out, the shares are used and their loss is null.
    """
    since = held_out_from(rows)
    late = F.lit(False) if since is None else F.col("INSPECTION_DATE") >= F.lit(since)
    counted = count_steps(rows, late, thresholds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted, held_out = counted.where("not late"), counted.where("late")
        totals = {r["GRADE"]: r["n"] for r in fitted.groupBy("GRADE").agg(F.sum("n").alias("n")).collect()} or dict.fromkeys(GRADED_LABELS, 1.0)
        labels = sorted(totals)
        n_steps = sum(1 + len(edges) for edges in thresholds.values())
        constant = [math.log(totals[label] / sum(totals.values())) for label in labels]
        candidates = [GradeForecast("grade shares", labels, constant, [[0.0] * n_steps for _ in labels], thresholds)]
        if since is not None and len(labels) > 1:
            index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("GRADE")) - 1
            data = fitted.select(array_to_vector("steps").alias("features"), index.cast("double").alias("label"), "n")
            for penalty in penalties:
                found = LogisticRegression(weightCol="n", family="multinomial", regParam=penalty, standardization=False, maxIter=200).fit(data)
                candidates.append(GradeForecast(f"steps, penalty {penalty}", labels, found.interceptVector, found.coefficientMatrix.toArray(), thresholds))

        actual = F.array_position(F.array(*[F.lit(c) for c in GRADED_LABELS]), F.col("GRADE")).cast("int")
        loss = [F.sum(F.col("n") * log_loss_term(F.element_at(m.probabilities("steps"), actual))) / F.sum("n") for m in candidates]
        losses = held_out.agg(*[x.alias(f"m{k}") for k, x in enumerate(loss)]).first()
    finally:
        counted.unpersist()
    best = min(range(len(candidates)), key=lambda k: (losses[k] is None, losses[k] or 0.0, k))
    return candidates[best], [(m.name, x) for m, x in zip(candidates, losses)]

"""Second looks at grades: recorded ones that a model doubts, and the reasons of predicted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.models.features import ROWS_FEATURE, feature_entries
from gradeline.models.linear import LinearGradeModel, naive_bayes_from_sums


def _score(model: LinearGradeModel, cols: tuple[str, ...]):
    return F.expr(model.raw_scores_sql(*(f"`{c}`" for c in cols)))


def audit_recorded_grades(rows: DataFrame, cols: tuple[str, ...], label: str = "GRADE", group: str = "CAMIS", folds: int = 5) -> DataFrame:
    """``rows`` with the grade and the probability that a model gives them which never saw their ``group``.

    Groups fall into ``folds`` by their number. Naive Bayes needs nothing but sums, so the rows
    are summed once for each fold, and the model of a fold comes from the sums of the others.
    Both new columns are null where the other folds have no rows.
    """
    fold = F.pmod(F.col(group), F.lit(folds)).cast("int")
    counted = F.array(F.struct(F.lit(ROWS_FEATURE).alias("feature"), F.lit(1.0).alias("value")))
    entries = rows.select(fold.alias("fold"), F.col(label).alias("label"), F.inline(F.concat(feature_entries(cols), counted)))
    # As many rows as folds, grades and features, whatever the number of inspections.
    sums = entries.groupBy("fold", "label", "feature").agg(F.sum("value").alias("total")).collect()

    scores, labels = F.lit(None).cast("array<double>"), F.lit(None).cast("array<string>")
    for k in range(folds):
        others: dict[str, dict[str, float]] = {}
        for r in sums:
            if r["fold"] != k:
                of_feature = others.setdefault(r["feature"], {})
                of_feature[r["label"]] = of_feature.get(r["label"], 0.0) + r["total"]
        if others:
            model = naive_bayes_from_sums(others, 1.0)
            scores = F.when(fold == k, _score(model, cols)).otherwise(scores)
            labels = F.when(fold == k, F.array(*[F.lit(x) for x in model.labels])).otherwise(labels)

    scored = rows.withColumn("_scores", scores).withColumn("_labels", labels)
    best = F.array_max("_scores")
    total = F.aggregate("_scores", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    place = F.array_position("_labels", F.col(label)).cast("int")
    chance = F.when(place > 0, F.exp(F.get("_scores", place - 1) - best) / total).when(place == 0, 0.0)
    return scored.select(
        *rows.columns, F.get("_labels", F.array_position("_scores", best).cast("int") - 1).alias("PREDICTEDGRADE"), chance.alias("GRADE_PROBABILITY")
    )


def prediction_reasons(model: LinearGradeModel, rows: DataFrame, cols: tuple[str, ...], key: list[str]) -> DataFrame:
    """How much each feature of a row spoke for its predicted grade and against the next likeliest.

    One row for each ``key`` and feature that the model knows and whose value is not 0, and one
    for the ``prior``. The contributions of a row add up to the log of the odds between the two
    grades. Rows with a null input have no prediction and so no reasons.
    """
    labels = F.array(*[F.lit(x) for x in model.labels])
    scored = rows.where(" and ".join(f"`{c}` is not null" for c in cols)).withColumn("_scores", _score(model, cols))
    chosen = scored.withColumn("_first", F.array_position("_scores", F.array_max("_scores")).cast("int") - 1)
    chosen = chosen.withColumn("_others", F.transform("_scores", lambda x, k: F.when(k != F.col("_first"), x)))
    chosen = chosen.withColumn("_second", F.array_position("_others", F.array_max("_others")).cast("int") - 1)
    prior = F.array(F.struct(F.lit("prior").alias("feature"), F.lit(1.0).alias("value")))
    entries = chosen.select(*key, "_first", "_second", F.inline(F.concat(feature_entries(cols), prior))).where("value <> 0")

    # As many rows as the model has features; Spark broadcasts them if they are few enough.
    known = [(name, [row[j] for row in model.weights]) for j, name in enumerate(model.features)]
    weights = rows.sparkSession.createDataFrame([*known, ("prior", model.biases)], "feature string, weights array<double>")
    return entries.join(weights, "feature").select(
        *key,
        F.col("feature").alias("FEATURE"),
        F.col("value").alias("VALUE"),
        F.get(labels, F.col("_first")).alias("PREDICTEDGRADE"),
        F.get(labels, F.col("_second")).alias("RIVALGRADE"),
        (F.col("value") * (F.get("weights", F.col("_first")) - F.get("weights", F.col("_second")))).alias("CONTRIBUTION"),
    )

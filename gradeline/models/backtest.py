"""How well a naive Bayes grade model that knows only the past would have done, period by period.

Naive Bayes needs nothing but sums over its train rows, so no period is fitted on its own:
the rows are summed once for each period, and a running total up to a period is the model
that was known when it began. A feature that occurs in a period has a row of sums there,
which is where its running total is read, so no table of all features in all periods is made.

A period's weights are one map with an entry for each inspection type and violation code, however
many inspections there are. So the maps are sent to the rows, and each row is scored where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.columns import log_loss_term
from gradeline.models.features import INPUT_COLUMNS, feature_entries
from gradeline.schemas import GRADED_LABELS

_ROWS = "rows"
#: A day before the year 0, counted from 1970.
BEFORE_ALL = -1_000_000


def _each(labels: list[str], of) -> Column:
    """An array with a value for each label."""
    return F.array(*[of(k, label) for k, label in enumerate(labels)])


def naive_bayes_backtest(rows: DataFrame, period: str = "quarter", smoothing: float = 1.0, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """One row for each period that has rows and earlier rows.

    ``rows`` holds the model's input columns, ``Label`` and ``day``. The earlier rows are the
    train rows of a period, its own are the test rows. A label that training lacked has the
    probability 0. Later rows never change the result of an earlier period.
    """
    # Rows without a day come before all periods. As no period is null, the joins below filter
    # none, and the sums and the scores read the same shuffled rows.
    begin = F.coalesce(F.trunc("day", period), F.date_from_unix_date(F.lit(BEFORE_ALL)))
    # Equal rows are scored once and weigh as many as they are. Those without codes have no features.
    rows = rows.where("Codes is not null").select(begin.alias("period"), *INPUT_COLUMNS, "Label").groupBy("period", *INPUT_COLUMNS, "Label").agg(F.count("*").alias("n"))

    counted = F.array(F.struct(F.lit(_ROWS).alias("feature"), F.lit(1.0).alias("value")))
    entries = rows.select("period", "Label", "n", F.inline(F.concat(feature_entries(), counted)))
    sums = [F.sum(F.when(F.col("Label") == label, F.col("value") * F.col("n")).otherwise(0.0)).alias(f"s{k}") for k, label in enumerate(labels)]
    added = entries.groupBy("feature", "period").agg(*sums)

    by_feature = Window.partitionBy("feature").orderBy("period")
    earlier = by_feature.rowsBetween(Window.unboundedPreceding, -1)
    known = added.select(
        "feature", "period", *(f"s{k}" for k in range(len(labels))),
        _each(labels, lambda k, _: F.sum(f"s{k}").over(earlier)).alias("past"),
        (F.row_number().over(by_feature) == 1).alias("is_new"),
    )

    # One row for each period: this window holds a handful of rows.
    counts = F.col("feature") == _ROWS
    per_period = known.groupBy("period").agg(
        F.count_if(F.col("is_new") & ~counts).alias("new"),
        *(F.sum(F.when(counts, F.col(f"s{k}"))).alias(f"n{k}") for k in range(len(labels))),
        *(F.sum(F.when(~counts, F.col(f"s{k}"))).alias(f"t{k}") for k in range(len(labels))),
    )
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    past = per_period.select(
        "period",
        F.sum("new").over(before).alias("n_features"),
        _each(labels, lambda k, _: F.sum(f"n{k}").over(before)).alias("n_rows"),
        _each(labels, lambda k, _: F.sum(f"t{k}").over(before)).alias("totals"),
    ).where("n_features is not null")
    n_train = F.aggregate("n_rows", F.lit(0.0), lambda a, x: a + x)
    n_labels = F.size(F.filter("n_rows", lambda x: x > 0))
    # A label without train rows has no score.
    prior = F.transform("n_rows", lambda n: F.when(n > 0, F.log((n + smoothing) / (n_train + n_labels * smoothing))))
    models = past.select("period", "n_features", "totals", "n_rows", n_train.cast("long").alias("N_TRAIN"), prior.alias("prior"))

    def weight(sum_, total):
        checked = F.when(sum_ + smoothing > 0, sum_ + smoothing).otherwise(
            F.raise_error(F.lit("naive Bayes needs non-negative feature values (a score or flag sum is negative)")).cast("double")
        )
        return F.log(checked / (total + F.col("n_features") * smoothing))

    # Filtering here instead would give this use of `known` a computation of its own.
    weighted = F.when(~counts, F.struct("feature", F.zip_with("past", "totals", weight)))
    weights = known.where(~F.col("is_new")).join(F.broadcast(models), "period").groupBy("period").agg(F.map_from_entries(F.collect_list(weighted)).alias("weights"))

    # A row's score is the sum over its features; those that training lacked find no weight.
    tested = rows.withColumn("entries", feature_entries()).join(F.broadcast(models.join(weights, "period")), "period")
    found = F.transform("entries", lambda e: F.struct(e["value"].alias("value"), F.col("weights")[e["feature"]].alias("weight")))
    tested = tested.select("period", "Label", "n", "N_TRAIN", "n_rows", "prior", found.alias("found"))
    total = lambda k: F.aggregate("found", F.lit(0.0), lambda a, e: a + F.coalesce(e["value"] * e["weight"][k], F.lit(0.0)))
    scores = F.zip_with(_each(labels, lambda k, _: total(k)), "prior", lambda a, b: a + b)
    scored = tested.withColumn("scores", scores).withColumn("best", F.array_max("scores"))
    powers = F.transform("scores", lambda s: F.coalesce(F.exp(s - F.col("best")), F.lit(0.0)))
    place = F.array_position(_each(labels, lambda _, label: F.lit(label)), F.col("Label")).cast("int")
    chance = F.element_at(powers, place) / F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    mean = lambda value: F.sum(value * F.col("n")) / F.sum("n")
    return scored.groupBy(F.col("period").alias("PERIOD")).agg(
        F.first("N_TRAIN").alias("N_TRAIN"),
        F.sum("n").alias("N_TEST"),
        mean((F.array_position("scores", F.col("best")) == place).cast("double")).alias("MICRO_ACCURACY"),
        mean(log_loss_term(chance)).alias("LOG_LOSS"),
        mean((F.array_position("n_rows", F.array_max("n_rows")) == place).cast("double")).alias("BASELINE_ACCURACY"),
    )

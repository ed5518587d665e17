"""Model-search progress lines turned into trial tables.

A search prints ``Trained <trainer> with Log Loss <loss> in <seconds> seconds``
per trial and ``MicroAccuracy: <x>`` at the end. Lines are parsed with
regular expressions in the JVM. Repeated prints of one line (same
experiment, time and text) count once, at their smallest log id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.operators.ranking import position_in_group

_NUMBER = r"[+-]?[0-9]+(?:[.,][0-9]+)?"
_TRIAL = rf"^Trained (\S+) with Log Loss ({_NUMBER}|NaN|∞|Infinity) in ({_NUMBER}) seconds\z"
_ACCURACY = rf"^MicroAccuracy: ({_NUMBER})\z"


def _number(text):
    return F.regexp_replace(text, ",", ".").try_cast("double")


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per (experiment, time, text), at the smallest log id."""
    return log.groupBy("experiment_id", "logged_at", "line").agg(F.min("log_id").alias("log_id"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Mark trial lines with trainer, loss and seconds, and accuracy lines with their value."""
    is_trial = F.col("line").rlike(_TRIAL)
    loss_text = F.regexp_extract("line", _TRIAL, 2)
    loss = (
        F.when(loss_text == "NaN", F.lit(None).cast("double"))
        .when(loss_text.isin("∞", "Infinity"), F.lit(float("inf")))
        .otherwise(_number(loss_text))
    )
    is_accuracy = F.col("line").rlike(_ACCURACY)
    return lines.select(
        "experiment_id",
        "log_id",
        is_trial.alias("is_trial"),
        F.when(is_trial, F.regexp_extract("line", _TRIAL, 1)).alias("trainer"),
        F.when(is_trial, loss).alias("log_loss"),
        F.when(is_trial, _number(F.regexp_extract("line", _TRIAL, 3))).alias("seconds"),
        F.when(is_accuracy, _number(F.regexp_extract("line", _ACCURACY, 1))).alias("accuracy"),
    )


def number_trials(parsed: DataFrame) -> DataFrame:
    """Trials with their 1-based position by log id within the experiment.

    Positions are computed per log-id range and offset by the counts of the
    earlier ranges, so one very long search does not land in one task.
    """
    return position_in_group(parsed.where("is_trial"), "experiment_id", "log_id", "trial")


def trial_leaderboard(log: DataFrame) -> DataFrame:
    """One row per trial: experiment, position, log id, trainer, log loss and seconds."""
    trials = number_trials(parse_lines(distinct_lines(log)))
    return trials.select(
        F.col("experiment_id").alias("EXPERIMENT_ID"),
        F.col("trial").cast("int").alias("TRIAL"),
        F.col("log_id").alias("LOG_ID"),
        F.col("trainer").alias("TRAINER"),
        F.col("log_loss").alias("LOG_LOSS"),
        F.col("seconds").alias("SECONDS"),
    )


def summarize_experiments(parsed: DataFrame, printed: DataFrame) -> DataFrame:
    """Per experiment: trial count, best trial by log loss (ties to the earlier
    trial) and the last reported micro accuracy. ``parsed`` has each line once,
    ``printed`` every line as printed: an accuracy printed again later is the last
    one. Every aggregate is a mergeable minimum, maximum or count, so it is
    pre-aggregated map-side."""
    trials = number_trials(parsed)
    best = trials.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.min(F.when(F.col("log_loss").isNotNull(), F.struct("log_loss", "trial", "trainer"))).alias("best"),
    )
    accuracy = printed.groupBy("experiment_id").agg(
        F.max(F.when(F.col("accuracy").isNotNull(), F.struct("log_id", "accuracy"))).alias("acc")
    )
    return accuracy.join(best, "experiment_id", "left").select(
        F.col("experiment_id").alias("EXPERIMENT_ID"),
        F.coalesce(F.col("n_trials"), F.lit(0)).cast("bigint").alias("N_TRIALS"),
        F.col("best.trial").cast("int").alias("BEST_TRIAL"),
        F.col("best.trainer").alias("TRAINER"),
        F.col("best.log_loss").alias("LOG_LOSS"),
        F.col("acc.accuracy").alias("MICRO_ACCURACY"),
    )


def best_trial(log: DataFrame) -> DataFrame:
    """The best trial of each experiment and the accuracy the search reported."""
    return summarize_experiments(parse_lines(distinct_lines(log)), parse_lines(log))

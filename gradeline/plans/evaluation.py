"""Reports over candidate models' scored rows and model-search logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.operators import evaluation as ev
from gradeline.operators import search_log as sg
from gradeline.sources.tables import read_scored_rows, read_search_log


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_cells(read_scored_rows(spark, root))


def model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Log loss, micro and macro accuracy of each candidate model."""
    return ev.model_metrics(_cells(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Recall, precision and log loss per candidate model and grade."""
    return ev.class_report(_cells(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted grade counts per candidate model."""
    return ev.confusion_matrix(read_scored_rows(spark, root))


def best_scored_model(spark: SparkSession, root: str) -> DataFrame:
    """The candidate with the lowest log loss."""
    return ev.best_model(model_metrics(spark, root))


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often each grade really occurs when a candidate model gives it a certain probability."""
    return ev.calibration(read_scored_rows(spark, root))


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Model-search progress lines as a table of trials."""
    return sg.trial_leaderboard(read_search_log(spark, root))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Best trial and reported accuracy of each model search."""
    return sg.best_trial(read_search_log(spark, root))


# Reference SQL (DuckDB dialect).
_USED_SQL = """
SELECT model_name, label, predicted_label,
       -ln(greatest(CASE label WHEN 'A' THEN scores[1] WHEN 'B' THEN scores[2]
                               WHEN 'C' THEN scores[3] END::DOUBLE, 1e-15)) AS loss
FROM scored_rows WHERE label IS NOT NULL AND scores IS NOT NULL
"""

MODEL_METRICS_SQL = f"""
WITH u AS ({_USED_SQL}),
     per_label AS (SELECT model_name, label, avg(CASE WHEN predicted_label = label THEN 1.0 ELSE 0.0 END) AS recall
                   FROM u GROUP BY ALL)
SELECT model_name AS MODEL_NAME, count(*) AS N_ROWS, avg(loss) AS LOG_LOSS,
       avg(CASE WHEN predicted_label = label THEN 1.0 ELSE 0.0 END) AS MICRO_ACCURACY,
       (SELECT avg(recall) FROM per_label p WHERE p.model_name = u.model_name) AS MACRO_ACCURACY
FROM u GROUP BY model_name
"""

CLASS_REPORT_SQL = f"""
WITH u AS ({_USED_SQL})
SELECT model_name AS MODEL_NAME, label AS LABEL, count(*) AS N_ROWS,
       avg(CASE WHEN predicted_label = label THEN 1.0 ELSE 0.0 END) AS RECALL,
       (SELECT CASE WHEN count(*) > 0 THEN avg(CASE WHEN v.label = u.label THEN 1.0 ELSE 0.0 END) END
          FROM u v WHERE v.model_name = u.model_name AND v.predicted_label = u.label) AS PRECISION,
       avg(loss) AS LOG_LOSS
FROM u GROUP BY model_name, label
"""

CONFUSION_MATRIX_SQL = """
SELECT model_name AS MODEL_NAME, label AS ACTUAL, predicted_label AS PREDICTED, count(*) AS ROWS
FROM scored_rows WHERE label IS NOT NULL AND predicted_label IS NOT NULL GROUP BY ALL
"""

PROBABILITY_CALIBRATION_SQL = """
WITH c AS (SELECT model_name, label, unnest(['A', 'B', 'C']) AS grade, unnest(scores)::DOUBLE AS p
           FROM scored_rows WHERE label IS NOT NULL AND scores IS NOT NULL)
SELECT model_name AS MODEL_NAME, grade AS GRADE,
       CAST(least(floor(CAST(p AS DECIMAL(38, 30)) * 10), 9) AS INTEGER) AS BIN,
       count(*) AS CASES, avg(p) AS MEAN_PROBABILITY,
       avg(CASE WHEN label = grade THEN 1.0 ELSE 0.0 END) AS OBSERVED_SHARE
FROM c GROUP BY ALL
"""

BEST_SCORED_MODEL_SQL = f"""
SELECT MODEL_NAME, LOG_LOSS, MICRO_ACCURACY FROM ({MODEL_METRICS_SQL}) m
ORDER BY LOG_LOSS, MODEL_NAME LIMIT 1
"""

_TRIALS_SQL = r"""
WITH d AS (SELECT experiment_id, logged_at, line, min(log_id) AS log_id FROM search_log GROUP BY ALL),
     t AS (SELECT experiment_id, log_id,
                  regexp_extract(line, '^Trained (\S+) with Log Loss ([+-]?[0-9]+(?:[.,][0-9]+)?|NaN|∞|Infinity) in ([+-]?[0-9]+(?:[.,][0-9]+)?) seconds$', 1) AS trainer,
                  regexp_extract(line, '^Trained (\S+) with Log Loss ([+-]?[0-9]+(?:[.,][0-9]+)?|NaN|∞|Infinity) in ([+-]?[0-9]+(?:[.,][0-9]+)?) seconds$', 2) AS l,
                  regexp_extract(line, '^Trained (\S+) with Log Loss ([+-]?[0-9]+(?:[.,][0-9]+)?|NaN|∞|Infinity) in ([+-]?[0-9]+(?:[.,][0-9]+)?) seconds$', 3) AS s
           FROM d
           WHERE regexp_matches(line, '^Trained (\S+) with Log Loss ([+-]?[0-9]+(?:[.,][0-9]+)?|NaN|∞|Infinity) in ([+-]?[0-9]+(?:[.,][0-9]+)?) seconds$'))
SELECT experiment_id AS EXPERIMENT_ID,
       CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY log_id) AS INTEGER) AS TRIAL,
       log_id AS LOG_ID, trainer AS TRAINER,
       CASE WHEN l = 'NaN' THEN NULL WHEN l IN ('∞', 'Infinity') THEN 'inf'::DOUBLE
            ELSE TRY_CAST(replace(l, ',', '.') AS DOUBLE) END AS LOG_LOSS,
       TRY_CAST(replace(s, ',', '.') AS DOUBLE) AS SECONDS
FROM t
"""

TRIAL_LEADERBOARD_SQL = _TRIALS_SQL

BEST_TRIAL_SQL = rf"""
WITH tr AS ({_TRIALS_SQL}),
     b AS (SELECT EXPERIMENT_ID, count(*) AS N_TRIALS,
                  arg_min(TRIAL, struct_pack(l := LOG_LOSS, t := TRIAL)) FILTER (WHERE LOG_LOSS IS NOT NULL) AS BEST_TRIAL
           FROM tr GROUP BY EXPERIMENT_ID),
     acc AS (SELECT experiment_id,
                    arg_max(TRY_CAST(replace(regexp_extract(line, '^MicroAccuracy: ([+-]?[0-9]+(?:[.,][0-9]+)?)$', 1), ',', '.') AS DOUBLE), log_id) AS a
             FROM search_log WHERE regexp_matches(line, '^MicroAccuracy: ([+-]?[0-9]+(?:[.,][0-9]+)?)$')
             GROUP BY experiment_id),
     e AS (SELECT DISTINCT experiment_id FROM search_log)
SELECT e.experiment_id AS EXPERIMENT_ID, coalesce(b.N_TRIALS, 0) AS N_TRIALS, b.BEST_TRIAL,
       tr.TRAINER, tr.LOG_LOSS, acc.a AS MICRO_ACCURACY
FROM e LEFT JOIN b ON b.EXPERIMENT_ID = e.experiment_id
LEFT JOIN tr ON tr.EXPERIMENT_ID = e.experiment_id AND tr.TRIAL = b.BEST_TRIAL
LEFT JOIN acc ON acc.experiment_id = e.experiment_id
"""

"""The forecast of each establishment's next letter grade."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.functions.columns import inspection_day
from gradeline.models.forecast import fit_forecast
from gradeline.models.persistence import load_model, save_model
from gradeline.operators.history import HISTORY_COLUMNS, graded_dates, with_history
from gradeline.session import stable_work_dir
from gradeline.sources.tables import read_violations


def train_forecast(spark: SparkSession, raw: DataFrame, path: str) -> str:
    """Fit the forecast on every graded date's history and save it with its input schema and
    with each candidate's log loss on the latest fifth of the dates (``trials``). Returns the saved version."""
    rows = with_history(graded_dates(raw), raw)
    model, losses = fit_forecast(rows)
    trials = spark.createDataFrame(losses, "MODEL string, HELD_OUT_LOG_LOSS double")
    return save_model(spark, model, path, rows.select(*HISTORY_COLUMNS).schema, trials)


def forecast_grades(model, raw: DataFrame, forecast_date: dt.date | None = None) -> DataFrame:
    """One row for each establishment: the grade it would get on ``forecast_date``, from what is
    known before it. Without a date, the day after the latest inspection is taken."""
    date = forecast_date or raw.agg(F.date_add(F.max(inspection_day("inspection_date")), 1)).first()[0]
    asked = raw.select(F.col("camis").alias("CAMIS")).distinct().withColumn("INSPECTION_DATE", F.lit(date).cast("date"))
    scored = model.transform(with_history(asked, raw))
    return scored.select("CAMIS", F.col("INSPECTION_DATE").alias("FORECAST_DATE"), "LAST_GRADE", "PREDICTED_GRADE", "SCORES")


def next_grade_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the forecast, load it and apply it to every establishment."""
    raw = read_violations(spark, root)
    saved = train_forecast(spark, raw, stable_work_dir(spark, "forecast_model", root))
    inputs = with_history(graded_dates(raw), raw).select(*HISTORY_COLUMNS).schema
    return forecast_grades(load_model(spark, saved, inputs), raw)

"""Long fields, line breaks in values, repeated lines and small groups."""

import datetime as dt

from pyspark.sql import functions as F

from gradeline.functions import columns
from gradeline.operators import analytics, search_log


def test_exact_patterns_reject_a_final_line_break(spark):
    row = spark.createDataFrame([("04L\n", "04L")], "bad string, good string")
    assert tuple(row.select(columns.is_code_text("bad"), columns.is_code_text("good")).first()) == (False, True)


def test_long_csv_field(spark):
    line = spark.range(1).select(F.concat(F.lit(",a,"), F.repeat(F.lit("x"), 500_000)).alias("line"))
    fields = F.regexp_extract_all("line", F.lit(columns._CSV_FIELD), F.lit(1))
    assert line.select(F.length(fields[1])).first()[0] == 500_000


def test_accuracy_is_the_last_printed_line(spark):
    at = dt.datetime(2020, 1, 1)
    rows = [(k, 1, at, f"MicroAccuracy: {x}") for k, x in enumerate(("0.8", "0.9", "0.8"))]
    log = spark.createDataFrame(rows, "log_id long, experiment_id long, logged_at timestamp, line string")
    assert search_log.best_trial(log).first()["MICRO_ACCURACY"] == 0.8


def test_estimates_hold_for_small_groups(spark):
    rows = spark.range(40_000).select(F.col("id").alias("camis"), (F.col("id") % 4_000).cast("string").alias("dba"))
    found = analytics.approx_establishments_per_name(rows)
    assert found.where("abs(ESTABLISHMENTS - 10) > 0.5").count() == 0

"""Predicting grades for ungraded inspection rows.

The enrichment job loads the saved model once (checking its stored input
schema), picks the latest complete snapshot run, parses its Ungraded lines
by position and adds ``PREDICTEDGRADE``. Rows with a null input keep a null
prediction. Results are written under the run id of their input, so a rerun
replaces only that run's output; a backfill enriches every complete run that
has no output yet, all pending runs in one job.
"""

from __future__ import annotations


import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeline.models.linear import fit_naive_bayes
from gradeline.models.persistence import load_model, save_model, saved_model_id
from gradeline.models.review import audit_recorded_grades
from gradeline.models.review import prediction_reasons as reasons_of
from gradeline.operators import cleaning, followup, grouping, history
from gradeline.plans.etl import run_etl
from gradeline.plans.inspections import DAY_SQL, UNGRADED_WITH_MISSING_GRADES_SQL
from gradeline.plans.snapshots import PARSE_UNGRADED_LINES_SQL, parse_ungraded_lines
from gradeline.plans.training import (
    TRAIN_TEST_SPLIT_SQL,
    model_path,
    feature_entries_sql,
    naive_bayes_scores_sql,
    naive_bayes_sql,
    split_rows,
    train_from_snapshot_files,
    train_rows,
    trained_model,
)
from gradeline.schemas import UNGRADED_DDL
from gradeline.session import list_dir, new_work_dir, stable_work_dir
from gradeline.sources import snapshot_lines as sl
from gradeline.sources.csv_io import ROUND_TRIP_WRITE, read_headerless_csv
from gradeline.sources.snapshots import read_snapshot_table, select_run, write_derived
from gradeline.sources.tables import publish_table, read_snapshot_lines, read_violations

OUTCOME_INPUTS = ("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE")
UNGRADED_INPUTS = ("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "INSPECTIONSCORE")
ENRICHED_COLUMNS = ["INSPECTIONTYPE", "CODES", "CRITICALFLAG", "INSPECTIONSCORE", "PREDICTEDGRADE"]
ENRICHED_DDL = "INSPECTIONTYPE string, CODES string, CRITICALFLAG int, INSPECTIONSCORE int, PREDICTEDGRADE string"


def _model_tag(spark: SparkSession, root: str) -> str:
    """A folder name for the model saved for ``root``, so a retrained model starts afresh."""
    return f"model_{saved_model_id(spark, model_path(spark, root))}"


def enrich(model, rows: DataFrame, cols: tuple[str, ...] = UNGRADED_INPUTS, keep: list[str] | None = None) -> DataFrame:
    """Add PREDICTEDGRADE to ``rows``; the rows' own grade is not used."""
    scored = model.transform(rows, cols=cols, prediction="PREDICTEDGRADE", scores="_scores")
    return scored.select(*(keep or list(rows.columns)), "PREDICTEDGRADE")


def enrich_snapshot_files(spark: SparkSession, model, snapshot_root: str, enriched_root: str, run_id: int | None = None) -> int:
    """Enrich the Ungraded files of a snapshot run (default: the latest complete one)
    read by position against the fixed schema, and write the result under the same run id."""
    run = select_run(spark, snapshot_root, "latest", run_id)
    rows = read_snapshot_table(spark, snapshot_root, run, "Ungraded", UNGRADED_DDL)
    write_derived(enrich(model, rows, keep=ENRICHED_COLUMNS[:-1]), enriched_root, run)
    return run


def enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict a grade for every Ungraded line of the latest complete run with the
    saved model, write it under that run id, and return the written rows."""
    model = trained_model(spark, root)
    lines = read_snapshot_lines(spark, root)
    run_id = sl.select_run(lines, "latest")
    rows = sl.parse_ungraded(lines, run_id)
    enriched_root = stable_work_dir(spark, "enriched", root, _model_tag(spark, root))
    path = write_derived(enrich(model, rows, keep=ENRICHED_COLUMNS[:-1]), enriched_root, run_id)
    return read_headerless_csv(spark, path, ENRICHED_DDL)


def file_pipeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Run all three jobs on each other's files: publish the violations table as a new
    snapshot run, train on the store's earliest Graded files, predict the new run's
    Ungraded files, and return the enriched rows as read back."""
    store = stable_work_dir(spark, "snapshots", root)
    run_id = run_etl(spark, read_violations(spark, root), store)
    model = train_from_snapshot_files(spark, store, new_work_dir(spark, "models"))["model"]
    enriched = stable_work_dir(spark, "enriched_files", root)
    enrich_snapshot_files(spark, model, store, enriched, run_id)
    return read_headerless_csv(spark, f"{enriched}/{run_id}", ENRICHED_DDL)


def full_grading_run(spark: SparkSession, root: str) -> DataFrame:
    """From raw violations to a grade for every inspection without a letter grade.

    The violations become a new run of a snapshot store, whose Ungraded table also holds
    inspections without any grade. The model is trained on that run's Graded files, saved,
    loaded again and applied to its Ungraded files. Returns the enriched rows as read back.
    """
    store = stable_work_dir(spark, "full_snapshots", root)
    run_id = run_etl(spark, read_violations(spark, root), store, keep_missing_grades=True)
    models = stable_work_dir(spark, "full_models", root)
    saved = train_from_snapshot_files(spark, store, models, run_id=run_id)["model_path"]
    enriched = stable_work_dir(spark, "full_enriched", root)
    enrich_snapshot_files(spark, load_model(spark, saved), store, enriched, run_id)
    return read_headerless_csv(spark, f"{enriched}/{run_id}", ENRICHED_DDL)


def backfill(spark: SparkSession, model, lines: DataFrame, out_root: str) -> list[int]:
    """Enrich every complete run that has no output under ``out_root`` yet, in one job.

    Outputs are Hive-style ``RUN_ID=<id>`` folders written with dynamic
    partition overwrite: a folder appears only when its job commits, and a
    write replaces only the runs it contains. Returns the runs written.
    """
    done = {int(n.split("=", 1)[1]) for n in list_dir(spark, out_root) if n.startswith("RUN_ID=")}
    complete = [r["run_id"] for r in sl.complete_runs(lines).collect()]
    pending = sorted(set(complete) - done)
    if not pending:
        return []
    picked = lines.where(F.col("run_id").isin(pending) & (F.col("table_name") == sl.UNGRADED) & sl.data_file(".csv"))
    parsed = sl.parse_fields(picked, "integer").select(
        F.col("run_id").alias("RUN_ID"),
        F.col("f1").alias("INSPECTIONTYPE"),
        F.col("f2").alias("CODES"),
        F.col("f3").alias("CRITICALFLAG"),
        F.col("f4").alias("INSPECTIONSCORE"),
    )
    out = enrich(model, parsed)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**ROUND_TRIP_WRITE)
        .partitionBy("RUN_ID")
        .csv(out_root)
    )
    return pending


def enrichment_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Enrich all complete runs lacking output, each under its own run id; return all outputs."""
    model = trained_model(spark, root)
    out_root = stable_work_dir(spark, "enriched_backfill", root, _model_tag(spark, root))
    backfill(spark, model, read_snapshot_lines(spark, root), out_root)
    written = read_headerless_csv(spark, out_root, ENRICHED_DDL, file_glob="*.csv")
    return written.select(F.col("RUN_ID").cast("bigint").alias("RUN_ID"), *ENRICHED_COLUMNS)


def enrichment_grade_drift(spark: SparkSession, root: str) -> DataFrame:
    """Predicted-grade mix of every complete run's enriched Ungraded rows, with
    the change in each grade's share since the previous complete run.

    Enriches the runs that lack output (the backfill), then aggregates per run
    and grade; the window over runs works on that small aggregate only.
    """
    model = trained_model(spark, root)
    out_root = stable_work_dir(spark, "enriched_backfill", root, _model_tag(spark, root))
    backfill(spark, model, read_snapshot_lines(spark, root), out_root)
    written = read_headerless_csv(spark, out_root, ENRICHED_DDL, file_glob="*.csv")
    per_grade = written.groupBy(F.col("RUN_ID").cast("bigint").alias("RUN_ID"), "PREDICTEDGRADE").agg(
        F.count(F.lit(1)).alias("ROWS")
    )
    run_total = F.sum("ROWS").over(Window.partitionBy("RUN_ID"))
    shares = per_grade.withColumn("SHARE", F.col("ROWS") / run_total)
    runs = shares.select("RUN_ID").distinct()
    # Every run gets a row for each grade of any run, so that a grade that vanishes shows.
    grades = shares.agg(F.collect_set(F.struct("PREDICTEDGRADE")).alias("g"))
    grid = runs.join(F.broadcast(grades), F.lit(True)).select("RUN_ID", F.explode("g.PREDICTEDGRADE").alias("GRADE"))
    same = (grid.RUN_ID == shares.RUN_ID) & grid.GRADE.eqNullSafe(shares.PREDICTEDGRADE)
    shares = grid.join(shares, same, "left").select(
        grid.RUN_ID,
        F.col("GRADE").alias("PREDICTEDGRADE"),
        F.coalesce("ROWS", F.lit(0)).alias("ROWS"),
        F.coalesce("SHARE", F.lit(0.0)).alias("SHARE"),
    )
    previous_run = runs.withColumn("PREVIOUS_RUN", F.lag("RUN_ID").over(Window.orderBy("RUN_ID")))
    earlier = shares.select(
        F.col("RUN_ID").alias("BEFORE"), F.col("PREDICTEDGRADE").alias("GRADE"), F.col("SHARE").alias("PREVIOUS_SHARE")
    )
    return (
        shares.join(previous_run, "RUN_ID")
        .join(earlier, (F.col("BEFORE") == F.col("PREVIOUS_RUN")) & F.col("GRADE").eqNullSafe(F.col("PREDICTEDGRADE")), "left")
        .select(
            "RUN_ID",
            "PREDICTEDGRADE",
            "ROWS",
            "SHARE",
            "PREVIOUS_SHARE",
        )
        .withColumn("SHARE_CHANGE", F.col("SHARE") - F.col("PREVIOUS_SHARE"))
    )


# ------------------------------------------------------ naive Bayes reports


def naive_bayes(spark: SparkSession, root: str):
    """The naive Bayes model (smoothing 1) fitted on the train rows of ``root``."""
    return fit_naive_bayes(train_rows(spark, root), 1.0)


def predict_grade(spark: SparkSession, root: str) -> DataFrame:
    """Grade and class probabilities for each Ungraded line of the latest complete run."""
    model = naive_bayes(spark, root)
    rows = parse_ungraded_lines(spark, root)
    scored = model.transform(rows, cols=UNGRADED_INPUTS, prediction="PREDICTEDGRADE", scores="SCORES")
    return scored.select("FILE_NAME", "LINE_NO", *UNGRADED_INPUTS, "PREDICTEDGRADE", "SCORES")


def predict_grade_sql_function(spark: SparkSession, root: str) -> DataFrame:
    """Register the model as the session function PredictGrade and call it from SQL."""
    naive_bayes(spark, root).register(spark, "PredictGrade")
    view = f"ungraded_lines_{uuid.uuid4().hex[:12]}"
    parse_ungraded_lines(spark, root).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT FILE_NAME, LINE_NO, INSPECTIONTYPE, CODES, CRITICALFLAG, INSPECTIONSCORE, "
        f"PredictGrade(INSPECTIONTYPE, CODES, CRITICALFLAG, INSPECTIONSCORE) AS PREDICTEDGRADE FROM {view}"
    )


def enriched_grade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Predicted grades of the Ungraded lines per inspection type."""
    return predict_grade(spark, root).groupBy("INSPECTIONTYPE", "PREDICTEDGRADE").agg(F.count(F.lit(1)).alias("ROWS"))


def enrich_missing_grades(spark: SparkSession, root: str) -> DataFrame:
    """Predict grades for ungraded inspections, including those with no grade at all."""
    clean = cleaning.clean_violations(read_violations(spark, root), keep_missing_grades=True)
    rows = grouping.ungraded_rows(grouping.inspection_rows(clean), include_null=True)
    model = naive_bayes(spark, root)
    scored = model.transform(
        rows, cols=("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE"), prediction="PREDICTEDGRADE", scores="_s"
    )
    return scored.select(
        "INSPECTIONTYPE", "CODES", "CRITICALFLAG", F.col("SCORE").alias("INSPECTIONSCORE"), "GRADE", "PREDICTEDGRADE"
    )


def ungraded_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The grade predicted for each ungraded inspection beside the one the establishment got next."""
    raw = read_violations(spark, root)
    rows = followup.with_next_grade(followup.ungraded_inspections(raw), raw)
    scored = naive_bayes(spark, root).transform(
        rows, cols=("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE"), prediction="PREDICTEDGRADE", scores="_s"
    )
    return scored.select(*rows.columns[:-2], "PREDICTEDGRADE", "NEXT_DATE", "NEXT_GRADE")


def current_grade_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish one current grade for each establishment: the official one of its latest
    inspection, or the predicted one where none has been given. Replaces the previous list."""
    raw = read_violations(spark, root)
    expected = enrich(naive_bayes(spark, root), followup.ungraded_inspections(raw), cols=OUTCOME_INPUTS)
    return publish_table(spark, history.current_grades(raw, expected), stable_work_dir(spark, "current_grades", root))


def recorded_grade_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded grade with the probability that a model gives it which never saw the establishment."""
    return audit_recorded_grades(followup.graded_inspections(read_violations(spark, root)), OUTCOME_INPUTS)


def prediction_reasons(spark: SparkSession, root: str) -> DataFrame:
    """What spoke for each predicted grade of the latest run and against the next likeliest."""
    return reasons_of(naive_bayes(spark, root), parse_ungraded_lines(spark, root), UNGRADED_INPUTS, ["FILE_NAME", "LINE_NO"])


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Save the training job's model with its input schema, load it in a new session,
    and show its predictions on the test rows before and after."""
    model = trained_model(spark, root)
    path = save_model(spark, model, new_work_dir(spark, "round_trip"))
    reloaded = load_model(spark.newSession(), path)
    test = split_rows(spark, root).where(F.col("IS_TEST"))
    before = model.transform(test, prediction="BEFORE", scores="_before")
    after = reloaded.transform(before, prediction="AFTER", scores="_after")
    return after.select("FILE_NAME", "LINE_NO", "BEFORE", "AFTER")


# Reference SQL (DuckDB dialect) for the naive Bayes predictions.

_UNGRADED_ROWS_SQL = f"SELECT * FROM ({PARSE_UNGRADED_LINES_SQL}) u"
_TRAIN_ROWS_SQL = f"SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) s WHERE NOT IS_TEST"

_PREDICTIONS_SQL = naive_bayes_scores_sql(
    _TRAIN_ROWS_SQL, _UNGRADED_ROWS_SQL, "FILE_NAME, LINE_NO", UNGRADED_INPUTS
)

PREDICT_GRADE_SQL = f"""
SELECT FILE_NAME, LINE_NO, INSPECTIONTYPE, CODES, CRITICALFLAG, INSPECTIONSCORE,
       PredictedLabel AS PREDICTEDGRADE, Scores AS SCORES
FROM ({_PREDICTIONS_SQL}) p
"""

PREDICT_GRADE_SQL_FUNCTION_SQL = f"""
SELECT FILE_NAME, LINE_NO, INSPECTIONTYPE, CODES, CRITICALFLAG, INSPECTIONSCORE, PREDICTEDGRADE
FROM ({PREDICT_GRADE_SQL}) p
"""

ENRICHED_GRADE_SUMMARY_SQL = f"""
SELECT INSPECTIONTYPE, PREDICTEDGRADE, count(*) AS ROWS FROM ({PREDICT_GRADE_SQL}) p GROUP BY ALL
"""

_MISSING_ROWS_SQL = f"SELECT row_number() OVER () AS rid, * FROM ({UNGRADED_WITH_MISSING_GRADES_SQL}) m"

ENRICH_MISSING_GRADES_SQL = f"""
SELECT INSPECTIONTYPE, CODES, CRITICALFLAG, SCORE AS INSPECTIONSCORE, GRADE, PredictedLabel AS PREDICTEDGRADE
FROM ({naive_bayes_scores_sql(_TRAIN_ROWS_SQL, _MISSING_ROWS_SQL, "rid", ("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE"))}) p
"""

_OUTCOME_ROWS_SQL = f"""
SELECT row_number() OVER () AS rid, * FROM (
  SELECT camis AS CAMIS, {DAY_SQL.format(c='inspection_date')} AS INSPECTIONDATE, inspection_type AS INSPECTIONTYPE,
         CASE WHEN critical_flag = 'Y' THEN 1 ELSE 0 END AS CRITICALFLAG, score AS SCORE, grade AS GRADE,
         array_to_string(list_sort(list_distinct(list(violation_code))), ',') AS CODES
  FROM violations
  WHERE inspection_type IS NOT NULL AND violation_code IS NOT NULL AND critical_flag IS NOT NULL AND score IS NOT NULL
    AND {DAY_SQL.format(c='inspection_date')} IS NOT NULL AND coalesce(grade NOT IN ('A', 'B', 'C'), true)
  GROUP BY ALL)
"""

UNGRADED_OUTCOMES_SQL = f"""
WITH p AS ({naive_bayes_scores_sql(_TRAIN_ROWS_SQL, _OUTCOME_ROWS_SQL, "rid", ("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE"))}),
     g AS (SELECT camis, {DAY_SQL.format(c='inspection_date')} AS day, max(grade) AS grade
           FROM violations WHERE grade IN ('A', 'B', 'C') GROUP BY ALL)
SELECT p.CAMIS, p.INSPECTIONDATE, p.INSPECTIONTYPE, p.CRITICALFLAG, p.SCORE, p.GRADE, p.CODES,
       p.PredictedLabel AS PREDICTEDGRADE, min(g.day) AS NEXT_DATE, arg_min(g.grade, g.day) AS NEXT_GRADE
FROM p LEFT JOIN g ON g.camis = p.CAMIS AND g.day > p.INSPECTIONDATE
GROUP BY p.rid, p.CAMIS, p.INSPECTIONDATE, p.INSPECTIONTYPE, p.CRITICALFLAG, p.SCORE, p.GRADE, p.CODES, p.PredictedLabel
"""

CURRENT_GRADE_LIST_SQL = f"""
WITH d AS (SELECT camis AS CAMIS, {DAY_SQL.format(c='inspection_date')} AS day, 'official' AS source, grade
           FROM violations WHERE grade IN ('A', 'B', 'C')
           UNION ALL SELECT CAMIS, INSPECTIONDATE, 'expected', PREDICTEDGRADE FROM ({UNGRADED_OUTCOMES_SQL}) o),
     best AS (SELECT *, row_number() OVER (PARTITION BY CAMIS ORDER BY day DESC, source DESC, grade DESC) AS n
              FROM d WHERE day IS NOT NULL)
SELECT a.CAMIS, b.day AS INSPECTION_DATE, b.grade AS GRADE, b.source AS SOURCE
FROM (SELECT DISTINCT camis AS CAMIS FROM violations) a LEFT JOIN best b ON b.CAMIS = a.CAMIS AND b.n = 1
"""

_GRADED_OUTCOMES_SQL = _OUTCOME_ROWS_SQL.replace("coalesce(grade NOT IN ('A', 'B', 'C'), true)", "grade IN ('A', 'B', 'C')")


def _audited_fold_sql(k: int) -> str:
    train = f"""SELECT INSPECTIONTYPE AS InspectionType, CODES AS Codes, CRITICALFLAG AS CriticalFlag,
                       SCORE AS InspectionScore, GRADE AS Label FROM ({_GRADED_OUTCOMES_SQL}) t WHERE CAMIS % 5 <> {k}"""
    rows = f"SELECT * FROM ({_GRADED_OUTCOMES_SQL}) f WHERE CAMIS % 5 = {k}"
    return f"""
SELECT CAMIS, INSPECTIONDATE, INSPECTIONTYPE, CRITICALFLAG, SCORE, GRADE, CODES, PredictedLabel AS PREDICTEDGRADE,
       Scores[ascii(GRADE) - 64] AS GRADE_PROBABILITY
FROM ({naive_bayes_scores_sql(train, rows, "rid", OUTCOME_INPUTS, number="DOUBLE")}) p{k}"""


RECORDED_GRADE_AUDIT_SQL = " UNION ALL ".join(_audited_fold_sql(k) for k in range(5))

PREDICTION_REASONS_SQL = f"""
WITH nb AS ({naive_bayes_sql(_TRAIN_ROWS_SQL, 1.0)}),
     u AS (SELECT FILE_NAME, LINE_NO, INSPECTIONTYPE AS InspectionType, CODES AS Codes, CRITICALFLAG AS CriticalFlag,
                  INSPECTIONSCORE AS InspectionScore
           FROM ({_UNGRADED_ROWS_SQL}) q
           WHERE INSPECTIONTYPE IS NOT NULL AND CODES IS NOT NULL AND CRITICALFLAG IS NOT NULL AND INSPECTIONSCORE IS NOT NULL),
     x AS ({feature_entries_sql("SELECT * FROM u", "FILE_NAME, LINE_NO")}
           UNION ALL SELECT FILE_NAME, LINE_NO, 'prior', 1.0 FROM u),
     w AS (SELECT LABEL, FEATURE, LOG_WEIGHT AS weight FROM nb
           UNION ALL SELECT DISTINCT LABEL, 'prior', LOG_PRIOR FROM nb),
     s AS (SELECT FILE_NAME, LINE_NO, LABEL, sum(v * weight) AS score FROM x JOIN w USING (feature) GROUP BY ALL),
     o AS (SELECT *, row_number() OVER (PARTITION BY FILE_NAME, LINE_NO ORDER BY score DESC, LABEL) AS n FROM s)
SELECT x.FILE_NAME, x.LINE_NO, x.feature AS FEATURE, x.v AS VALUE, p.LABEL AS PREDICTEDGRADE, r.LABEL AS RIVALGRADE,
       x.v * (a.weight - b.weight) AS CONTRIBUTION
FROM x JOIN o p ON p.FILE_NAME = x.FILE_NAME AND p.LINE_NO = x.LINE_NO AND p.n = 1
LEFT JOIN o r ON r.FILE_NAME = x.FILE_NAME AND r.LINE_NO = x.LINE_NO AND r.n = 2
JOIN w a ON a.FEATURE = x.feature AND a.LABEL = p.LABEL
LEFT JOIN w b ON b.FEATURE = x.feature AND b.LABEL = r.LABEL
WHERE x.v <> 0
"""

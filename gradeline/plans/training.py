"""Training the grade classifier and scoring labelled rows.

Training rows are the Graded lines of the earliest complete snapshot run
with no null field and a label A, B or C. A stable hash of the features
sends a fifth of them to test; a second hash (another salt) splits the train
rows into inner-train and validation for model selection, so test rows never
reach fitting or selection.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.functions.columns import inspection_day
from gradeline.models import features as fe
from gradeline.models.backtest import naive_bayes_backtest
from gradeline.models.linear import fit_logistic_regression, fit_naive_bayes, fit_naive_bayes_grid
from gradeline.models.persistence import load_model, save_model, saved_model_exists
from gradeline.models.search import DEFAULT_CANDIDATES, fit_candidate, run_search, validation_log_loss
from gradeline.models.trees import fit_boosted_trees, fit_random_forest
from gradeline.operators import evaluation as ev
from gradeline.operators.cleaning import clean_violations
from gradeline.operators.grouping import inspection_rows, is_graded
from gradeline.plans.snapshots import PARSE_GRADED_LINES_SQL, parse_graded_lines
from gradeline.schemas import MODEL_INPUT_DDL
from gradeline.session import stable_work_dir
from gradeline.sources import snapshot_lines as sl
from gradeline.sources.csv_io import read_training_csv
from gradeline.sources.snapshots import select_run, table_folder
from gradeline.sources.tables import read_snapshot_lines, read_violations

SEARCH_BUDGET_SECONDS = 600.0
SMOOTHING_GRID = [0.1, 0.5, 1.0, 2.0, 5.0]
LR_L2 = 0.005


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with their hash BUCKET and IS_TEST flag."""
    return fe.train_test_split(fe.training_rows(parse_graded_lines(spark, root)))


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).where(~F.col("IS_TEST"))


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).where(F.col("IS_TEST"))


def inner_split(train: DataFrame, salt: str = "7", validation_buckets: int = 2000) -> tuple[DataFrame, DataFrame]:
    """Inner-train and validation parts of the train rows, by a second stable hash."""
    marked = fe.split_bucket(train.drop("BUCKET"), salt).withColumnRenamed("BUCKET", "_inner")
    validation = marked.where(F.col("_inner") < validation_buckets).drop("_inner")
    inner = marked.where(F.col("_inner") >= validation_buckets).drop("_inner")
    return inner, validation


# Changes with the saved-model format and the search settings, so a model saved
# under other settings is never picked up as this job's output.
MODEL_FORMAT = "2"


def _search_fingerprint() -> str:
    text = repr((MODEL_FORMAT, DEFAULT_CANDIDATES, SEARCH_BUDGET_SECONDS))
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:10]


def model_path(spark: SparkSession, root: str) -> str:
    """The fixed location of the model the training job saves for the data folder ``root``."""
    return stable_work_dir(spark, "models", root, f"grade_model_{_search_fingerprint()}")


# ------------------------------------------------------------- named queries


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows split a fifth to test by a stable hash of the features."""
    return split_rows(spark, root)


def feature_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Features learned from the train rows, with the rows where each is non-zero."""
    return fe.feature_vocabulary(train_rows(spark, root))


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Grade labels numbered in code-point order, with their train row counts."""
    return fe.label_index(train_rows(spark, root))


def naive_bayes_model(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes (smoothing 1) parameters fitted on the train rows."""
    model = fit_naive_bayes(train_rows(spark, root), 1.0)
    return model.parameters(spark).select(
        "LABEL", "FEATURE", F.col("BIAS").alias("LOG_PRIOR"), F.col("WEIGHT").alias("LOG_WEIGHT")
    )


def logistic_regression_model(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression coefficients and centred intercepts."""
    model = fit_logistic_regression(train_rows(spark, root), l2=LR_L2)
    params = model.parameters(spark)
    intercepts = params.select("LABEL", F.lit("(intercept)").alias("FEATURE"), F.col("BIAS").alias("VALUE")).distinct()
    return params.select("LABEL", "FEATURE", F.col("WEIGHT").alias("VALUE")).unionByName(intercepts)


def _fit_and_score_test(fit, spark: SparkSession, root: str) -> DataFrame:
    """Fit on the train rows and score the test rows of one split (the run is
    looked up once for both)."""
    split = split_rows(spark, root)
    model = fit(split.where(~F.col("IS_TEST")))
    return model.transform(split.where(F.col("IS_TEST"))).select(
        "FILE_NAME", "LINE_NO", "Label", "PredictedLabel", "Scores"
    )


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by a random forest fitted on the train rows."""
    return _fit_and_score_test(fit_random_forest, spark, root)


def boosted_trees_model(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by one-vs-rest boosted trees fitted on the train rows."""
    return _fit_and_score_test(fit_boosted_trees, spark, root)


def score_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by the naive Bayes model: label, prediction and class scores."""
    return _fit_and_score_test(lambda train: fit_naive_bayes(train, 1.0), spark, root)


def _test_cells(spark: SparkSession, root: str) -> DataFrame:
    scored = score_test_split(spark, root).withColumn("model_name", F.lit("naive_bayes"))
    return ev.confusion_cells(scored, label="Label", predicted="PredictedLabel", scores="Scores")


def naive_bayes_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, macro accuracy and log loss of naive Bayes on the test rows."""
    return ev.single_model_summary(_test_cells(spark, root))


def test_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-grade evaluation of naive Bayes on the test rows with confusion counts."""
    return ev.single_model_class_report(_test_cells(spark, root))


def naive_bayes_smoothing_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation log loss of naive Bayes for each smoothing of a fixed grid."""
    train = train_rows(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inner, validation = inner_split(train)
        scored, losses = validation, []
        for i, model in enumerate(fit_naive_bayes_grid(inner, SMOOTHING_GRID)):
            scored = model.transform(scored, prediction=f"label_{i}", scores=f"scores_{i}")
            losses.append(F.avg(ev.log_loss_term(ev.true_class_probability(f"scores_{i}", "Label"))))
        results = list(zip(SMOOTHING_GRID, scored.agg(*losses).first()))
    finally:
        train.unpersist()
    best = min(results, key=lambda r: (r[1] if r[1] is not None else float("inf"), r[0]))
    rows = [(a, loss, a == best[0]) for a, loss in results]
    return spark.createDataFrame(rows, "SMOOTHING double, VALIDATION_LOG_LOSS double, IS_BEST boolean")


def grade_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well naive Bayes, knowing only earlier inspections, predicts each quarter's grades."""
    groups = inspection_rows(clean_violations(read_violations(spark, root))).where(is_graded())
    rows = groups.select(
        inspection_day("INSPECTIONDATE").alias("day"), F.col("INSPECTIONTYPE").alias("InspectionType"), F.col("CODES").alias("Codes"),
        F.col("CRITICALFLAG").alias("CriticalFlag"), F.col("SCORE").alias("InspectionScore"), F.col("GRADE").alias("Label"),
    )
    return naive_bayes_backtest(rows.where("day is not null")).withColumnRenamed("PERIOD", "QUARTER")


def model_search(spark: SparkSession, root: str) -> DataFrame:
    """Trials of the budgeted search: trainer, validation log loss, seconds, best mark."""
    train = train_rows(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inner, validation = inner_split(train)
        inner = inner.persist(StorageLevel.MEMORY_AND_DISK)
        result = run_search(inner, validation, DEFAULT_CANDIDATES, SEARCH_BUDGET_SECONDS)
        board = result.leaderboard(spark)
        board = spark.createDataFrame(board.collect(), board.schema)
        inner.unpersist()
    finally:
        train.unpersist()
    return board


def run_training(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    candidates: list[tuple[str, dict]] = DEFAULT_CANDIDATES,
    budget_seconds: float = SEARCH_BUDGET_SECONDS,
    max_trials: int | None = None,
    on_trial=None,
) -> dict:
    """Train on the earliest complete Graded run of the ``snapshot_lines`` table of ``root``."""
    return train_from_rows(
        spark, fe.training_rows(parse_graded_lines(spark, root)), path or model_path(spark, root),
        candidates, budget_seconds, max_trials, on_trial,
    )


def read_training_files(spark: SparkSession, snapshot_root: str, run_id: int) -> DataFrame:
    """The Graded files of one run of a snapshot store as training rows."""
    return fe.training_rows(read_training_csv(spark, table_folder(snapshot_root, run_id, "Graded"), MODEL_INPUT_DDL))


def train_from_snapshot_files(
    spark: SparkSession,
    snapshot_root: str,
    path: str,
    candidates: list[tuple[str, dict]] = DEFAULT_CANDIDATES,
    budget_seconds: float = SEARCH_BUDGET_SECONDS,
    max_trials: int | None = None,
    on_trial=None,
    run_id: int | None = None,
) -> dict:
    """Train on the Graded files of a run of a snapshot store (default: the earliest complete one)."""
    run = select_run(spark, snapshot_root, "earliest", run_id)
    rows = read_training_files(spark, snapshot_root, run)
    return train_from_rows(spark, rows, path, candidates, budget_seconds, max_trials, on_trial)


def choose_model(
    train: DataFrame,
    candidates: list[tuple[str, dict]] = DEFAULT_CANDIDATES,
    budget_seconds: float = SEARCH_BUDGET_SECONDS,
    max_trials: int | None = None,
    on_trial=None,
):
    """Search for the best candidate within the train rows and refit it on all of them: the model and the search's result."""
    inner, validation = inner_split(train)
    result = run_search(inner, validation, candidates, budget_seconds, max_trials, on_trial)
    return fit_candidate(*result.best_candidate, train), result


def train_from_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    candidates: list[tuple[str, dict]] = DEFAULT_CANDIDATES,
    budget_seconds: float = SEARCH_BUDGET_SECONDS,
    max_trials: int | None = None,
    on_trial=None,
) -> dict:
    """Split, search, refit the winner on all train rows, evaluate on test and save it.

    ``rows`` are training rows (model input fields and Label). Returns the
    summary (best trainer, validation and test metrics, split sizes), the
    trials and the saved version's path.
    """
    split = fe.train_test_split(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, result = choose_model(split.where(~F.col("IS_TEST")), candidates, budget_seconds, max_trials, on_trial)
        scored = model.transform(split.where(F.col("IS_TEST"))).withColumn("model_name", F.lit(model.name))
        cells = ev.confusion_cells(scored, label="Label", predicted="PredictedLabel", scores="Scores")
        metrics = ev.model_metrics(cells).collect()
        n_train, n_test = _split_sizes(split)
        version = save_model(spark, model, path, trials=result.leaderboard(spark))
        best = result.best_trial
        return {
            "BEST_TRAINER": best.trainer,
            "VALIDATION_LOG_LOSS": best.log_loss,
            "TEST_MICRO_ACCURACY": metrics[0]["MICRO_ACCURACY"] if metrics else None,
            "TEST_LOG_LOSS": metrics[0]["LOG_LOSS"] if metrics else None,
            "N_TRAIN": n_train,
            "N_TEST": n_test,
            "trials": result.trials,
            "model_path": version,
            "model": model,
        }
    finally:
        split.unpersist()


def _split_sizes(split: DataFrame) -> tuple[int, int]:
    """Numbers of train and test rows."""
    counts = {r["IS_TEST"]: r["count"] for r in split.groupBy("IS_TEST").count().collect()}
    return counts.get(False, 0), counts.get(True, 0)


def trained_model(spark: SparkSession, root: str):
    """The model saved by the training job for ``root``; trains and saves it if absent."""
    path = model_path(spark, root)
    if not saved_model_exists(spark, path):
        run_training(spark, root, path)
    return load_model(spark, path)


def refresh_model(
    spark: SparkSession,
    current,
    rows: DataFrame,
    path: str,
    candidates: list[tuple[str, dict]] = DEFAULT_CANDIDATES,
    budget_seconds: float = SEARCH_BUDGET_SECONDS,
    max_trials: int | None = None,
) -> dict:
    """Train on ``rows`` and save the new model only if it beats ``current`` on the same held-out rows.

    Both models are compared by log loss on the test rows, which take no part in the new
    model's fit or choice. Until the new one is saved completely, the old one stays in use.
    """
    split = fe.train_test_split(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = _split_sizes(split)
        if not n_train or not n_test:
            raise ValueError(f"too few graded rows to compare models: {n_train} to train on, {n_test} to test on")
        new, result = choose_model(split.where(~F.col("IS_TEST")), candidates, budget_seconds, max_trials)
        test = split.where(F.col("IS_TEST"))
        losses = [validation_log_loss(model, test) for model in (current, new)]
        promoted = losses[1] < losses[0]
        if promoted:
            save_model(spark, new, path, trials=result.leaderboard(spark))
        return {"N_TRAIN": n_train, "N_TEST": n_test, "CURRENT_LOG_LOSS": losses[0], "NEW_LOG_LOSS": losses[1], "PROMOTED": promoted}
    finally:
        split.unpersist()


def model_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Retrain on the latest complete run and keep the better of the new and the saved model; one summary row."""
    current = trained_model(spark, root)
    lines = read_snapshot_lines(spark, root)
    run_id = sl.select_run(lines, "latest")
    out = refresh_model(spark, current, fe.training_rows(sl.parse_graded(lines, run_id)), model_path(spark, root))
    return spark.createDataFrame(
        [(run_id, *out.values())],
        "RUN_ID long, N_TRAIN long, N_TEST long, CURRENT_LOG_LOSS double, NEW_LOG_LOSS double, PROMOTED boolean",
    )


def training_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, select, evaluate and save the grade model; one summary row."""
    out = run_training(spark, root)
    cols = ["BEST_TRAINER", "VALIDATION_LOG_LOSS", "TEST_MICRO_ACCURACY", "TEST_LOG_LOSS", "N_TRAIN", "N_TEST"]
    return spark.createDataFrame(
        [tuple(out[c] for c in cols)],
        "BEST_TRAINER string, VALIDATION_LOG_LOSS double, TEST_MICRO_ACCURACY double, "
        "TEST_LOG_LOSS double, N_TRAIN bigint, N_TEST bigint",
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). Naive Bayes has a closed form, so its
# parameters, scores and metrics can be stated exactly in SQL.

def _num_text_sql(c: str) -> str:
    return f"CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"


def _bucket_sql(salt: str) -> str:
    text = (
        f"'{salt}|' || InspectionType || '|' || Codes || '|' || {_num_text_sql('CriticalFlag')}"
        f" || '|' || {_num_text_sql('InspectionScore')}"
    )
    return f"CAST(('0x' || substr(md5({text}), 1, 8))::BIGINT % 10000 AS INTEGER)"


TRAIN_TEST_SPLIT_SQL = f"""
SELECT FILE_NAME, LINE_NO, InspectionType, Codes, CriticalFlag, InspectionScore, Label,
       {_bucket_sql('42')} AS BUCKET, {_bucket_sql('42')} < 2000 AS IS_TEST
FROM ({PARSE_GRADED_LINES_SQL}) p
WHERE Label IN ('A', 'B', 'C') AND InspectionType IS NOT NULL AND Codes IS NOT NULL
  AND CriticalFlag IS NOT NULL AND InspectionScore IS NOT NULL
"""

_TRAIN_SQL = f"SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) s WHERE NOT IS_TEST"
_TEST_SQL = f"SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) s WHERE IS_TEST"

_CODES_SQL = "list_distinct(list_filter(list_transform(string_split(Codes, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))"


def feature_entries_sql(rows: str, extra: str = "Label") -> str:
    """(extra columns, feature, value) entries of the rows of query ``rows``."""
    return f"""
SELECT {extra}, 'type=' || InspectionType AS feature, 1.0::DOUBLE AS v FROM ({rows}) r0
UNION ALL SELECT {extra}, 'code=' || c AS feature, 1.0::DOUBLE AS v
  FROM (SELECT {extra}, unnest({_CODES_SQL}) AS c FROM ({rows}) r1) r2
UNION ALL SELECT {extra}, 'critical_flag' AS feature, CAST(CriticalFlag AS DOUBLE) AS v FROM ({rows}) r3
UNION ALL SELECT {extra}, 'score' AS feature, CAST(InspectionScore AS DOUBLE) AS v FROM ({rows}) r4
"""


FEATURE_VOCABULARY_SQL = f"""
SELECT feature AS FEATURE,
       CASE WHEN starts_with(feature, 'type=') THEN 'type' WHEN starts_with(feature, 'code=') THEN 'code'
            ELSE 'numeric' END AS KIND,
       count(*) FILTER (WHERE v <> 0) AS ROWS
FROM ({feature_entries_sql(_TRAIN_SQL)}) e GROUP BY feature
"""

LABEL_INDEX_SQL = f"""
SELECT Label AS LABEL, CAST(row_number() OVER (ORDER BY Label) - 1 AS INTEGER) AS LABEL_INDEX, count(*) AS TRAIN_ROWS
FROM ({_TRAIN_SQL}) t GROUP BY Label
"""


def naive_bayes_sql(train: str, smoothing: float) -> str:
    """Naive Bayes parameters (LABEL, FEATURE, LOG_PRIOR, LOG_WEIGHT) fitted on query ``train``."""
    a = repr(float(smoothing))
    return f"""
WITH e AS ({feature_entries_sql(train)}),
     labels AS (SELECT Label, count(*) AS n FROM ({train}) t GROUP BY Label),
     feats AS (SELECT DISTINCT feature FROM e),
     agg AS (SELECT Label, feature, sum(v) AS s FROM e GROUP BY Label, feature),
     grid AS (SELECT l.Label, f.feature, coalesce(a.s, 0) AS s
              FROM labels l CROSS JOIN feats f LEFT JOIN agg a ON a.Label = l.Label AND a.feature = f.feature),
     tot AS (SELECT Label, sum(s) AS total FROM grid GROUP BY Label)
SELECT g.Label AS LABEL, g.feature AS FEATURE,
       ln((l.n + {a}) / ((SELECT sum(n) FROM labels) + (SELECT count(*) FROM labels) * {a})) AS LOG_PRIOR,
       ln((g.s + {a}) / (tot.total + (SELECT count(*) FROM feats) * {a})) AS LOG_WEIGHT
FROM grid g JOIN labels l ON l.Label = g.Label JOIN tot ON tot.Label = g.Label
"""


def naive_bayes_scores_sql(train: str, rows: str, key: str, cols: tuple[str, str, str, str], smoothing: float = 1.0, number: str = "FLOAT") -> str:
    """Per row of ``rows`` (identified by ``key``): PredictedLabel and Scores (A, B, C) from
    naive Bayes fitted on ``train``; rows with a null input get nulls."""
    t, c, f, s = cols
    renamed = f"SELECT {key}, {t} AS InspectionType, {c} AS Codes, {f} AS CriticalFlag, {s} AS InspectionScore FROM ({rows}) q"
    return f"""
WITH nb AS ({naive_bayes_sql(train, smoothing)}),
     x AS ({feature_entries_sql(renamed, key)}),
     sc AS (SELECT {', '.join('x.' + k.strip() for k in key.split(','))}, nb.LABEL,
                   max(nb.LOG_PRIOR) + sum(x.v * nb.LOG_WEIGHT) AS score
            FROM x JOIN nb ON nb.FEATURE = x.feature GROUP BY ALL),
     mx AS (SELECT *, exp(score - max(score) OVER (PARTITION BY {key})) AS e FROM sc),
     pr AS (SELECT *, e / sum(e) OVER (PARTITION BY {key}) AS p FROM mx),
     out AS (SELECT {key}, first(LABEL ORDER BY score DESC, LABEL ASC) AS PredictedLabel,
                    [CAST(coalesce(max(p) FILTER (WHERE LABEL = 'A'), 0) AS {number}),
                     CAST(coalesce(max(p) FILTER (WHERE LABEL = 'B'), 0) AS {number}),
                     CAST(coalesce(max(p) FILTER (WHERE LABEL = 'C'), 0) AS {number})] AS Scores
             FROM pr GROUP BY {key})
SELECT r.*, CASE WHEN r.{t} IS NOT NULL AND r.{c} IS NOT NULL AND r.{f} IS NOT NULL AND r.{s} IS NOT NULL
                 THEN out.PredictedLabel END AS PredictedLabel,
            CASE WHEN r.{t} IS NOT NULL AND r.{c} IS NOT NULL AND r.{f} IS NOT NULL AND r.{s} IS NOT NULL
                 THEN out.Scores END AS Scores
FROM ({rows}) r LEFT JOIN out USING ({key})
"""


NAIVE_BAYES_MODEL_SQL = naive_bayes_sql(_TRAIN_SQL, 1.0)

SCORE_TEST_SPLIT_SQL = f"""
SELECT FILE_NAME, LINE_NO, Label, PredictedLabel, Scores FROM (
{naive_bayes_scores_sql(_TRAIN_SQL, _TEST_SQL, "FILE_NAME, LINE_NO", ("InspectionType", "Codes", "CriticalFlag", "InspectionScore"))}
) z
"""

_TEST_LOSS_SQL = f"""
SELECT Label, PredictedLabel,
       -ln(greatest(CASE Label WHEN 'A' THEN Scores[1] WHEN 'B' THEN Scores[2] WHEN 'C' THEN Scores[3] END::DOUBLE, 1e-15)) AS loss
FROM ({SCORE_TEST_SPLIT_SQL}) s
"""

NAIVE_BAYES_TEST_METRICS_SQL = f"""
WITH u AS ({_TEST_LOSS_SQL}),
     r AS (SELECT Label, avg(CASE WHEN PredictedLabel = Label THEN 1.0 ELSE 0.0 END) AS recall FROM u GROUP BY Label)
SELECT count(*) AS N_TEST, avg(CASE WHEN PredictedLabel = Label THEN 1.0 ELSE 0.0 END) AS MICRO_ACCURACY,
       (SELECT avg(recall) FROM r) AS MACRO_ACCURACY, avg(loss) AS LOG_LOSS
FROM u
"""

TEST_CLASS_REPORT_SQL = f"""
WITH u AS ({_TEST_LOSS_SQL})
SELECT Label AS LABEL, count(*) AS N_ROWS,
       count(*) FILTER (WHERE PredictedLabel = 'A') AS PREDICTED_A,
       count(*) FILTER (WHERE PredictedLabel = 'B') AS PREDICTED_B,
       count(*) FILTER (WHERE PredictedLabel = 'C') AS PREDICTED_C,
       avg(CASE WHEN PredictedLabel = Label THEN 1.0 ELSE 0.0 END) AS RECALL,
       (SELECT CASE WHEN count(*) > 0 THEN avg(CASE WHEN v.Label = u.Label THEN 1.0 ELSE 0.0 END) END
          FROM u v WHERE v.PredictedLabel = u.Label) AS PRECISION,
       avg(loss) AS LOG_LOSS
FROM u GROUP BY Label
"""


def _smoothing_loss_sql(a: float) -> str:
    inner = f"SELECT * FROM ({_TRAIN_SQL}) t WHERE {_bucket_sql('7')} >= 2000"
    validation = f"SELECT * FROM ({_TRAIN_SQL}) t WHERE {_bucket_sql('7')} < 2000"
    scored = naive_bayes_scores_sql(
        inner, validation, "FILE_NAME, LINE_NO", ("InspectionType", "Codes", "CriticalFlag", "InspectionScore"), a
    )
    return f"""
SELECT {float(a)!r}::DOUBLE AS SMOOTHING,
       avg(-ln(greatest(CASE Label WHEN 'A' THEN Scores[1] WHEN 'B' THEN Scores[2] WHEN 'C' THEN Scores[3] END::DOUBLE, 1e-15))) AS VALIDATION_LOG_LOSS
FROM ({scored}) v
"""


NAIVE_BAYES_SMOOTHING_SEARCH_SQL = (
    "WITH g AS ("
    + " UNION ALL ".join(f"({_smoothing_loss_sql(a)})" for a in SMOOTHING_GRID)
    + ") SELECT SMOOTHING, VALIDATION_LOG_LOSS, "
    "row_number() OVER (ORDER BY VALIDATION_LOG_LOSS, SMOOTHING) = 1 AS IS_BEST FROM g"
)

"""Budgeted search over candidate grade classifiers.

Candidates from several families are fitted on the (cached) inner-train
rows and ranked by log loss on a validation part of the train rows; test
rows never take part. Each fit is itself a distributed Spark job, and a few
trials run at once. A trial checks the wall-clock budget when it starts:
none starts after the deadline and the first always runs, so the search can
overrun only by the trials already running. A trial that fails is recorded
with a null loss; the search fails only if every trial fails.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.functions.columns import log_loss_term
from gradeline.models.features import TrainSet
from gradeline.models.linear import fit_logistic_regression, fit_naive_bayes
from gradeline.models.trees import fit_boosted_trees, fit_random_forest
from gradeline.operators.evaluation import true_class_probability

# Candidates in the order they are tried: cheap fits first, families alternating.
DEFAULT_CANDIDATES: list[tuple[str, dict]] = [
    ("naive_bayes", {"smoothing": 1.0}),
    ("logistic_regression", {"l2": 0.005, "max_iter": 200, "tol": 1e-7}),
    ("random_forest", {"trees": 20, "depth": 6}),
    ("boosted_trees", {"iterations": 5, "depth": 3}),
    ("naive_bayes", {"smoothing": 0.5}),
    ("logistic_regression", {"l2": 0.0005, "max_iter": 200, "tol": 1e-7}),
    ("random_forest", {"trees": 40, "depth": 8}),
    ("naive_bayes", {"smoothing": 2.0}),
]


def fit_candidate(family: str, settings: dict, train: DataFrame | TrainSet):
    """Fit one candidate on ``train``."""
    fits = {
        "naive_bayes": fit_naive_bayes,
        "logistic_regression": fit_logistic_regression,
        "random_forest": fit_random_forest,
        "boosted_trees": fit_boosted_trees,
    }
    if family not in fits:
        raise ValueError(f"unknown model family {family!r}")
    return fits[family](train, **settings)


def trainer_name(family: str, settings: dict) -> str:
    opts = ",".join(f"{k}={v}" for k, v in sorted(settings.items()))
    return f"{family}({opts})"


def validation_log_loss(model, validation: DataFrame) -> float:
    """Mean of -ln(max(p, 1e-15)) for the probability the model gives the true label."""
    scored = model.transform(validation)
    loss = log_loss_term(true_class_probability("Scores", "Label"))
    return scored.agg(F.avg(loss).alias("l")).collect()[0]["l"]


@dataclass
class Trial:
    trial: int
    trainer: str
    log_loss: float | None
    seconds: float
    error: str | None = None


@dataclass
class SearchResult:
    trials: list[Trial] = field(default_factory=list)
    best_index: int | None = None
    best_model: object = None
    best_candidate: tuple[str, dict] | None = None

    @property
    def best_trial(self) -> Trial | None:
        """The winning trial, by its number: skipped trials leave gaps in the list."""
        return next((t for t in self.trials if t.trial == self.best_index), None)

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        rows = [
            (t.trial, t.trainer, t.log_loss, round(t.seconds, 2), t.error, t.trial == self.best_index)
            for t in self.trials
        ]
        return spark.createDataFrame(
            rows,
            "TRIAL int, TRAINER string, VALIDATION_LOG_LOSS double, SECONDS double, ERROR string, IS_BEST boolean",
        )


def run_search(
    inner_train: DataFrame,
    validation: DataFrame,
    candidates: list[tuple[str, dict]] = DEFAULT_CANDIDATES,
    budget_seconds: float = 600.0,
    max_trials: int | None = None,
    on_trial: Callable[[Trial], None] | None = None,
    parallelism: int = 4,
) -> SearchResult:
    """Fit candidates until the budget or the trial cap is reached.

    Up to ``parallelism`` trials run at once, each submitting its own Spark
    jobs from a driver thread, so small fits overlap instead of queueing. A
    trial checks the deadline when it starts and is skipped once it has
    passed; the first trial always runs. Trials keep their candidate order
    as their number, and the winner is the lowest loss with ties to the
    earlier trial, whatever order the trials finish in. All trials share one set of
    feature sums and vectors.
    """
    deadline = time.monotonic() + budget_seconds
    chosen = list(enumerate(candidates, start=1))
    if max_trials:
        chosen = chosen[:max_trials]
    lock = threading.Lock()
    shared = TrainSet(inner_train)
    shared.vectors  # made before the trials start, as they run side by side
    done: list[tuple[Trial, object, tuple[str, dict]]] = []

    def attempt(number: int, family: str, settings: dict) -> None:
        if number > 1 and time.monotonic() >= deadline:
            return
        start = time.monotonic()
        try:
            model = fit_candidate(family, settings, shared)
            loss = validation_log_loss(model, validation)
            error = None
        except Exception as exc:  # a failed trial is recorded, not fatal
            model, loss, error = None, None, f"{type(exc).__name__}: {exc}"
        trial = Trial(number, trainer_name(family, settings), loss, time.monotonic() - start, error)
        with lock:
            done.append((trial, model, (family, settings)))
            if on_trial:
                on_trial(trial)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(attempt, n, fam, st) for n, (fam, st) in chosen]:
            future.result()
    shared.release()

    result = SearchResult()
    for trial, model, candidate in sorted(done, key=lambda d: d[0].trial):
        result.trials.append(trial)
        loss = trial.log_loss
        if loss is not None and loss == loss:
            if result.best_trial is None or loss < result.best_trial.log_loss:
                result.best_index = trial.trial
                result.best_model = model
                result.best_candidate = candidate
    if result.best_model is None:
        raise RuntimeError("every search trial failed: " + "; ".join(t.error or "" for t in result.trials))
    return result

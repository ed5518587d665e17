"""Linear grade models: multinomial naive Bayes and multinomial logistic regression.

Both score a row as ``bias(k) + sum_j x_j * weight(k, j)`` per label ``k``
and turn the scores into probabilities with a softmax. The fitted model is
compiled into one SQL expression: the weights of the row's type and codes,
looked up in a constant, plus the two numeric terms. Scoring is therefore a plain projection inside
whole-stage code generation, with no shuffle, no join against a weight
table and no Python in the data path. The same expression backs the
``PredictGrade`` session function.

Naive Bayes is fitted with one Spark aggregation over the exploded feature
entries of the train rows (sums per label and feature); the closed-form
weights are then computed from that small table. Logistic regression is
fitted with MLlib's distributed L-BFGS.
"""

from __future__ import annotations

import json
import math
import zlib

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.models.features import FLAG_FEATURE, INPUT_COLUMNS, ROWS_FEATURE, SCORE_FEATURE, TrainSet, feature_names
from gradeline.models.sql_function import codes_sql, register, sql_double, sql_string
from gradeline.schemas import GRADED_LABELS


class LinearGradeModel:
    """A fitted linear classifier over the inspection features."""

    def __init__(
        self,
        family: str,
        labels: list[str],
        features: list[str],
        weights: list[list[float]],
        biases: list[float],
        settings: dict | None = None,
    ):
        self.family = family
        self.labels = list(labels)
        self.features = list(features)
        self.weights = [list(map(float, row)) for row in weights]
        self.biases = [float(b) for b in biases]
        self.settings = dict(settings or {})

    # ------------------------------------------------------------ description

    @property
    def name(self) -> str:
        opts = ",".join(f"{k}={v}" for k, v in sorted(self.settings.items()))
        return f"{self.family}({opts})" if opts else self.family

    def to_json(self) -> str:
        return json.dumps(
            {
                "kind": "linear",
                "family": self.family,
                "labels": self.labels,
                "features": self.features,
                "weights": self.weights,
                "biases": self.biases,
                "settings": self.settings,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> LinearGradeModel:
        d = json.loads(text)
        return cls(d["family"], d["labels"], d["features"], d["weights"], d["biases"], d["settings"])

    # ---------------------------------------------------------------- scoring

    def raw_scores_sql(self, t: str, c: str, f: str, s: str) -> str:
        """SQL for the array of per-label scores, for input expressions ``t, c, f, s``.

        The weights are one constant: a hash table from feature names to a weight for
        each label. The expression therefore stays the same size however many features
        there are, and a row looks up each of its features in a short map.
        """
        buckets: list[dict] = [{} for _ in range(len(self.features))]
        for j, name in enumerate(self.features):
            buckets[zlib.crc32(name.encode()) % len(buckets)][name] = [row[j] for row in self.weights]
        data = f"from_json({sql_string(json.dumps({'w': buckets}))}, 'w ARRAY<MAP<STRING, ARRAY<DOUBLE>>>').w"
        of = lambda name: f"try_element_at(({data})[CAST(crc32({name}) % {len(buckets)} AS INT)], {name})"
        fi, si = self.features.index(FLAG_FEATURE), self.features.index(SCORE_FEATURE)
        base = "array(" + ", ".join(
            f"{sql_double(bias)} + {sql_double(row[fi])} * CAST({f} AS DOUBLE) + {sql_double(row[si])} * CAST({s} AS DOUBLE)"
            for bias, row in zip(self.biases, self.weights)
        ) + ")"
        present = f"concat(array(concat('type=', {t})), transform({codes_sql(c)}, x -> concat('code=', x)))"
        return f"aggregate({present}, {base}, (sums, x) -> coalesce(zip_with(sums, {of('x')}, (a, b) -> a + b), sums))"

    def predicted_label_sql(self, t: str, c: str, f: str, s: str) -> str:
        """SQL for the predicted label: the highest score, ties to the first label in
        code-point order; null when any input is null. The score array is bound
        once through a lambda variable so it is computed once per row."""
        labels = "array(" + ", ".join(sql_string(x) for x in self.labels) + ")"
        pick = f"element_at(transform(array({self.raw_scores_sql(t, c, f, s)}), r -> element_at({labels}, CAST(array_position(r, array_max(r)) AS INT))), 1)"
        return f"CASE WHEN {t} IS NULL OR {c} IS NULL OR {f} IS NULL OR {s} IS NULL THEN CAST(NULL AS STRING) ELSE {pick} END"

    def transform(
        self,
        df: DataFrame,
        cols: tuple[str, ...] = INPUT_COLUMNS,
        prediction: str = "PredictedLabel",
        scores: str = "Scores",
        classes: list[str] = GRADED_LABELS,
    ) -> DataFrame:
        """Add the predicted label and the class probabilities (``classes`` order, float).

        Rows with a null input keep a null prediction and null scores.
        """
        t, c, f, s = (f"`{x}`" for x in cols)
        raw = F.expr(self.raw_scores_sql(t, c, f, s))
        any_null = F.col(cols[0]).isNull() | F.col(cols[1]).isNull() | F.col(cols[2]).isNull() | F.col(cols[3]).isNull()
        staged = df.withColumn("_raw", F.when(~any_null, raw))
        top = F.array_max("_raw")
        exp = F.transform("_raw", lambda x: F.exp(x - top))
        total = F.aggregate(exp, F.lit(0.0), lambda a, x: a + x)
        labels = F.array(*[F.lit(x) for x in self.labels])
        probs = [
            (F.element_at(exp, self.labels.index(cls) + 1) / total) if cls in self.labels else F.lit(0.0)
            for cls in classes
        ]
        return (
            # element_at with a null index on a literal array does not give null, so guard it.
            staged.withColumn(
                prediction,
                F.when(F.col("_raw").isNotNull(), F.element_at(labels, F.array_position("_raw", top).cast("int"))),
            )
            .withColumn(scores, F.when(F.col("_raw").isNotNull(), F.array(*[p.cast("float") for p in probs])))
            .drop("_raw")
        )

    def register(self, spark: SparkSession, name: str = "PredictGrade") -> None:
        """Register the model as a session SQL function ``name(type, codes, flag, score)``."""
        register(spark, self, name)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """The weights as a table: LABEL, FEATURE, BIAS, WEIGHT."""
        rows = [
            (label, feat, self.biases[k], self.weights[k][j])
            for k, label in enumerate(self.labels)
            for j, feat in enumerate(self.features)
        ]
        return spark.createDataFrame(rows, "LABEL string, FEATURE string, BIAS double, WEIGHT double")


# ------------------------------------------------------------------- fitting


def fit_naive_bayes(train: DataFrame | TrainSet, smoothing: float = 1.0, cols: tuple[str, ...] = INPUT_COLUMNS) -> LinearGradeModel:
    """Multinomial naive Bayes with additive smoothing ``a``:
    prior(k) = ln((n_k + a) / (N + K a)), weight(k, j) = ln((s_kj + a) / (sum_j s_kj + D a))."""
    return fit_naive_bayes_grid(train, [smoothing], cols)[0]


def fit_naive_bayes_grid(
    train: DataFrame | TrainSet, smoothings: list[float], cols: tuple[str, ...] = INPUT_COLUMNS
) -> list[LinearGradeModel]:
    """One naive Bayes model for each smoothing, all from one aggregation of the train rows."""
    sums = TrainSet.of(train, cols).sums
    return [naive_bayes_from_sums(sums, float(a)) for a in smoothings]


def naive_bayes_from_sums(sums: dict[str, dict[str, float]], a: float) -> LinearGradeModel:
    """The model of smoothing ``a`` from each feature's sum over the rows of each label,
    with the number of rows as one more feature."""
    sums = dict(sums)
    counts = sums.pop(ROWS_FEATURE, {})
    labels = sorted(counts)
    vocab = sorted(f for f in sums if f not in (FLAG_FEATURE, SCORE_FEATURE))
    features = feature_names(vocab)
    n_total = sum(counts.values())
    k_count = len(labels)
    d_count = len(features)
    if any(v + a <= 0 for per_label in sums.values() for v in per_label.values()):
        raise ValueError("naive Bayes needs non-negative feature values (a score or flag sum is negative)")
    weights, priors = [], []
    for label in labels:
        s_k = sum(sums.get(f, {}).get(label, 0.0) for f in features)
        priors.append(math.log((counts[label] + a) / (n_total + k_count * a)))
        weights.append([math.log((sums.get(f, {}).get(label, 0.0) + a) / (s_k + d_count * a)) for f in features])
    return LinearGradeModel("naive_bayes", labels, features, weights, priors, {"smoothing": a})


def fit_logistic_regression(
    train: DataFrame | TrainSet,
    l2: float = 0.005,
    max_iter: int = 1000,
    tol: float = 1e-10,
    cols: tuple[str, ...] = INPUT_COLUMNS,
) -> LinearGradeModel:
    """Multinomial logistic regression minimising mean log loss + ``l2`` * sum of squared
    coefficients (intercepts unpenalised, features unscaled), fitted with MLlib."""
    ready = TrainSet.of(train, cols)
    labels, vocab = ready.labels, ready.vocabulary
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label_idx",
        family="multinomial",
        regParam=2.0 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    try:
        fitted = lr.fit(ready.vectors)
    finally:
        if ready is not train:
            ready.release()
    coef = fitted.coefficientMatrix.toArray()
    intercepts = list(fitted.interceptVector.toArray())
    if len(labels) == 1:
        coef = [[0.0] * len(feature_names(vocab))]
        intercepts = [0.0]
    mean = sum(intercepts) / len(intercepts)
    return LinearGradeModel(
        "logistic_regression",
        labels,
        feature_names(vocab),
        [list(row) for row in coef],
        [b - mean for b in intercepts],
        {"l2": l2},
    )

"""Tree-ensemble grade models fitted with MLlib.

Random forest: one multiclass ``RandomForestClassifier``.

Boosted trees: MLlib's gradient-boosted trees are binary only, so one
``GBTClassifier`` is fitted per label (that label against the rest) and the
class probabilities are the per-label positive probabilities divided by
their sum. Every fit is a distributed MLlib job over the cached feature
vectors; predictions are MLlib ``transform`` calls, so scoring stays in the
JVM.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.models.features import INPUT_COLUMNS, TrainSet, feature_names, vectorize
from gradeline.models.sql_function import argmax_label_sql, register, tree_nodes, trees_sql
from gradeline.schemas import GRADED_LABELS


def _finish(
    scored: DataFrame,
    probs,
    labels: list[str],
    cols: tuple[str, ...],
    prediction: str,
    scores: str,
    classes: list[str],
    drop: list[str],
) -> DataFrame:
    """From per-label probabilities (model label order) to the predicted label
    (largest probability, ties to the first label) and scores in ``classes`` order."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    staged = scored.withColumn("_p", F.when(~any_null, probs))
    top = F.array_max("_p")
    label_arr = F.array(*[F.lit(x) for x in labels])
    out = [
        F.element_at("_p", labels.index(cls) + 1) if cls in labels else F.lit(0.0) for cls in classes
    ]
    return (
        staged.withColumn(
            prediction, F.when(F.col("_p").isNotNull(), F.element_at(label_arr, F.array_position("_p", top).cast("int")))
        )
        .withColumn(scores, F.when(F.col("_p").isNotNull(), F.array(*[x.cast("float") for x in out])))
        .drop("_p", "features", *drop)
    )


class ForestGradeModel:
    """A fitted random forest over the inspection features."""

    family = "random_forest"

    def __init__(self, model: RandomForestClassificationModel, labels: list[str], vocabulary: list[str], settings: dict):
        self.model = model
        self.labels = labels
        self.vocabulary = vocabulary
        self.settings = settings

    @property
    def name(self) -> str:
        return f"random_forest(trees={self.settings['trees']},depth={self.settings['depth']})"

    def transform(self, df, cols=INPUT_COLUMNS, prediction="PredictedLabel", scores="Scores", classes=GRADED_LABELS):
        vec = vectorize(df, self.vocabulary, cols)
        m = self.model.copy()
        m.setFeaturesCol("features").setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
        scored = m.transform(vec)
        probs = vector_to_array(F.col("_prob"), "float64")
        return _finish(scored, probs, self.labels, cols, prediction, scores, classes, ["_prob", "_raw", "_pred"])

    def raw_scores_sql(self, t: str, c: str, f: str, s: str) -> str:
        """SQL for the summed per-tree class distributions (the forest's raw votes)."""
        names = feature_names(self.vocabulary)
        k = len(self.labels)

        def leaf(node) -> list[float]:
            stats = list(node.impurityStats().stats())
            total = sum(stats)
            probs = [x / total if total else 0.0 for x in stats] + [0.0] * (k - len(stats))
            return probs[:k]

        trees = [tree_nodes(tr._java_obj, names, leaf) for tr in self.model.trees]
        return trees_sql(trees, max(tr.depth for tr in self.model.trees), k, t, c, f, s)

    def predicted_label_sql(self, t: str, c: str, f: str, s: str) -> str:
        return argmax_label_sql(self.raw_scores_sql(t, c, f, s), self.labels, (t, c, f, s))

    def register(self, spark, name: str = "PredictGrade") -> None:
        register(spark, self, name)

    def metadata(self) -> dict:
        return {"kind": "forest", "family": self.family, "labels": self.labels, "vocabulary": self.vocabulary, "settings": self.settings}

    def save_parts(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/forest")

    @classmethod
    def load_parts(cls, path: str, meta: dict) -> ForestGradeModel:
        return cls(RandomForestClassificationModel.load(f"{path}/forest"), meta["labels"], meta["vocabulary"], meta["settings"])


class BoostedGradeModel:
    """One binary boosted-trees model per label; probabilities normalised over labels."""

    family = "boosted_trees"

    def __init__(self, models: list[GBTClassificationModel], labels: list[str], vocabulary: list[str], settings: dict):
        self.models = models
        self.labels = labels
        self.vocabulary = vocabulary
        self.settings = settings

    @property
    def name(self) -> str:
        return f"boosted_trees(iterations={self.settings['iterations']},depth={self.settings['depth']})"

    def transform(self, df, cols=INPUT_COLUMNS, prediction="PredictedLabel", scores="Scores", classes=GRADED_LABELS):
        scored = vectorize(df, self.vocabulary, cols)
        drop = []
        for k, model in enumerate(self.models):
            m = model.copy()
            m.setFeaturesCol("features").setProbabilityCol(f"_prob{k}").setRawPredictionCol(f"_raw{k}").setPredictionCol(f"_pred{k}")
            scored = m.transform(scored)
            scored = scored.withColumn(f"_pos{k}", vector_to_array(F.col(f"_prob{k}"), "float64")[1])
            drop += [f"_prob{k}", f"_raw{k}", f"_pred{k}", f"_pos{k}"]
        pos = F.array(*[F.col(f"_pos{k}") for k in range(len(self.models))])
        total = F.aggregate(pos, F.lit(0.0), lambda a, x: a + x)
        probs = F.transform(pos, lambda x: x / total)
        return _finish(scored, probs, self.labels, cols, prediction, scores, classes, drop)

    def raw_scores_sql(self, t: str, c: str, f: str, s: str) -> str:
        """SQL for the per-label boosting margins (weighted sums of tree outputs)."""
        names = feature_names(self.vocabulary)
        trees, depth = [], 0
        for k, model in enumerate(self.models):
            for tree, weight in zip(model.trees, model.treeWeights):
                others = [0.0] * len(self.models)
                leaf = lambda node: [*others[:k], weight * node.prediction(), *others[k + 1 :]]
                trees.append(tree_nodes(tree._java_obj, names, leaf))
                depth = max(depth, tree.depth)
        return trees_sql(trees, depth, len(self.models), t, c, f, s)

    def predicted_label_sql(self, t: str, c: str, f: str, s: str) -> str:
        # The positive-class probability rises with the margin, so the largest
        # margin is the largest normalised probability.
        return argmax_label_sql(self.raw_scores_sql(t, c, f, s), self.labels, (t, c, f, s))

    def register(self, spark, name: str = "PredictGrade") -> None:
        register(spark, self, name)

    def metadata(self) -> dict:
        return {"kind": "boosted", "family": self.family, "labels": self.labels, "vocabulary": self.vocabulary, "settings": self.settings}

    def save_parts(self, path: str) -> None:
        for k, model in enumerate(self.models):
            model.write().overwrite().save(f"{path}/boosted_{k}")

    @classmethod
    def load_parts(cls, path: str, meta: dict) -> BoostedGradeModel:
        models = [GBTClassificationModel.load(f"{path}/boosted_{k}") for k in range(len(meta["labels"]))]
        return cls(models, meta["labels"], meta["vocabulary"], meta["settings"])


def fit_random_forest(train: DataFrame | TrainSet, trees: int = 20, depth: int = 6, seed: int = 42) -> ForestGradeModel:
    ready = TrainSet.of(train)
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label_idx", numTrees=trees, maxDepth=depth, seed=seed
    )
    try:
        fitted = rf.fit(ready.vectors)
    finally:
        if ready is not train:
            ready.release()
    return ForestGradeModel(fitted, ready.labels, ready.vocabulary, {"trees": trees, "depth": depth, "seed": seed})


def fit_boosted_trees(train: DataFrame | TrainSet, iterations: int = 5, depth: int = 3, seed: int = 42) -> BoostedGradeModel:
    ready = TrainSet.of(train)
    labels, data = ready.labels, ready.vectors

    def fit_one(label: str) -> GBTClassificationModel:
        one = data.withColumn("is_label", (F.col("Label") == label).cast("double"))
        gbt = GBTClassifier(
            featuresCol="features", labelCol="is_label", maxIter=iterations, maxDepth=depth, seed=seed
        )
        return gbt.fit(one)

    # The per-label fits are independent Spark jobs; submitting them from
    # separate driver threads lets the scheduler run them side by side.
    try:
        with ThreadPoolExecutor(max_workers=len(labels) or 1) as pool:
            models = list(pool.map(fit_one, labels))
    finally:
        if ready is not train:
            ready.release()
    return BoostedGradeModel(models, labels, ready.vocabulary, {"iterations": iterations, "depth": depth, "seed": seed})

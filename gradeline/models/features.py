"""Training rows, the train/test split and the feature space.

Features of an inspection row: one indicator per inspection type
(``type=<text>``), one per distinct violation code (``code=<code>``), and the
critical flag and score as numbers. The vocabulary of types and codes is
learned from the train rows; types and codes it does not hold contribute
nothing at scoring time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.columns import code_array, hash_bucket, shortest_number_text
from gradeline.schemas import GRADED_LABELS

FLAG_FEATURE = "critical_flag"
SCORE_FEATURE = "score"
ROWS_FEATURE = "__rows__"
INPUT_COLUMNS = ("InspectionType", "Codes", "CriticalFlag", "InspectionScore")


def training_rows(parsed: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Parsed Graded rows usable for training: no null field and a label A, B or C."""
    cols = [*INPUT_COLUMNS, "Label"]
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    return parsed.where(F.col("Label").isin(labels) & not_null)


def split_bucket(df: DataFrame, salt: str, cols: tuple[str, ...] = INPUT_COLUMNS) -> DataFrame:
    """Attach BUCKET, a stable hash bucket of the features in [0, 10000)."""
    t, c, f, s = cols
    parts = [F.col(t), F.col(c), shortest_number_text(F.col(f)), shortest_number_text(F.col(s))]
    return df.withColumn("BUCKET", hash_bucket(parts, salt))


def train_test_split(rows: DataFrame, salt: str = "42", test_buckets: int = 2000) -> DataFrame:
    """Mark a fifth of the rows as test by a stable hash of the features.

    Equal features always land on the same side, and the split does not
    depend on row order or partitioning (a seeded random split would).
    """
    return split_bucket(rows, salt).withColumn("IS_TEST", F.col("BUCKET") < test_buckets)


def tokens(type_col: str = "InspectionType", codes_col: str = "Codes"):
    """Indicator feature names present in a row: its type and its distinct codes."""
    type_token = F.array(F.concat(F.lit("type="), F.col(type_col)))
    code_tokens = F.transform(code_array(codes_col), lambda x: F.concat(F.lit("code="), x))
    return F.concat(type_token, code_tokens)


def feature_entries(cols: tuple[str, ...] = INPUT_COLUMNS):
    """All (feature, value) entries of a row, numeric features included."""
    t, c, f, s = cols
    indicator = F.transform(tokens(t, c), lambda x: F.struct(x.alias("feature"), F.lit(1.0).alias("value")))
    numeric = F.array(
        F.struct(F.lit(FLAG_FEATURE).alias("feature"), F.col(f).cast("double").alias("value")),
        F.struct(F.lit(SCORE_FEATURE).alias("feature"), F.col(s).cast("double").alias("value")),
    )
    return F.concat(indicator, numeric)


def feature_vocabulary(train: DataFrame) -> DataFrame:
    """One row per feature with its kind and the number of train rows where it is non-zero."""
    entries = train.select(F.explode(feature_entries()).alias("e")).select("e.feature", "e.value")
    kind = (
        F.when(F.col("feature").startswith("type="), F.lit("type"))
        .when(F.col("feature").startswith("code="), F.lit("code"))
        .otherwise(F.lit("numeric"))
    )
    return (
        entries.groupBy(F.col("feature").alias("FEATURE"))
        .agg(F.count(F.when(F.col("value") != 0, F.lit(1))).alias("ROWS"))
        .select("FEATURE", kind.alias("KIND"), "ROWS")
    )


def label_index(train: DataFrame) -> DataFrame:
    """Labels present in the train rows, numbered by code-point order, with their row counts."""
    counts = train.groupBy(F.col("Label").alias("LABEL")).agg(F.count(F.lit(1)).alias("TRAIN_ROWS"))
    # One row per label: the window orders a handful of rows.
    order = Window.orderBy("LABEL")
    return counts.select("LABEL", (F.row_number().over(order) - 1).cast("int").alias("LABEL_INDEX"), "TRAIN_ROWS")


def vectorize(df: DataFrame, vocabulary: list[str], cols: tuple[str, ...] = INPUT_COLUMNS, out: str = "features") -> DataFrame:
    """Feature vectors for MLlib: indicators in vocabulary order, then flag and score.

    Null inputs are filled with neutral values here; callers null the
    prediction of such rows afterwards.
    """
    t, c, f, s = cols
    prepared = df.withColumn("_tokens", F.coalesce(tokens(t, c), F.array().cast("array<string>"))).withColumn(
        "_flag", F.coalesce(F.col(f).cast("double"), F.lit(0.0))
    ).withColumn("_score", F.coalesce(F.col(s).cast("double"), F.lit(0.0)))
    cv = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_tokens", outputCol="_indicators", binary=True)
    assembled = VectorAssembler(inputCols=["_indicators", "_flag", "_score"], outputCol=out).transform(cv.transform(prepared))
    return assembled.drop("_tokens", "_flag", "_score", "_indicators")


def feature_names(vocabulary: list[str]) -> list[str]:
    return [*vocabulary, FLAG_FEATURE, SCORE_FEATURE]


def feature_sums(train: DataFrame, cols: tuple[str, ...] = INPUT_COLUMNS) -> DataFrame:
    """Per label and feature, the sum of the feature over the label's train rows, plus a
    row-count pseudo feature per label: one aggregation with map-side combine, whose
    result is bounded by labels times features, not by rows."""
    entries = F.concat(
        feature_entries(cols), F.array(F.struct(F.lit(ROWS_FEATURE).alias("feature"), F.lit(1.0).alias("value")))
    )
    exploded = train.select("Label", F.explode(entries).alias("e")).select("Label", "e.feature", "e.value")
    return exploded.groupBy("Label", "feature").agg(F.sum("value").alias("s"))


class TrainSet:
    """Train rows, made ready once for any number of fits.

    Sums and vectors are only computed if a fit asks for them.
    """

    #: Rows of one partition of the vectors, about.
    PARTITION_ROWS = 100_000

    def __init__(self, rows: DataFrame, cols: tuple[str, ...] = INPUT_COLUMNS):
        self.rows, self.cols = rows, cols

    @classmethod
    def of(cls, train: DataFrame | TrainSet, cols: tuple[str, ...] = INPUT_COLUMNS) -> TrainSet:
        return train if isinstance(train, cls) else cls(train, cols)

    @cached_property
    def sums(self) -> dict[str, dict[str, float]]:
        """For each feature, its sum over the rows of each label."""
        found: dict[str, dict[str, float]] = {}
        for r in feature_sums(self.rows, self.cols).collect():
            found.setdefault(r["feature"], {})[r["Label"]] = r["s"] or 0.0
        return found

    @property
    def labels(self) -> list[str]:
        return sorted(self.sums.get(ROWS_FEATURE, {}))

    @property
    def vocabulary(self) -> list[str]:
        """Sorted type and code feature names of the rows."""
        return sorted(set(self.sums) - {FLAG_FEATURE, SCORE_FEATURE, ROWS_FEATURE})

    @cached_property
    def vectors(self) -> DataFrame:
        """``Label``, ``label_idx`` and ``features`` of every row, kept until :meth:`release`.

        Tree fits draw rows by partition and position, so one seed only repeats a fit if
        equal rows always lie in the same places. These follow from the rows alone: their
        number sets the number of partitions, their hash the partition and order.
        """
        place = F.xxhash64(*self.rows.columns)
        partitions = 1 + int(sum(self.sums.get(ROWS_FEATURE, {}).values())) // self.PARTITION_ROWS
        settled = self.rows.repartition(partitions, place).sortWithinPartitions(place, *self.rows.columns)
        index = F.array_position(F.array(*[F.lit(x) for x in self.labels]), F.col("Label")) - 1
        data = vectorize(settled, self.vocabulary, self.cols).select("Label", index.cast("double").alias("label_idx"), "features")
        return data.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        if "vectors" in self.__dict__:
            self.vectors.unpersist()

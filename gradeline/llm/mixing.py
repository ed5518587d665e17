"""Mix sources to target weights, with a limit on how often a source may repeat.

Each source asks for a share of the mix by its weight. A source that would have to
repeat more than ``max_epochs`` times is held at that size, and what it cannot take is
shared among the others by weight, until none is above its limit (capped
water-filling). A source then takes every document a whole number of times, and some of
them once more: those that come first in a seeded order, until the target is reached.
Documents are never cut, so a source misses its target by half a document at most.

Only sums per source reach the driver's loop, one row for each round. The seeded order
is found from sums over hash ranges, so a source with a third of all rows spreads over
all tasks.

Defined results: a null source is a source of its own; null and empty texts have size 0
and take no words; a source of size 0 has target 0; repeated rows are documents of
their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeline.llm.frames import stored

#: Hash ranges a source is cut into to place its documents in order.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words of a text: maximal runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(spark: SparkSession, sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (with ``weight`` and ``source_size``) and each one's ``target``, which sum to ``budget``.

    If all sources together cannot fill the budget, each is held at its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    sources = stored(spark, sources, "mix-sources")
    level = 0.0
    while True:
        above = F.col("weight") * level > limit
        held, weights = sources.agg(
            F.sum(F.when(above, limit).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight").cast("double")))
        ).first()
        if not weights:
            break
        raised = (budget - held) / weights
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * level, limit))


def mix_documents(
    spark: SparkSession, docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0, budget: float | None = None
) -> DataFrame:
    """Each document's part in the mix: ``docs`` (``doc_id``, ``source``, ``size``) with ``source_size``,
    ``target`` and ``copies``. ``weights`` has one row of ``source`` and ``weight`` for each source."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = docs.withColumn("place", order).withColumn("range", F.shiftrightunsigned("place", 52))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = stored(spark, ranges, "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sources = sizes.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed")
    total = ranges.agg(F.sum("range_size")).first()[0] or 0
    targets = fill_targets(spark, sources, float(total) if budget is None else budget, max_epochs)

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    shares = starts.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    shares = shares.select(
        F.col("r.source").alias("of"), F.col("range").alias("in_range"), "before", "source_size", "target"
    )
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = counted.join(shares, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(epochs + 1e-9)
    middle = F.col("before") + F.col("within") + F.col("size") / 2
    once_more = middle < (epochs - whole) * F.col("source_size")
    copies = (whole + F.when(once_more, 1).otherwise(0)).cast("long")
    return joined.withColumn("copies", copies).drop("place", "range", "within", "of", "in_range", "before")


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources of ``docs``, in turn from ``cycle``, by name with a null source last."""
    sources = docs.select("source").distinct()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (number % len(cycle) + 1).cast("int")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources of the ``documents`` table by weights 5, 2 and 1 in turn, three epochs at most."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = stored(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mixed = mix_documents(spark, sized, cycled_weights(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")

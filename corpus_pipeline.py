"""Turn raw documents into training token sequences, in five stages.

Toxic documents and junk are removed, one document of each group of near duplicates stays,
the sources are mixed to target weights, and the texts are encoded. Every stage takes all
documents that its predecessor kept, and its output is written as a table that the next
stage reads, so a failed run loses one stage at most.

All stages but the last return the columns of the documents table. Labels come from the
``labels`` table of the data folder; a stage that finds no usable labels keeps everything.
Null and empty texts are neither toxic nor junk nor near duplicates of anything, and encode to
their begin and end ids. Columns beside those of the documents table are passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm import jaccard_join, mixing, pieces, quality_rules, toxicity
from gradeline.llm.frames import sent_if_small, stored


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one ``row``, so that no column can clash with a computed one."""
    return docs.select(F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a span that is more likely toxic than not."""
    field = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.tag_toxic(_whole_rows(docs), field, text="row.text").where("score < 0.5").select("row.*")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that no learned junk rule covers."""
    measured = quality_rules.with_measures(docs, ["doc_id"])
    rules = quality_rules.fit_rules(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.with_measures(_whole_rows(docs), text="row.text").where(quality_rules.as_expression(rules)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most of its five-word shingles."""
    groups = jaccard_join.near_duplicates(spark, docs)
    dropped = stored(spark, groups.where("component_id != doc_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(sent_if_small(dropped), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets near its target share of words."""
    sized = stored(spark, docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    parts = mixing.mix_documents(spark, sized, mixing.cycled_weights(sized)).where("copies > 0")
    parts = stored(spark, parts.groupBy(F.col("doc_id").alias("part_of")).agg(F.max("copies").alias("copies")), "mix-parts")
    mixed = _whole_rows(docs).join(sent_if_small(parts), F.col("row.doc_id").eqNullSafe(F.col("part_of")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    encoded = pieces.encode_documents(docs.select("doc_id", "source", "text"), carry=["doc_id", "source"])
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs

"""Read the input tables of a data folder against their fixed schemas.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Reading with an explicit schema keeps the scan from inferring types, and the
projection and filters of each job reach the Parquet reader, so a job reads
only the columns and row groups it needs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from gradeline.schemas import TABLE_SCHEMAS
from gradeline.session import list_dir, path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the data folder ``root``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw violation rows: one row per violation cited at an inspection."""
    return read_table(spark, root, "violations")


def read_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files of snapshot folders ``<run_id>/<table_name>/``."""
    return read_table(spark, root, "snapshot_lines")


def read_scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by candidate models."""
    return read_table(spark, root, "scored_rows")


def read_search_log(spark: SparkSession, root: str) -> DataFrame:
    """Lines printed by model searches."""
    return read_table(spark, root, "search_log")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """A table read as a stream: files named ``<name>.parquet`` or ``<name>-<anything>.parquet``
    landing in ``root``, and part files landing in folders of such names, are picked up as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet")


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as read back.

    Used for side tables such as quarantines, and to cut a long lineage: the
    returned frame depends only on the written files.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it as read back.

    A version counts once Spark has marked it as complete, so readers of
    :func:`read_published` see the previous list until then, also if the write fails.
    """
    newest = max((int(name) for name in list_dir(spark, path) if name.isdigit()), default=0)
    version = f"{path}/{max(newest + 1, time.time_ns() // 1000)}"
    df.write.parquet(version)
    return spark.read.parquet(version)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`publish_table`."""
    versions = sorted((int(name) for name in list_dir(spark, path) if name.isdigit()), reverse=True)
    complete = next((v for v in versions if path_exists(spark, f"{path}/{v}/_SUCCESS")), None)
    if complete is None:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(f"{path}/{complete}")

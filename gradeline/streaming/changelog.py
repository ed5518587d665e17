"""An upsert table kept as a log of versions plus periodic compacted bases.

Without a table format that supports MERGE, an upsert is written as the
changed rows of each micro-batch under ``log/batch=<id>``; the current table
is, per key, the version from the newest batch. Writing a batch replaces only
its own partition (dynamic partition overwrite), so a replayed batch is
idempotent.

Every ``compact_every`` batches the current table is written as a base
``base/v=<id>``; a base counts once its ``_SUCCESS`` marker exists. Readers
start from the newest complete base and read only the log partitions after
it (partition pruning), so the cost of reading stays bounded by the table
size plus the recent changes, not by the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeline.session import list_dir, path_exists


class ChangeLog:
    def __init__(self, path: str, keys: list[str], schema: StructType, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Record the rows of one micro-batch (one row per changed key)."""
        (
            df.select(*self.schema.fieldNames())
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.log_path)
        )
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def _latest_base(self, spark: SparkSession) -> int | None:
        versions = [
            int(n.split("=", 1)[1])
            for n in list_dir(spark, f"{self.path}/base")
            if n.startswith("v=") and path_exists(spark, f"{self.path}/base/{n}/_SUCCESS")
        ]
        return max(versions) if versions else None

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        with_batch = StructType([*self.schema.fields]).add("batch", "long")
        base = self._latest_base(spark)
        parts = []
        if base is not None:
            rows = spark.read.schema(self.schema).parquet(f"{self.path}/base/v={base}")
            parts.append(rows.withColumn("batch", F.lit(base).cast("long")))
        if any(n.startswith("batch=") for n in list_dir(spark, self.log_path)):
            log = spark.read.schema(with_batch).parquet(self.log_path)
            parts.append(log if base is None else log.where(F.col("batch") > base))
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    @property
    def values(self) -> list[str]:
        return [c for c in self.schema.fieldNames() if c not in self.keys]

    def merge(self, versions: DataFrame) -> DataFrame:
        """One row per key: that of the newest batch."""
        latest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), "batch").alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in self.values])

    def current(self, spark: SparkSession) -> DataFrame:
        """The table now."""
        versions = self._versions(spark)
        return spark.createDataFrame([], self.schema) if versions is None else self.merge(versions)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the current table as the base of version ``batch_id``."""
        self.current(spark).write.mode("overwrite").parquet(f"{self.path}/base/v={batch_id}")


class SetLog(ChangeLog):
    """A table whose values are sets that only grow.

    A batch records the members it saw, without knowing the earlier ones, and readers unite
    them. The stream that writes it therefore keeps no state, and a member seen again
    changes nothing.
    """

    def merge(self, versions: DataFrame) -> DataFrame:
        united = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in self.values]
        return versions.groupBy(*self.keys).agg(*united)

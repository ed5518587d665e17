"""Streaming jobs over the violation feed, the snapshot files and search logs.

Each ``start_*`` function builds and starts one streaming query from a
streaming source and returns it together with the output it maintains.
The grouped inspection table is merged from what each batch saw and needs no state.
Other aggregating jobs use stateful streaming aggregation in update mode with no
watermark: they drop no row as late, so a group's state lives as long as the
group (use the RocksDB state store for large state). The
``*_stream`` query functions run a job over a data folder until all
available input is processed and return the resulting table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructType

from gradeline.functions.columns import inspection_day, month_start, utc_day
from gradeline.operators.cleaning import clean_violations
from gradeline.operators import search_log as sg
from gradeline.schemas import GRADED_LABELS, GROUP_KEYS, simple_schema
from gradeline.session import list_dir, new_work_dir
from gradeline.sources import snapshot_lines as sl
from gradeline.sources.tables import stream_table
from gradeline.streaming.changelog import ChangeLog, SetLog

CODE_SETS_SCHEMA = simple_schema(
    "DBA string, INSPECTIONDATE string, INSPECTIONTYPE string, CRITICALFLAG int, SCORE int, GRADE string"
).add("CODES", ArrayType(StringType()))
ENRICHED_GROUPS_SCHEMA = simple_schema(
    "DBA string, INSPECTIONDATE string, INSPECTIONTYPE string, CRITICALFLAG int, SCORE int, GRADE string, "
    "CODES string, PREDICTEDGRADE string"
)
DAILY_SCHEMA = simple_schema("PUBLISH_DAY date, CRITICAL_FLAG string, ROWS bigint")
LAG_SCHEMA = simple_schema("MONTH date, ROWS bigint, MEAN_LAG_DAYS double, MAX_LAG_DAYS int")
CITATION_SCHEMA = simple_schema(
    "CAMIS bigint, INSPECTION_DATE string, VIOLATION_CODE string, CRITICAL_FLAG string, SCORE int, GRADE string, "
    "RECORD_DATE timestamp, VERSIONS bigint"
)
BEST_TRIAL_SCHEMA = simple_schema(
    "EXPERIMENT_ID bigint, N_TRIALS bigint, BEST_TRIAL int, TRAINER string, LOG_LOSS double, MICRO_ACCURACY double"
)
INGEST_SCHEMA = simple_schema(
    "RUN_ID bigint, TABLE_NAME string, FILE_NAME string, LINE_NO int, INSPECTIONTYPE string, CODES string, "
    "CRITICALFLAG int, SCORE int, GRADE string"
)


@dataclass
class StreamJob:
    """A started streaming query and how to read what it maintains."""

    query: StreamingQuery
    output: object

    def wait(self) -> None:
        self.query.awaitTermination()

    def result(self, spark: SparkSession) -> DataFrame:
        return self.output.current(spark)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --------------------------------------------------------- inspection groups


class InspectionTable:
    """The grouped inspection table, kept as the codes that each batch saw of each group."""

    def __init__(self, path: str):
        self.code_sets = SetLog(path, GROUP_KEYS, CODE_SETS_SCHEMA)

    def write_batch(self, violations: DataFrame, batch_id: int) -> None:
        codes = clean_violations(violations).groupBy(*GROUP_KEYS).agg(F.collect_set("VIOLATIONCODE").alias("CODES"))
        self.code_sets.write_batch(codes, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.code_sets.current(spark).withColumn("CODES", F.array_join("CODES", ","))


def start_etl_stream(violations: DataFrame, out_dir: str, available_now: bool = True) -> StreamJob:
    """Keep the grouped inspection table current as violation rows arrive.

    Each batch is grouped by itself and its codes join those of earlier batches when the
    table is read or compacted, so the stream holds no state however long it runs.
    Repeated or re-delivered rows change nothing because codes are a set.
    """
    table = InspectionTable(f"{out_dir}/table")
    return StreamJob(_start(violations, table.write_batch, f"{out_dir}/checkpoint", available_now, "etl_stream"), table)


def ungraded_groups_stream(violations: DataFrame) -> DataFrame:
    """Streaming aggregation of clean rows without a letter grade into inspection groups with their sorted codes.

    Other rows are filtered before the aggregation, so their groups hold no state.
    """
    clean = clean_violations(violations).where(~F.col("GRADE").isin(GRADED_LABELS))
    return clean.groupBy(*GROUP_KEYS).agg(
        F.array_join(F.array_sort(F.collect_set("VIOLATIONCODE")), ",").alias("CODES")
    )


def start_enrichment_stream(violations: DataFrame, model, out_dir: str, available_now: bool = True) -> StreamJob:
    """Predict grades for ungraded inspection groups as rows arrive; a group's
    prediction is replaced whenever its codes change."""
    table = ChangeLog(f"{out_dir}/table", GROUP_KEYS, ENRICHED_GROUPS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(
            batch, cols=("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE"), prediction="PREDICTEDGRADE", scores="_s"
        )
        table.write_batch(scored, batch_id)

    query = _start(ungraded_groups_stream(violations), handle, f"{out_dir}/checkpoint", available_now, "enrichment_stream")
    return StreamJob(query, table)


# ------------------------------------------------------------- feed metrics


def start_daily_citations(violations: DataFrame, out_dir: str, available_now: bool = True) -> StreamJob:
    """Rows per UTC publication day and raw critical flag."""
    counts = violations.groupBy(
        utc_day("record_date").alias("PUBLISH_DAY"), F.col("critical_flag").alias("CRITICAL_FLAG")
    ).agg(F.count(F.lit(1)).alias("ROWS"))
    table = ChangeLog(f"{out_dir}/table", ["PUBLISH_DAY", "CRITICAL_FLAG"], DAILY_SCHEMA)
    return StreamJob(_start(counts, table.write_batch, f"{out_dir}/checkpoint", available_now, "daily_citations"), table)


def start_publication_lag(violations: DataFrame, out_dir: str, available_now: bool = True) -> StreamJob:
    """Days from inspection to publication, per inspection month."""
    day = inspection_day("inspection_date")
    lag = F.datediff(utc_day("record_date"), day)
    per_month = (
        violations.select(month_start(day).alias("MONTH"), lag.alias("lag"))
        .where(F.col("MONTH").isNotNull())
        .groupBy("MONTH")
        .agg(F.count(F.lit(1)).alias("ROWS"), F.sum("lag").alias("lag_sum"), F.max("lag").alias("MAX_LAG_DAYS"))
        .select("MONTH", "ROWS", (F.col("lag_sum") / F.col("ROWS")).alias("MEAN_LAG_DAYS"), "MAX_LAG_DAYS")
    )
    table = ChangeLog(f"{out_dir}/table", ["MONTH"], LAG_SCHEMA)
    return StreamJob(_start(per_month, table.write_batch, f"{out_dir}/checkpoint", available_now, "publication_lag"), table)


def start_latest_citation(violations: DataFrame, out_dir: str, available_now: bool = True) -> StreamJob:
    """The latest published version of each citation (establishment, date, code).

    The newest record date wins; among rows sharing it, the highest score,
    then grade, then flag (nulls lowest). The maximum of a struct in that
    field order is an order-independent, mergeable aggregate.
    """
    keys = [F.col("camis").alias("CAMIS"), F.col("inspection_date").alias("INSPECTION_DATE"), F.col("violation_code").alias("VIOLATION_CODE")]
    latest = violations.groupBy(*keys).agg(
        F.max(F.struct("record_date", "score", "grade", "critical_flag")).alias("v"),
        F.count(F.lit(1)).alias("VERSIONS"),
    ).select(
        "CAMIS",
        "INSPECTION_DATE",
        "VIOLATION_CODE",
        F.col("v.critical_flag").alias("CRITICAL_FLAG"),
        F.col("v.score").alias("SCORE"),
        F.col("v.grade").alias("GRADE"),
        F.col("v.record_date").alias("RECORD_DATE"),
        "VERSIONS",
    )
    table = ChangeLog(f"{out_dir}/table", ["CAMIS", "INSPECTION_DATE", "VIOLATION_CODE"], CITATION_SCHEMA)
    return StreamJob(_start(latest, table.write_batch, f"{out_dir}/checkpoint", available_now, "latest_citation"), table)


# ------------------------------------------------------------ search logs


def start_best_trial(
    search_log: DataFrame, out_dir: str, available_now: bool = True, buckets: int = 64
) -> StreamJob:
    """Each experiment's best trial so far, as progress lines arrive.

    Lines are stored partitioned by a hash bucket of the experiment and by
    micro-batch. For the experiments a batch touches, the summary is
    recomputed with the batch logic from all their stored lines, reading only
    the touched buckets, so a late repeated line still counts once and the
    result does not depend on arrival order.
    """
    lines_path = f"{out_dir}/lines"
    table = ChangeLog(f"{out_dir}/table", ["EXPERIMENT_ID"], BEST_TRIAL_SCHEMA)
    spark = search_log.sparkSession
    bucket = F.pmod(F.xxhash64("experiment_id"), F.lit(buckets))

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select("log_id", "experiment_id", "logged_at", "line").withColumn("bucket", bucket)
        (
            staged.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch")
            .parquet(lines_path)
        )
        touched_buckets = [r["bucket"] for r in staged.select("bucket").distinct().collect()]
        if not touched_buckets:
            return
        stored = spark.read.parquet(lines_path).where(
            F.col("bucket").isin(touched_buckets) & (F.col("batch") <= batch_id)
        )
        touched = batch.select("experiment_id").distinct()
        mine = stored.join(touched, "experiment_id", "left_semi").drop("bucket", "batch")
        table.write_batch(sg.best_trial(mine), batch_id)

    query = search_log.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint")
    query = query.queryName(f"best_trial_{uuid.uuid4().hex[:8]}")
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    return StreamJob(query.start(), table)


# --------------------------------------------------------- snapshot ingest


class ReleasedLines:
    """Lines released by :func:`start_snapshot_ingest`, stored per micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def current(self, spark: SparkSession) -> DataFrame:
        if not any(n.startswith("batch=") for n in list_dir(spark, self.path)):
            return spark.createDataFrame([], INGEST_SCHEMA)
        schema = StructType([*INGEST_SCHEMA.fields]).add("batch", "long")
        released = spark.read.schema(schema).parquet(self.path).select(*INGEST_SCHEMA.fieldNames())
        # A line delivered again in another file is released again; copies of
        # one line are identical, so keep one per line.
        return released.dropDuplicates(["RUN_ID", "TABLE_NAME", "FILE_NAME", "LINE_NO"])


def start_snapshot_ingest(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamJob:
    """Parse snapshot data lines as they land, releasing a folder's lines only once
    its ``_SUCCESS`` marker has arrived.

    Arriving data lines are staged, partitioned by run, folder and batch;
    markers are stored per batch. When a folder's first marker arrives, all
    its staged lines are released (the read prunes to that folder's
    partitions); lines arriving for an already-marked folder are released
    at once. Each line is released exactly once, in whatever order lines
    and markers arrive.
    """
    staged_path = f"{out_dir}/staged"
    markers_path = f"{out_dir}/markers"
    released = ReleasedLines(f"{out_dir}/released")
    spark = lines.sparkSession

    def write_part(df: DataFrame, path: str, by: list[str]) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        data = batch.where(sl.data_file(".csv")).select("run_id", "table_name", "file_name", "line_no", "line", "batch")
        marks = batch.where(F.col("file_name") == "_SUCCESS").select("run_id", "table_name", "batch").distinct()
        write_part(data, staged_path, ["run_id", "table_name", "batch"])
        write_part(marks, markers_path, ["batch"])
        all_marks = (
            spark.read.parquet(markers_path).where(F.col("batch") <= batch_id)
            if any(n.startswith("batch=") for n in list_dir(spark, markers_path))
            else None
        )
        if all_marks is None:
            return
        earlier = all_marks.where(F.col("batch") < batch_id).select("run_id", "table_name").distinct()
        now = all_marks.where(F.col("batch") == batch_id).select("run_id", "table_name").distinct()
        new_folders = now.join(earlier, ["run_id", "table_name"], "left_anti").collect()
        parts = []
        if new_folders:
            cond = F.lit(False)
            for r in new_folders:
                cond = cond | ((F.col("run_id") == r["run_id"]) & (F.col("table_name") == r["table_name"]))
            staged = spark.read.parquet(staged_path).where(cond & (F.col("batch") <= batch_id))
            parts.append(staged.select("run_id", "table_name", "file_name", "line_no", "line"))
        parts.append(
            data.join(earlier, ["run_id", "table_name"], "left_semi").select("run_id", "table_name", "file_name", "line_no", "line")
        )
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        parsed = sl.parse_fields(out, "integer").select(
            F.col("run_id").alias("RUN_ID"),
            F.col("table_name").alias("TABLE_NAME"),
            F.col("file_name").alias("FILE_NAME"),
            F.col("line_no").alias("LINE_NO"),
            F.col("f1").alias("INSPECTIONTYPE"),
            F.col("f2").alias("CODES"),
            F.col("f3").alias("CRITICALFLAG"),
            F.col("f4").alias("SCORE"),
            F.col("f5").alias("GRADE"),
        )
        write_part(parsed.withColumn("batch", F.lit(batch_id).cast("long")), released.path, ["batch"])

    query = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint")
    query = query.queryName(f"snapshot_ingest_{uuid.uuid4().hex[:8]}")
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    return StreamJob(query.start(), released)


# ------------------------------------------------- named queries over a folder


def _run(spark: SparkSession, job: StreamJob) -> DataFrame:
    job.wait()
    return job.result(spark)


def etl_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The grouped inspection table maintained from the violation feed."""
    out = new_work_dir(spark, "streams/etl")
    return _run(spark, start_etl_stream(stream_table(spark, root, "violations"), out))


def enrichment_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Ungraded inspection groups with the saved model's prediction, from the feed."""
    from gradeline.plans.enrichment import trained_model

    model = trained_model(spark, root)
    out = new_work_dir(spark, "streams/enrichment")
    return _run(spark, start_enrichment_stream(stream_table(spark, root, "violations"), model, out))


def stream_daily_citations(spark: SparkSession, root: str) -> DataFrame:
    """Violation rows per publication day and raw flag, from the feed."""
    out = new_work_dir(spark, "streams/daily_citations")
    return _run(spark, start_daily_citations(stream_table(spark, root, "violations"), out))


def stream_publication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Publication lag per inspection month, from the feed."""
    out = new_work_dir(spark, "streams/publication_lag")
    return _run(spark, start_publication_lag(stream_table(spark, root, "violations"), out))


def stream_latest_citation_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each citation, merged from the feed."""
    out = new_work_dir(spark, "streams/latest_citation")
    return _run(spark, start_latest_citation(stream_table(spark, root, "violations"), out))


def stream_best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Best trial of each model search, followed from its progress lines."""
    out = new_work_dir(spark, "streams/best_trial")
    return _run(spark, start_best_trial(stream_table(spark, root, "search_log"), out))


def stream_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot data lines parsed as they land, released once their folder is complete."""
    out = new_work_dir(spark, "streams/snapshot_ingest")
    return _run(spark, start_snapshot_ingest(stream_table(spark, root, "snapshot_lines"), out))


# Reference SQL (DuckDB dialect) for the final content of each stream once all
# input has arrived: it equals a batch computation over the whole table.

ETL_STREAM_JOB_SQL = """
SELECT dba AS DBA, inspection_date AS INSPECTIONDATE, inspection_type AS INSPECTIONTYPE,
       CASE WHEN critical_flag = 'Y' THEN 1 ELSE 0 END AS CRITICALFLAG, score AS SCORE, grade AS GRADE,
       array_to_string(list_sort(list_distinct(list(violation_code))), ',') AS CODES
FROM violations
WHERE dba IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
  AND violation_code IS NOT NULL AND critical_flag IS NOT NULL AND score IS NOT NULL AND grade IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
"""

STREAM_DAILY_CITATIONS_SQL = """
SELECT CAST(timezone('UTC', record_date) AS DATE) AS PUBLISH_DAY, critical_flag AS CRITICAL_FLAG, count(*) AS ROWS
FROM violations GROUP BY 1, 2
"""

_STREAM_DAY_SQL = (
    "CASE WHEN regexp_matches(inspection_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND inspection_date <> '01/01/1900' "
    "THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END"
)

STREAM_PUBLICATION_LAG_SQL = f"""
WITH r AS (SELECT {_STREAM_DAY_SQL} AS day, CAST(timezone('UTC', record_date) AS DATE) AS pub FROM violations)
SELECT CAST(date_trunc('month', day) AS DATE) AS MONTH, count(*) AS ROWS,
       avg(date_diff('day', day, pub)) AS MEAN_LAG_DAYS, CAST(max(date_diff('day', day, pub)) AS INTEGER) AS MAX_LAG_DAYS
FROM r WHERE day IS NOT NULL GROUP BY 1
"""

STREAM_LATEST_CITATION_UPSERT_SQL = """
WITH w AS (
  SELECT camis, inspection_date, violation_code, count(*) AS n,
         arg_max(struct_pack(f := critical_flag, s := score, g := grade, r := record_date),
                 struct_pack(r := record_date, s0 := score IS NOT NULL, s := score, g0 := grade IS NOT NULL,
                             g := grade, f0 := critical_flag IS NOT NULL, f := critical_flag)) AS v
  FROM violations GROUP BY 1, 2, 3)
SELECT camis AS CAMIS, inspection_date AS INSPECTION_DATE, violation_code AS VIOLATION_CODE,
       v.f AS CRITICAL_FLAG, v.s AS SCORE, v.g AS GRADE, v.r AS RECORD_DATE, n AS VERSIONS
FROM w
"""

STREAM_SNAPSHOT_INGEST_SQL = r"""
WITH done AS (SELECT DISTINCT run_id, table_name FROM snapshot_lines WHERE file_name = '_SUCCESS'),
     d AS (SELECT s.*, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS f
           FROM snapshot_lines s JOIN done USING (run_id, table_name)
           WHERE ends_with(file_name, '.csv') AND line <> ''),
     c AS (SELECT run_id, table_name, file_name, line_no,
                  [nullif(regexp_replace(trim(f[i], ' '), '^"(.*?)"?$', '\1'), '') FOR i IN range(1, 6)] AS g
           FROM d)
SELECT run_id AS RUN_ID, table_name AS TABLE_NAME, file_name AS FILE_NAME, line_no AS LINE_NO,
       g[1] AS INSPECTIONTYPE, g[2] AS CODES,
       CASE WHEN regexp_matches(g[3], '^[+-]?[0-9]+$') THEN TRY_CAST(g[3] AS INTEGER) END AS CRITICALFLAG,
       CASE WHEN regexp_matches(g[4], '^[+-]?[0-9]+$') THEN TRY_CAST(g[4] AS INTEGER) END AS SCORE,
       g[5] AS GRADE
FROM c
"""

"""The ETL job: raw violations to a Graded and Ungraded snapshot.

    raw -> drop unused columns -> rename -> drop incomplete rows -> encode flag
        -> group per inspection outcome, collect sorted codes -> split by grade
        -> publish both tables as headerless CSV under one new run id

The grouped table is persisted once and feeds both writes, so the raw input
is scanned and shuffled once per run rather than once per output table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.operators.cleaning import clean_violations
from gradeline.operators.grouping import graded_rows, inspection_rows, ungraded_rows
from gradeline.schemas import GRADED_LABELS, SNAPSHOT_DDL
from gradeline.session import stable_work_dir
from gradeline.sources.snapshots import read_snapshot_table, write_snapshot
from gradeline.sources.tables import read_violations


def build_snapshot_tables(
    raw: DataFrame, labels: list[str] = GRADED_LABELS, keep_missing_grades: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The grouped table and its Graded and Ungraded parts (not yet written).

    With ``keep_missing_grades`` inspections without any grade go to Ungraded.
    """
    groups = inspection_rows(clean_violations(raw, keep_missing_grades=keep_missing_grades))
    return groups, graded_rows(groups, labels), ungraded_rows(groups, labels, include_null=keep_missing_grades)


def run_etl(
    spark: SparkSession, raw: DataFrame, snapshot_root: str, run_id: int | None = None, keep_missing_grades: bool = False
) -> int:
    """Clean, group and split ``raw`` and publish it as one snapshot run; returns the run id."""
    groups, graded, ungraded = build_snapshot_tables(raw, keep_missing_grades=keep_missing_grades)
    groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_snapshot(spark, snapshot_root, {"Graded": graded, "Ungraded": ungraded}, run_id=run_id)
    finally:
        groups.unpersist()


def read_snapshot_rows(spark: SparkSession, snapshot_root: str, run_id: int) -> DataFrame:
    """Both tables of a run, read back by position, with TABLE_NAME."""
    parts = [
        read_snapshot_table(spark, snapshot_root, run_id, name, SNAPSHOT_DDL).select(
            F.lit(name).alias("TABLE_NAME"), "*"
        )
        for name in ("Graded", "Ungraded")
    ]
    return parts[0].unionByName(parts[1])


def etl_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the ETL over the violations table as a new run of its snapshot store
    under the shared folder, beside the earlier runs, and return the published rows as read back from the files."""
    snapshot_root = stable_work_dir(spark, "snapshots", root)
    run_id = run_etl(spark, read_violations(spark, root), snapshot_root)
    return read_snapshot_rows(spark, snapshot_root, run_id)


# Reference SQL (DuckDB dialect) for the rows one ETL run publishes.
ETL_JOB_SQL = """
SELECT CASE WHEN grade IN ('A', 'B', 'C') THEN 'Graded' ELSE 'Ungraded' END AS TABLE_NAME,
       inspection_type AS INSPECTIONTYPE,
       array_to_string(list_sort(list_distinct(list(violation_code))), ',') AS CODES,
       CASE WHEN critical_flag = 'Y' THEN 1 ELSE 0 END AS CRITICALFLAG,
       score AS SCORE, grade AS GRADE
FROM violations
WHERE dba IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
  AND violation_code IS NOT NULL AND critical_flag IS NOT NULL AND score IS NOT NULL
  AND grade IS NOT NULL
GROUP BY dba, inspection_date, inspection_type, CASE WHEN critical_flag = 'Y' THEN 1 ELSE 0 END, score, grade
"""

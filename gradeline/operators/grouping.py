"""Inspection rows: clean violation rows grouped per inspection outcome.

One group per (name, date, type, flag, score, grade); its distinct violation
codes are collected into a sorted list and joined with ','. The aggregate is
a single hash exchange on the six keys with map-side partial aggregation, so
repeated citations collapse before the shuffle. A chain name that holds a
large share of all rows is spread over many dates and outcomes and so over
many groups; no single key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.schemas import GRADED_LABELS, GROUP_KEYS, SNAPSHOT_COLUMNS


def inspection_code_sets(clean: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Distinct codes per inspection group: CODE_LIST (sorted by code point),
    CODES (joined with ','), and N_CITATIONS (clean rows, repeats counted)."""
    return (
        clean.groupBy(*keys)
        .agg(
            F.array_sort(F.collect_set("VIOLATIONCODE")).alias("CODE_LIST"),
            F.count(F.lit(1)).alias("N_CITATIONS"),
        )
        .withColumn("CODES", F.array_join("CODE_LIST", ","))
        .select(*keys, "CODE_LIST", "CODES", "N_CITATIONS")
    )


def inspection_rows(clean: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Grouped rows with only the joined codes (no list or count)."""
    return (
        clean.groupBy(*keys)
        .agg(F.array_join(F.array_sort(F.collect_set("VIOLATIONCODE")), ",").alias("CODES"))
    )


def is_graded(grade: str = "GRADE", labels: list[str] = GRADED_LABELS):
    """True when the grade is exactly one of the graded labels (null stays null)."""
    return F.col(grade).isin(labels)


def table_name_column(grade: str = "GRADE", labels: list[str] = GRADED_LABELS):
    """'Graded' for A, B or C, else 'Ungraded' (a null grade counts as ungraded)."""
    return F.when(F.coalesce(is_graded(grade, labels), F.lit(False)), F.lit("Graded")).otherwise(F.lit("Ungraded"))


def graded_rows(groups: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """The Graded table: groups whose grade is exactly A, B or C, in file column order."""
    return groups.where(is_graded("GRADE", labels)).select(*SNAPSHOT_COLUMNS)


def ungraded_rows(groups: DataFrame, labels: list[str] = GRADED_LABELS, include_null: bool = False) -> DataFrame:
    """The Ungraded table: any other grade; with ``include_null`` also a null grade."""
    cond = ~is_graded("GRADE", labels)
    if include_null:
        cond = F.col("GRADE").isNull() | cond
    return groups.where(cond).select(*SNAPSHOT_COLUMNS)


def snapshot_rows(groups: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Both tables as one frame with TABLE_NAME, the shape of one snapshot."""
    return groups.select(table_name_column("GRADE", labels).alias("TABLE_NAME"), *SNAPSHOT_COLUMNS)

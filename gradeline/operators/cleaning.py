"""Cleaning of raw violation rows.

Cleaning keeps the seven columns the grading work uses, renames them to the
names of the downstream files, removes every row with a null among them and
encodes the critical flag as 0/1. Everything is a projection or a filter, so
Catalyst collapses it into one stage next to the scan and the Parquet reader
reads only the seven columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.functions.columns import encode_flag, encode_flag_keep_null
from gradeline.schemas import CLEAN_COLUMNS, CLEAN_NAMES, UNUSED_RAW_COLUMNS


def all_not_null(columns: list[str]):
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_unused_columns(raw: DataFrame, unused: list[str] = UNUSED_RAW_COLUMNS) -> DataFrame:
    """Remove the raw columns the grading work never reads; absent names are ignored."""
    return raw.drop(*unused)


def rename_to_clean_names(df: DataFrame, names: dict[str, str] = CLEAN_NAMES) -> DataFrame:
    """Rename the kept raw columns to the names of the downstream files."""
    present = {old: new for old, new in names.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def clean_violations(
    raw: DataFrame,
    critical_value: str = "Y",
    keep_missing_grades: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The clean rows: the seven grading columns, no nulls among them, flag encoded.

    Repeated raw rows stay. With ``keep_missing_grades`` a null grade does not
    remove the row, so inspections without a grade can still be enriched.
    ``carry`` names raw columns to keep alongside (upper-cased), for reports
    that need, for example, the establishment id of each clean row.
    """
    kept = drop_unused_columns(raw, [c for c in UNUSED_RAW_COLUMNS if c not in carry])
    kept = rename_to_clean_names(kept).withColumnsRenamed({c: c.upper() for c in carry})
    df = kept.select(*CLEAN_COLUMNS, *[c.upper() for c in carry])
    required = [c for c in CLEAN_COLUMNS if not (keep_missing_grades and c == "GRADE")]
    # An explicit IS NOT NULL per column (rather than na.drop) reaches the Parquet scan.
    df = df.where(all_not_null(required))
    return df.withColumn("CRITICALFLAG", encode_flag("CRITICALFLAG", critical_value))


def clean_by_dropping(raw: DataFrame, critical_value: str = "Y") -> DataFrame:
    """The same clean rows, built the way the original job states it: drop the
    unused raw columns by name, rename, then drop any row holding a null."""
    df = rename_to_clean_names(drop_unused_columns(raw)).na.drop("any")
    return df.withColumn("CRITICALFLAG", encode_flag("CRITICALFLAG", critical_value)).select(*CLEAN_COLUMNS)


def null_row_quarantine(raw: DataFrame) -> DataFrame:
    """The raw rows cleaning removes, with the grading columns that were null.

    One row per removed raw row (repeats included): its CAMIS, RECORD_DATE and
    NULL_COLUMNS, the null ones among the seven in their fixed order.
    """
    flags = [F.when(F.col(raw_name).isNull(), F.lit(clean_name)) for raw_name, clean_name in CLEAN_NAMES.items()]
    nulls = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        raw.select(F.col("camis").alias("CAMIS"), F.col("record_date").alias("RECORD_DATE"), nulls.alias("NULL_COLUMNS"))
        .where(F.size("NULL_COLUMNS") > 0)
    )


def critical_flag_profile(raw: DataFrame, critical_value: str = "Y") -> DataFrame:
    """Every raw flag value (null included), its row count and its encoding."""
    return (
        raw.groupBy(F.col("critical_flag").alias("RAW_FLAG"))
        .agg(F.count(F.lit(1)).alias("ROWS"))
        .select("RAW_FLAG", encode_flag_keep_null("RAW_FLAG", critical_value).alias("ENCODED"), "ROWS")
    )

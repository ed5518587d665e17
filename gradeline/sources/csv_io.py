"""CSV scans and sinks.

Raw violation files carry a header whose names are the snake-case column
names upper-cased with '_' read as a space (``INSPECTION DATE``). Snapshot
files are headerless and bind by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeline.schemas import VIOLATIONS_SCHEMA

# Lines end with a line feed, and nothing else ends one. Left to itself the reader of
# multi-line files takes the first break it meets for the line end, even a carriage
# return inside a value. Quotes within a value are doubled, so that a value may also end
# in a backslash.
_FORMAT = {"lineSep": "\n", "escape": '"'}

# Options that keep leading and trailing spaces of values on both sides of a
# round trip (Spark trims them on write by default, and a grade such as ' A'
# must survive), and that keep an empty string apart from a null on read.
ROUND_TRIP_WRITE = {**_FORMAT, "header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
ROUND_TRIP_READ = {
    **_FORMAT,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def header_to_name(header: str) -> str:
    """``INSPECTION DATE`` -> ``inspection_date``."""
    return header.strip().lower().replace(" ", "_")


def read_raw_violations_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = VIOLATIONS_SCHEMA,
    infer_schema: bool = False,
) -> DataFrame:
    """Read raw violation CSV files with a header, binding columns by name.

    By default every field is read as text and cast to the explicit schema
    (a malformed number becomes null), so no pass over the data is spent on
    type inference. ``infer_schema`` asks Spark to infer the types instead.
    """
    df = spark.read.option("header", "true").option("inferSchema", str(infer_schema).lower()).csv(path)
    df = df.toDF(*[header_to_name(c) for c in df.columns])
    if infer_schema:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_headerless_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headerless CSV part files; ``overwrite`` replaces the target folder."""
    df.write.mode(mode).options(**ROUND_TRIP_WRITE).csv(path)


def read_headerless_csv(
    spark: SparkSession,
    path: str,
    ddl: str,
    file_glob: str | None = "*csv",
    exact: bool = True,
) -> DataFrame:
    """Read headerless CSV files by position against a DDL schema.

    Bad fields become null. ``file_glob`` limits the read to matching file
    names, which skips checksum and notes files in the folder. ``exact``
    keeps surrounding spaces and empty strings as written by
    :func:`write_headerless_csv`.
    """
    reader = spark.read.schema(ddl).option("header", "false").option("mode", "PERMISSIVE")
    if exact:
        reader = reader.options(**ROUND_TRIP_READ)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.csv(path)


def read_training_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a Graded snapshot folder as typed model input.

    Only files whose names end in ``csv`` are read (markers, checksums and
    notes are skipped); fields are comma-separated with optional double
    quotes, which may hold line breaks; surrounding spaces are trimmed, and a
    malformed number becomes null. Columns bind by position to ``ddl``.
    """
    return (
        spark.read.schema(ddl)
        .options(**_FORMAT)
        .option("multiLine", "true")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*csv")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )

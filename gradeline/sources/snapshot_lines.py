"""Snapshot files given as a table of their lines.

``snapshot_lines`` holds one row per line of every file in the snapshot
folders ``<run_id>/<table_name>/``, including the ``_SUCCESS`` markers,
checksum files and notes. These functions work out which runs are complete
and parse the data lines by position, the same way the CSV reader treats the
files, but entirely with Spark column expressions so that parsing runs in
the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.columns import clean_field, code_array, csv_field, csv_fields, decimal_text, integer_text
from gradeline.sources.snapshots import SUCCESS_MARKER, NoCompleteRunError

GRADED = "Graded"
UNGRADED = "Ungraded"


def data_file(suffix: str = ".csv"):
    """Lines of data files (by name suffix) that are not empty."""
    return F.col("file_name").endswith(suffix) & F.col("line").isNotNull() & (F.col("line") != F.lit(""))


def run_catalog(lines: DataFrame) -> DataFrame:
    """One row per run: completeness of each folder, data line counts, and the
    latest and earliest complete runs (run ids compare as numbers)."""

    def done(table: str):
        return F.max((F.col("table_name") == table) & (F.col("file_name") == SUCCESS_MARKER))

    def data_lines(table: str):
        return F.count(F.when((F.col("table_name") == table) & data_file(".csv"), F.lit(1)))

    runs = lines.groupBy(F.col("run_id").alias("RUN_ID")).agg(
        F.coalesce(done(GRADED), F.lit(False)).alias("GRADED_DONE"),
        F.coalesce(done(UNGRADED), F.lit(False)).alias("UNGRADED_DONE"),
        data_lines(GRADED).alias("GRADED_LINES"),
        data_lines(UNGRADED).alias("UNGRADED_LINES"),
    )
    runs = runs.withColumn("COMPLETE", F.col("GRADED_DONE") & F.col("UNGRADED_DONE"))
    # One row per run: the window spans run metadata only, never data lines.
    everything = Window.partitionBy()
    complete_id = F.when(F.col("COMPLETE"), F.col("RUN_ID"))
    return runs.select(
        "RUN_ID",
        "GRADED_DONE",
        "UNGRADED_DONE",
        "COMPLETE",
        "GRADED_LINES",
        "UNGRADED_LINES",
        F.coalesce(F.col("RUN_ID") == F.max(complete_id).over(everything), F.lit(False)).alias("IS_LATEST"),
        F.coalesce(F.col("RUN_ID") == F.min(complete_id).over(everything), F.lit(False)).alias("IS_EARLIEST"),
    )


def complete_runs(lines: DataFrame) -> DataFrame:
    """Run ids whose Graded and Ungraded folders both carry a completion marker."""
    markers = lines.where(F.col("file_name") == SUCCESS_MARKER).select("run_id", "table_name").distinct()
    return (
        markers.groupBy("run_id")
        .agg(F.count_if(F.col("table_name").isin(GRADED, UNGRADED)).alias("n"))
        .where(F.col("n") == 2)
        .select("run_id")
    )


def select_run(lines: DataFrame, which: str) -> int:
    """The latest or earliest complete run id; raises when no run is complete.

    Only the marker rows are read: the filter reaches the Parquet scan, and
    the rows that come back number two per run at most. The chosen id then
    prunes every data read to that run.
    """
    if which not in ("latest", "earliest"):
        raise ValueError(f"unknown run choice {which!r}; use 'latest' or 'earliest'")
    markers = (
        lines.where((F.col("file_name") == SUCCESS_MARKER) & F.col("table_name").isin(GRADED, UNGRADED))
        .select("run_id", "table_name")
        .collect()
    )
    folders: dict[int, set] = {}
    for r in markers:
        folders.setdefault(r["run_id"], set()).add(r["table_name"])
    complete = [run for run, tables in folders.items() if run is not None and len(tables) == 2]
    if not complete:
        raise NoCompleteRunError("no complete snapshot run: no run has _SUCCESS in both Graded and Ungraded")
    return int(max(complete) if which == "latest" else min(complete))


def parse_fields(lines: DataFrame, numbers: str = "integer") -> DataFrame:
    """Split each line at commas outside quotes into five cleaned fields f1..f5.

    ``numbers`` is ``integer`` (sign and digits only) or ``decimal`` (an
    optional fraction allowed, giving floats) for fields 3 and 4. The split
    runs once per line into an array column; each field is then cleaned from
    that array, which keeps the generated code small.
    """
    parse_number = integer_text if numbers == "integer" else decimal_text
    split = lines.withColumn("_fields", csv_fields("line"))
    cleaned = split.select(
        *lines.columns,
        *[clean_field(F.try_element_at(F.col("_fields"), F.lit(i))).alias(f"_f{i}") for i in range(1, 6)],
    )
    return cleaned.select(
        *lines.columns,
        F.col("_f1").alias("f1"),
        F.col("_f2").alias("f2"),
        parse_number("_f3").alias("f3"),
        parse_number("_f4").alias("f4"),
        F.col("_f5").alias("f5"),
    )


def parse_ungraded(lines: DataFrame, run_id: int, table: str = UNGRADED) -> DataFrame:
    """Typed rows of one folder's ``.csv`` lines, by position; bad fields become null."""
    picked = lines.where((F.col("run_id") == run_id) & (F.col("table_name") == table) & data_file(".csv"))
    return parse_fields(picked, "integer").select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").alias("LINE_NO"),
        F.col("f1").alias("INSPECTIONTYPE"),
        F.col("f2").alias("CODES"),
        F.col("f3").alias("CRITICALFLAG"),
        F.col("f4").alias("INSPECTIONSCORE"),
        F.col("f5").alias("GRADE"),
    )


def parse_graded(lines: DataFrame, run_id: int, table: str = GRADED) -> DataFrame:
    """Model input rows of one folder: files whose names end in ``csv``, numbers as floats,
    the fifth field as the label."""
    picked = lines.where((F.col("run_id") == run_id) & (F.col("table_name") == table) & data_file("csv"))
    return parse_fields(picked, "decimal").select(
        F.col("file_name").alias("FILE_NAME"),
        F.col("line_no").alias("LINE_NO"),
        F.col("f1").alias("InspectionType"),
        F.col("f2").alias("Codes"),
        F.col("f3").alias("CriticalFlag"),
        F.col("f4").alias("InspectionScore"),
        F.col("f5").alias("Label"),
    )


def to_model_input(parsed: DataFrame) -> DataFrame:
    """Parsed Ungraded rows as the model's input record (model field names, floats)."""
    return parsed.select(
        "FILE_NAME",
        "LINE_NO",
        F.col("INSPECTIONTYPE").alias("InspectionType"),
        F.col("CODES").alias("Codes"),
        F.col("CRITICALFLAG").cast("float").alias("CriticalFlag"),
        F.col("INSPECTIONSCORE").cast("float").alias("InspectionScore"),
    )


def line_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines of ``.csv`` files in every run and folder, with the first reason that applies."""
    data = lines.where(F.col("file_name").endswith(".csv"))
    fields = csv_fields("line")
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    f3 = csv_field(fields, 3)
    f4 = csv_field(fields, 4)

    def not_integer(c):
        return ~F.coalesce(c.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))

    reason = (
        F.when(F.col("line").isNull() | (F.trim("line") == F.lit("")), F.lit("empty"))
        .when(quotes % 2 == 1, F.lit("unclosed_quote"))
        .when(F.size(fields) != 5, F.lit("field_count"))
        .when(not_integer(f3) | not_integer(f4), F.lit("bad_integer"))
        .when(csv_field(fields, 5).isNull(), F.lit("bad_grade"))
    )
    return (
        data.select(
            F.col("run_id").alias("RUN_ID"),
            F.col("table_name").alias("TABLE_NAME"),
            F.col("file_name").alias("FILE_NAME"),
            F.col("line_no").alias("LINE_NO"),
            F.col("line").alias("LINE"),
            reason.alias("REASON"),
        )
        .where(F.col("REASON").isNotNull())
    )


def grade_counts(lines: DataFrame) -> DataFrame:
    """Parsed lines per complete run, folder and grade value."""
    picked = lines.where(data_file(".csv")).join(complete_runs(lines), "run_id", "left_semi")
    return (
        parse_fields(picked, "integer")
        .groupBy(F.col("run_id").alias("RUN_ID"), F.col("table_name").alias("TABLE_NAME"), F.col("f5").alias("GRADE"))
        .agg(F.count(F.lit(1)).alias("LINES"))
    )


def snapshot_changes(lines: DataFrame) -> DataFrame:
    """Rows that each complete run holds more or less often than the complete run before it.

    Rows are compared whole but for the order of their codes, and repeated rows count as
    often as they occur. Every distinct row is counted once for each run; that count is what
    the run has, and what the next run had before.
    """
    # One row per run: this window spans run metadata only.
    in_order = Window.orderBy("run_id")
    runs = complete_runs(lines).select(
        "run_id", F.lead("run_id").over(in_order).alias("next_run"), (F.row_number().over(in_order) > 1).alias("has_earlier")
    )
    picked = lines.where(F.col("table_name").isin(GRADED, UNGRADED) & data_file(".csv")).join(runs, "run_id")
    codes = F.nullif(F.array_join(F.array_sort(code_array("f2")), ","), F.lit(""))
    rows = parse_fields(picked, "integer").select(
        "run_id", "next_run", "has_earlier",
        F.col("table_name").alias("TABLE_NAME"), F.col("f1").alias("INSPECTIONTYPE"), codes.alias("CODES"),
        F.col("f3").alias("CRITICALFLAG"), F.col("f4").alias("SCORE"), F.col("f5").alias("GRADE"),
    )
    key = rows.columns[3:]
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    after = F.struct(F.when(F.col("has_earlier"), F.col("run_id")).alias("RUN_ID"), none.alias("before"), F.col("n").alias("after"))
    before = F.struct(F.col("next_run").alias("RUN_ID"), F.col("n").alias("before"), none.alias("after"))
    sides = counted.select(*key, F.inline(F.array(after, before))).where("RUN_ID is not null")
    compared = sides.groupBy("RUN_ID", *key).agg(F.sum("before").alias("ROWS_BEFORE"), F.sum("after").alias("ROWS_AFTER"))
    return compared.where("ROWS_BEFORE != ROWS_AFTER")

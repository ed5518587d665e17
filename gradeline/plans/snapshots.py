"""Reports over snapshot files given as the ``snapshot_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.session import new_work_dir
from gradeline.sources import snapshot_lines as sl
from gradeline.sources.tables import read_snapshot_lines, write_and_read_back


def snapshot_run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot runs with completeness, line counts and the latest and earliest complete runs.

    Fails with a clear error when no run is complete.
    """
    lines = read_snapshot_lines(spark, root)
    sl.select_run(lines, "latest")
    return sl.run_catalog(lines)


def parse_ungraded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ungraded lines of the latest complete run as typed rows, by position."""
    lines = read_snapshot_lines(spark, root)
    return sl.parse_ungraded(lines, sl.select_run(lines, "latest"))


def parse_graded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Graded lines of the earliest complete run as model input rows."""
    lines = read_snapshot_lines(spark, root)
    return sl.parse_graded(lines, sl.select_run(lines, "earliest"))


def model_input_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed Ungraded rows mapped to the model's input record."""
    return sl.to_model_input(parse_ungraded_lines(spark, root))


def snapshot_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed data lines with a reason, written to a quarantine table."""
    bad = sl.line_quarantine(read_snapshot_lines(spark, root))
    return write_and_read_back(spark, bad, new_work_dir(spark, "snapshot_line_quarantine"))


def snapshot_grade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines per complete run, folder and grade, to spot drift between runs."""
    return sl.grade_counts(read_snapshot_lines(spark, root))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inspection rows that each complete run gained or lost against the one before it."""
    return sl.snapshot_changes(read_snapshot_lines(spark, root))


# Reference SQL (DuckDB dialect) for the snapshot reports. Fields are split
# with the same regular expression the Spark code uses.
_FIELDS_SQL = """regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)"""


def _field_sql(i: int) -> str:
    raw = f"trim({_FIELDS_SQL}[{i}], ' ')"
    unq = f"""CASE WHEN starts_with({raw}, '"') THEN regexp_replace(regexp_replace({raw}, '^"', ''), '"$', '') ELSE {raw} END"""
    return f"nullif({unq}, '')"


def _int_sql(i: int) -> str:
    f = _field_sql(i)
    return f"CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS INTEGER) END"


def _float_sql(i: int) -> str:
    f = _field_sql(i)
    return f"CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({f} AS FLOAT) END"


_COMPLETE_SQL = """
SELECT run_id FROM snapshot_lines WHERE file_name = '_SUCCESS'
GROUP BY run_id HAVING count(DISTINCT table_name) FILTER (WHERE table_name IN ('Graded', 'Ungraded')) = 2
"""

SNAPSHOT_RUN_CATALOG_SQL = f"""
WITH r AS (
  SELECT run_id AS RUN_ID,
    coalesce(bool_or(table_name = 'Graded' AND file_name = '_SUCCESS'), false) AS GRADED_DONE,
    coalesce(bool_or(table_name = 'Ungraded' AND file_name = '_SUCCESS'), false) AS UNGRADED_DONE,
    count(*) FILTER (WHERE table_name = 'Graded' AND ends_with(file_name, '.csv') AND line <> '') AS GRADED_LINES,
    count(*) FILTER (WHERE table_name = 'Ungraded' AND ends_with(file_name, '.csv') AND line <> '') AS UNGRADED_LINES
  FROM snapshot_lines GROUP BY run_id)
SELECT RUN_ID, GRADED_DONE, UNGRADED_DONE, GRADED_DONE AND UNGRADED_DONE AS COMPLETE,
       GRADED_LINES, UNGRADED_LINES,
       coalesce(RUN_ID = (SELECT max(run_id) FROM ({_COMPLETE_SQL})), false) AS IS_LATEST,
       coalesce(RUN_ID = (SELECT min(run_id) FROM ({_COMPLETE_SQL})), false) AS IS_EARLIEST
FROM r
"""

PARSE_UNGRADED_LINES_SQL = f"""
SELECT file_name AS FILE_NAME, line_no AS LINE_NO, {_field_sql(1)} AS INSPECTIONTYPE,
       {_field_sql(2)} AS CODES, {_int_sql(3)} AS CRITICALFLAG, {_int_sql(4)} AS INSPECTIONSCORE,
       {_field_sql(5)} AS GRADE
FROM snapshot_lines
WHERE run_id = (SELECT max(run_id) FROM ({_COMPLETE_SQL})) AND table_name = 'Ungraded'
  AND ends_with(file_name, '.csv') AND line <> ''
"""

PARSE_GRADED_LINES_SQL = f"""
SELECT file_name AS FILE_NAME, line_no AS LINE_NO, {_field_sql(1)} AS InspectionType,
       {_field_sql(2)} AS Codes, {_float_sql(3)} AS CriticalFlag, {_float_sql(4)} AS InspectionScore,
       {_field_sql(5)} AS Label
FROM snapshot_lines
WHERE run_id = (SELECT min(run_id) FROM ({_COMPLETE_SQL})) AND table_name = 'Graded'
  AND ends_with(file_name, 'csv') AND line <> ''
"""

MODEL_INPUT_ROWS_SQL = f"""
SELECT FILE_NAME, LINE_NO, INSPECTIONTYPE AS InspectionType, CODES AS Codes,
       CAST(CRITICALFLAG AS FLOAT) AS CriticalFlag, CAST(INSPECTIONSCORE AS FLOAT) AS InspectionScore
FROM ({PARSE_UNGRADED_LINES_SQL}) p
"""

SNAPSHOT_LINE_QUARANTINE_SQL = f"""
WITH d AS (
  SELECT *, len({_FIELDS_SQL}) AS n_fields,
         length(line) - length(replace(line, '"', '')) AS n_quotes,
         {_field_sql(3)} AS f3, {_field_sql(4)} AS f4, {_field_sql(5)} AS f5
  FROM snapshot_lines WHERE ends_with(file_name, '.csv'))
SELECT run_id AS RUN_ID, table_name AS TABLE_NAME, file_name AS FILE_NAME, line_no AS LINE_NO,
       line AS LINE,
       CASE WHEN line IS NULL OR trim(line, ' ') = '' THEN 'empty'
            WHEN n_quotes % 2 = 1 THEN 'unclosed_quote'
            WHEN n_fields <> 5 THEN 'field_count'
            WHEN NOT coalesce(regexp_matches(f3, '^[+-]?[0-9]+$'), false)
              OR NOT coalesce(regexp_matches(f4, '^[+-]?[0-9]+$'), false) THEN 'bad_integer'
            WHEN f5 IS NULL THEN 'bad_grade' END AS REASON
FROM d
WHERE line IS NULL OR trim(line, ' ') = '' OR n_quotes % 2 = 1 OR n_fields <> 5
   OR NOT coalesce(regexp_matches(f3, '^[+-]?[0-9]+$'), false)
   OR NOT coalesce(regexp_matches(f4, '^[+-]?[0-9]+$'), false) OR f5 IS NULL
"""

SNAPSHOT_GRADE_COUNTS_SQL = f"""
SELECT run_id AS RUN_ID, table_name AS TABLE_NAME, {_field_sql(5)} AS GRADE, count(*) AS LINES
FROM snapshot_lines
WHERE run_id IN ({_COMPLETE_SQL}) AND ends_with(file_name, '.csv') AND line <> ''
GROUP BY ALL
"""

_CODE_SET_SQL = (
    "nullif(array_to_string(list_sort(list_distinct(list_filter(list_transform("
    "string_split({c}, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))), ','), '')"
)

SNAPSHOT_CHANGES_SQL = f"""
WITH runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS earlier FROM ({_COMPLETE_SQL})),
     r AS (SELECT run_id, table_name AS TABLE_NAME, {_field_sql(1)} AS INSPECTIONTYPE,
                  {_CODE_SET_SQL.format(c=_field_sql(2))} AS CODES,
                  {_int_sql(3)} AS CRITICALFLAG, {_int_sql(4)} AS SCORE, {_field_sql(5)} AS GRADE
           FROM snapshot_lines WHERE table_name IN ('Graded', 'Ungraded') AND ends_with(file_name, '.csv') AND line <> ''),
     both_sides AS (
       SELECT runs.run_id AS RUN_ID, r.* EXCLUDE (run_id), r.run_id = runs.run_id AS now
       FROM runs JOIN r ON r.run_id IN (runs.run_id, runs.earlier) WHERE runs.earlier IS NOT NULL)
SELECT RUN_ID, TABLE_NAME, INSPECTIONTYPE, CODES, CRITICALFLAG, SCORE, GRADE,
       count(*) FILTER (WHERE NOT now) AS ROWS_BEFORE, count(*) FILTER (WHERE now) AS ROWS_AFTER
FROM both_sides GROUP BY ALL HAVING ROWS_BEFORE <> ROWS_AFTER
"""

"""Reports over raw violations and the inspection groups built from them.

Each function takes the session and the data folder holding the input
tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.operators import analytics, cleaning, followup, grouping, history, nearby
from gradeline.schemas import GROUP_KEYS
from gradeline.session import new_work_dir
from gradeline.sources.tables import read_violations, write_and_read_back


def _groups(spark: SparkSession, root: str) -> DataFrame:
    return grouping.inspection_code_sets(cleaning.clean_violations(read_violations(spark, root)))


def clean_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw violations reduced to the seven grading columns, incomplete rows removed, flag encoded."""
    return cleaning.clean_violations(read_violations(spark, root))


def null_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows removed by cleaning, with the grading columns that were null,
    written to a quarantine table."""
    removed = cleaning.null_row_quarantine(read_violations(spark, root))
    return write_and_read_back(spark, removed, new_work_dir(spark, "null_row_quarantine"))


def critical_flag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every raw critical-flag value with its count and encoding."""
    return cleaning.critical_flag_profile(read_violations(spark, root))


def inspection_code_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct violation codes per inspection group."""
    return _groups(spark, root)


def graded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The Graded table: groups graded A, B or C."""
    groups = grouping.inspection_rows(cleaning.clean_violations(read_violations(spark, root)))
    return grouping.graded_rows(groups)


def ungraded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The Ungraded table: groups with any other non-null grade."""
    groups = grouping.inspection_rows(cleaning.clean_violations(read_violations(spark, root)))
    return grouping.ungraded_rows(groups)


def ungraded_with_missing_grades(spark: SparkSession, root: str) -> DataFrame:
    """The Ungraded table that also keeps inspections without a grade."""
    clean = cleaning.clean_violations(read_violations(spark, root), keep_missing_grades=True)
    return grouping.ungraded_rows(grouping.inspection_rows(clean), include_null=True)


def split_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Inspections split by the flag key into a critical and a non-critical row."""
    return analytics.split_inspections(cleaning.clean_violations(read_violations(spark, root)))


def score_grade_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Share of graded groups whose score lies in the band of their grade, per inspection type."""
    return analytics.score_grade_agreement(graded_rows(spark, root))


def recurring_violations(spark: SparkSession, root: str) -> DataFrame:
    """Codes cited on two or more successive inspection dates of an establishment."""
    return followup.recurring_violations(read_violations(spark, root))


def inspection_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Each graded date with what was already known about the establishment: input for forecasts."""
    raw = read_violations(spark, root)
    return history.with_history(history.graded_dates(raw), raw)


def nearby_citations(spark: SparkSession, root: str) -> DataFrame:
    """Citations that other establishments within 500 metres had in the 90 days before."""
    return nearby.nearby_citations(read_violations(spark, root))


def repeated_output_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows that repeat because name and date are not output."""
    groups = grouping.inspection_rows(cleaning.clean_violations(read_violations(spark, root)))
    return analytics.repeated_output_rows(grouping.snapshot_rows(groups))


def codes_per_inspection(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of distinct codes per snapshot row, for Graded and Ungraded."""
    return analytics.codes_per_inspection(_groups(spark, root))


def grade_mix_by_inspection_type(spark: SparkSession, root: str) -> DataFrame:
    """Graded rows per inspection type and grade."""
    return analytics.grade_mix_by_inspection_type(graded_rows(spark, root))


def code_frequency_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """How often each code appears in graded groups of each grade."""
    return analytics.code_frequency_by_grade(_groups(spark, root))


def code_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often two codes are cited together in one group."""
    return analytics.code_pair_counts(_groups(spark, root))


def monthly_grade_trend(spark: SparkSession, root: str) -> DataFrame:
    """Graded groups per month and grade."""
    return analytics.monthly_grade_trend(_groups(spark, root))


def score_distribution_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Groups per grade value and five-point score band."""
    return analytics.score_distribution_by_grade(_groups(spark, root))


def shared_name_merges(spark: SparkSession, root: str) -> DataFrame:
    """Groups that merge several establishments sharing a name, date and outcome."""
    clean = cleaning.clean_violations(read_violations(spark, root), carry=("camis",))
    return analytics.shared_name_merges(clean, GROUP_KEYS)


def violation_code_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Violation codes with frequency, criticality and description variety."""
    return analytics.violation_code_catalog(read_violations(spark, root))


def establishment_inspection_history(spark: SparkSession, root: str) -> DataFrame:
    """Per establishment: inspections, period, graded dates and citations."""
    return analytics.establishment_inspection_history(read_violations(spark, root))


def establishment_latest_grade(spark: SparkSession, root: str) -> DataFrame:
    """The grade of each establishment's latest graded inspection."""
    return analytics.establishment_latest_grade(read_violations(spark, root))


def establishment_grade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of an establishment's letter grade between consecutive graded dates."""
    return analytics.establishment_grade_changes(read_violations(spark, root))


def raw_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw values failing each validity check."""
    return analytics.raw_value_audit(read_violations(spark, root))


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows delivered more than once."""
    raw = read_violations(spark, root)
    repeated = write_and_read_back(spark, analytics.repeated_row_hashes(raw), new_work_dir(spark, "repeated_rows"))
    return analytics.duplicate_raw_rows(raw, repeated)


def approx_establishments_per_name(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct establishments per business name."""
    return analytics.approx_establishments_per_name(read_violations(spark, root))


def approx_inspections_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct inspections per month."""
    return analytics.approx_inspections_per_month(read_violations(spark, root))


def approx_score_quantiles_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score percentiles per grade value."""
    return analytics.approx_score_quantiles_by_grade(read_violations(spark, root))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, over the
# input tables registered as views under their names. Tests compare the
# Spark results with these.

_CLEAN_ROWS_SQL = """
SELECT dba AS DBA, inspection_date AS INSPECTIONDATE, inspection_type AS INSPECTIONTYPE,
       violation_code AS VIOLATIONCODE,
       CASE WHEN critical_flag = 'Y' THEN 1 ELSE 0 END AS CRITICALFLAG,
       score AS SCORE, grade AS GRADE, camis AS CAMIS
FROM violations
WHERE dba IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
  AND violation_code IS NOT NULL AND critical_flag IS NOT NULL AND score IS NOT NULL
  AND grade IS NOT NULL
"""

_GROUPS_SQL = f"""
SELECT DBA, INSPECTIONDATE, INSPECTIONTYPE, CRITICALFLAG, SCORE, GRADE,
       list_sort(list_distinct(list(VIOLATIONCODE))) AS CODE_LIST,
       array_to_string(list_sort(list_distinct(list(VIOLATIONCODE))), ',') AS CODES,
       count(*) AS N_CITATIONS
FROM ({_CLEAN_ROWS_SQL}) c
GROUP BY DBA, INSPECTIONDATE, INSPECTIONTYPE, CRITICALFLAG, SCORE, GRADE
"""

DAY_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND {c} <> '01/01/1900' "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

CLEAN_VIOLATIONS_SQL = f"""
SELECT DBA, INSPECTIONDATE, INSPECTIONTYPE, VIOLATIONCODE, CRITICALFLAG, SCORE, GRADE
FROM ({_CLEAN_ROWS_SQL}) c
"""

NULL_ROW_QUARANTINE_SQL = """
SELECT camis AS CAMIS, record_date AS RECORD_DATE,
       list_filter([CASE WHEN dba IS NULL THEN 'DBA' END,
                    CASE WHEN inspection_date IS NULL THEN 'INSPECTIONDATE' END,
                    CASE WHEN inspection_type IS NULL THEN 'INSPECTIONTYPE' END,
                    CASE WHEN violation_code IS NULL THEN 'VIOLATIONCODE' END,
                    CASE WHEN critical_flag IS NULL THEN 'CRITICALFLAG' END,
                    CASE WHEN score IS NULL THEN 'SCORE' END,
                    CASE WHEN grade IS NULL THEN 'GRADE' END], lambda x: x IS NOT NULL) AS NULL_COLUMNS
FROM violations
WHERE dba IS NULL OR inspection_date IS NULL OR inspection_type IS NULL OR violation_code IS NULL
   OR critical_flag IS NULL OR score IS NULL OR grade IS NULL
"""

CRITICAL_FLAG_PROFILE_SQL = """
SELECT critical_flag AS RAW_FLAG,
       CASE WHEN critical_flag IS NULL THEN NULL WHEN critical_flag = 'Y' THEN 1 ELSE 0 END AS ENCODED,
       count(*) AS ROWS
FROM violations GROUP BY critical_flag
"""

INSPECTION_CODE_SETS_SQL = _GROUPS_SQL

GRADED_ROWS_SQL = f"""
SELECT INSPECTIONTYPE, CODES, CRITICALFLAG, SCORE, GRADE FROM ({_GROUPS_SQL}) g
WHERE GRADE IN ('A', 'B', 'C')
"""

UNGRADED_ROWS_SQL = f"""
SELECT INSPECTIONTYPE, CODES, CRITICALFLAG, SCORE, GRADE FROM ({_GROUPS_SQL}) g
WHERE GRADE NOT IN ('A', 'B', 'C')
"""

UNGRADED_WITH_MISSING_GRADES_SQL = """
SELECT inspection_type AS INSPECTIONTYPE,
       array_to_string(list_sort(list_distinct(list(violation_code))), ',') AS CODES,
       CASE WHEN critical_flag = 'Y' THEN 1 ELSE 0 END AS CRITICALFLAG,
       score AS SCORE, grade AS GRADE
FROM violations
WHERE dba IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL
  AND violation_code IS NOT NULL AND critical_flag IS NOT NULL AND score IS NOT NULL
  AND (grade IS NULL OR grade NOT IN ('A', 'B', 'C'))
GROUP BY dba, inspection_date, inspection_type, CASE WHEN critical_flag = 'Y' THEN 1 ELSE 0 END, score, grade
"""

SPLIT_INSPECTIONS_SQL = f"""
SELECT a.DBA, a.INSPECTIONDATE, a.INSPECTIONTYPE, a.SCORE, a.GRADE,
       a.CODES AS CRITICAL_CODES, b.CODES AS OTHER_CODES
FROM ({_GROUPS_SQL}) a JOIN ({_GROUPS_SQL}) b
  ON a.DBA = b.DBA AND a.INSPECTIONDATE = b.INSPECTIONDATE AND a.INSPECTIONTYPE = b.INSPECTIONTYPE
 AND a.SCORE = b.SCORE AND a.GRADE = b.GRADE
WHERE a.CRITICALFLAG = 1 AND b.CRITICALFLAG = 0
"""

_SNAPSHOT_ROWS_SQL = f"""
SELECT CASE WHEN GRADE IN ('A', 'B', 'C') THEN 'Graded' ELSE 'Ungraded' END AS TABLE_NAME,
       INSPECTIONTYPE, CODES, CRITICALFLAG, SCORE, GRADE
FROM ({_GROUPS_SQL}) g
"""

REPEATED_OUTPUT_ROWS_SQL = f"""
SELECT TABLE_NAME, INSPECTIONTYPE, CODES, CRITICALFLAG, SCORE, GRADE, count(*) AS COPIES
FROM ({_SNAPSHOT_ROWS_SQL}) s
GROUP BY ALL HAVING count(*) > 1
"""

CODES_PER_INSPECTION_SQL = f"""
SELECT CASE WHEN GRADE IN ('A', 'B', 'C') THEN 'Graded' ELSE 'Ungraded' END AS TABLE_NAME,
       CAST(len(CODE_LIST) AS INTEGER) AS N_CODES, count(*) AS GROUPS
FROM ({_GROUPS_SQL}) g GROUP BY ALL
"""

GRADE_MIX_BY_INSPECTION_TYPE_SQL = f"""
SELECT INSPECTIONTYPE,
       count(*) FILTER (WHERE GRADE = 'A') AS A_ROWS,
       count(*) FILTER (WHERE GRADE = 'B') AS B_ROWS,
       count(*) FILTER (WHERE GRADE = 'C') AS C_ROWS,
       count(*) AS TOTAL_ROWS,
       (count(*) FILTER (WHERE GRADE = 'A')) / count(*) AS A_SHARE
FROM ({GRADED_ROWS_SQL}) g GROUP BY INSPECTIONTYPE
"""

CODE_FREQUENCY_BY_GRADE_SQL = f"""
WITH g AS (SELECT * FROM ({_GROUPS_SQL}) x WHERE GRADE IN ('A', 'B', 'C')),
     t AS (SELECT GRADE, count(*) AS n FROM g GROUP BY GRADE),
     c AS (SELECT GRADE, unnest(CODE_LIST) AS CODE FROM g)
SELECT c.GRADE, c.CODE, count(*) AS GROUPS, count(*) / max(t.n) AS SHARE
FROM c JOIN t USING (GRADE) GROUP BY c.GRADE, c.CODE
"""

CODE_PAIR_COUNTS_SQL = f"""
WITH g AS (SELECT row_number() OVER () AS gid, CODE_LIST FROM ({_GROUPS_SQL}) x),
     c AS (SELECT gid, unnest(CODE_LIST) AS code FROM g)
SELECT a.code AS CODE_A, b.code AS CODE_B, count(*) AS GROUPS
FROM c a JOIN c b ON a.gid = b.gid AND a.code < b.code
GROUP BY a.code, b.code
"""

MONTHLY_GRADE_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {DAY_SQL.format(c='INSPECTIONDATE')}) AS DATE) AS MONTH, GRADE, count(*) AS GROUPS
FROM ({_GROUPS_SQL}) g
WHERE GRADE IN ('A', 'B', 'C') AND {DAY_SQL.format(c='INSPECTIONDATE')} IS NOT NULL
GROUP BY ALL
"""

SCORE_DISTRIBUTION_BY_GRADE_SQL = f"""
SELECT GRADE, CAST(floor(SCORE / 5.0) * 5 AS INTEGER) AS SCORE_BAND, count(*) AS GROUPS
FROM ({_GROUPS_SQL}) g GROUP BY ALL
"""

SCORE_GRADE_AGREEMENT_SQL = f"""
SELECT INSPECTIONTYPE, count(*) AS GROUPS,
       count(*) FILTER (WHERE CASE GRADE WHEN 'A' THEN SCORE BETWEEN 0 AND 13 WHEN 'B' THEN SCORE BETWEEN 14 AND 27
                                         ELSE SCORE >= 28 END) AS AGREEING,
       AGREEING / GROUPS AS AGREEMENT
FROM ({GRADED_ROWS_SQL}) g GROUP BY INSPECTIONTYPE
"""

RECURRING_VIOLATIONS_SQL = f"""
WITH r AS (SELECT camis, {DAY_SQL.format(c='inspection_date')} AS day, violation_code AS code FROM violations),
     d AS (SELECT camis, day, lag(day) OVER (PARTITION BY camis ORDER BY day) AS before
           FROM (SELECT DISTINCT camis, day FROM r WHERE day IS NOT NULL)),
     c AS (SELECT DISTINCT camis, day, code FROM r WHERE day IS NOT NULL AND code IS NOT NULL),
     s AS (SELECT c.*, CASE WHEN p.code IS NULL THEN 1 ELSE 0 END AS starts
           FROM c JOIN d USING (camis, day) LEFT JOIN c p ON p.camis = c.camis AND p.code = c.code AND p.day = d.before),
     n AS (SELECT *, sum(starts) OVER (PARTITION BY camis, code ORDER BY day) AS streak FROM s)
SELECT camis AS CAMIS, code AS VIOLATION_CODE, min(day) AS FIRST_DATE, max(day) AS LAST_DATE, count(*) AS INSPECTION_DATES
FROM n GROUP BY camis, code, streak HAVING count(*) >= 2
"""

INSPECTION_HISTORY_FEATURES_SQL = f"""
WITH r AS (SELECT *, {DAY_SQL.format(c='inspection_date')} AS day FROM violations),
     g AS (SELECT camis, day, max(grade) AS grade FROM r WHERE day IS NOT NULL AND grade IN ('A', 'B', 'C') GROUP BY ALL),
     k AS (SELECT g.camis, g.day AS asked, r.day, r.score, CASE WHEN r.grade IN ('A', 'B', 'C') THEN r.grade END AS grade,
                  CASE WHEN r.critical_flag = 'Y' AND r.day >= g.day - 365 THEN r.violation_code END AS code
           FROM g JOIN r ON r.camis = g.camis AND r.day < g.day AND CAST(r.record_date AS TIMESTAMP) < CAST(g.day AS TIMESTAMP)),
     l AS (SELECT camis, asked, max(day) AS last, max(day) FILTER (WHERE grade IS NOT NULL) AS last_graded,
                  count(DISTINCT day) AS dates, count(DISTINCT code) AS codes FROM k GROUP BY ALL)
SELECT g.camis AS CAMIS, g.day AS INSPECTION_DATE, g.grade AS GRADE, coalesce(l.dates, 0) AS DATES_BEFORE,
       CAST(g.day - l.last AS INTEGER) AS DAYS_SINCE_LAST,
       (SELECT max(score) FROM k WHERE k.camis = g.camis AND k.asked = g.day AND k.day = l.last) AS LAST_SCORE,
       (SELECT max(k.grade) FROM k WHERE k.camis = g.camis AND k.asked = g.day AND k.day = l.last_graded) AS LAST_GRADE,
       coalesce(l.codes, 0) AS CRITICAL_CODES_YEAR
FROM g LEFT JOIN l ON l.camis = g.camis AND l.asked = g.day
"""

NEARBY_CITATIONS_SQL = f"""
WITH c AS (SELECT DISTINCT camis, violation_code AS code, {DAY_SQL.format(c='inspection_date')} AS day,
                  radians(latitude) AS lat, radians(longitude) AS lon
           FROM violations WHERE violation_code IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
             AND latitude <> 0 AND longitude <> 0)
SELECT x.camis AS CAMIS, x.code AS VIOLATION_CODE, x.day AS INSPECTION_DATE,
       count(DISTINCT y.camis) AS NEARBY_ESTABLISHMENTS, max(y.day) AS LATEST_NEARBY_DATE
FROM c x JOIN c y ON x.code = y.code AND x.camis <> y.camis AND x.day - y.day BETWEEN 1 AND 90
WHERE 2 * 6371000 * asin(least(1, sqrt(pow(sin((x.lat - y.lat) / 2), 2)
                                       + cos(x.lat) * cos(y.lat) * pow(sin((x.lon - y.lon) / 2), 2)))) <= 500
GROUP BY ALL
"""

SHARED_NAME_MERGES_SQL = f"""
SELECT DBA, INSPECTIONDATE, INSPECTIONTYPE, CRITICALFLAG, SCORE, GRADE,
       count(DISTINCT CAMIS) AS N_ESTABLISHMENTS
FROM ({_CLEAN_ROWS_SQL}) c
GROUP BY DBA, INSPECTIONDATE, INSPECTIONTYPE, CRITICALFLAG, SCORE, GRADE
HAVING count(DISTINCT CAMIS) > 1
"""

VIOLATION_CODE_CATALOG_SQL = """
SELECT violation_code AS VIOLATION_CODE, count(*) AS ROWS,
       count(*) FILTER (WHERE critical_flag = 'Y') AS CRITICAL_ROWS,
       count(DISTINCT violation_description) AS DESCRIPTIONS,
       CAST(max(length(violation_description)) AS INTEGER) AS LONGEST_DESCRIPTION
FROM violations WHERE violation_code IS NOT NULL GROUP BY violation_code
"""

ESTABLISHMENT_INSPECTION_HISTORY_SQL = f"""
WITH r AS (SELECT camis, {DAY_SQL.format(c='inspection_date')} AS day, inspection_type,
                  grade IN ('A', 'B', 'C') AS graded, violation_code FROM violations)
SELECT camis AS CAMIS,
       count(DISTINCT CASE WHEN day IS NOT NULL THEN struct_pack(d := day, t := inspection_type) END) AS INSPECTIONS,
       min(day) AS FIRST_DATE, max(day) AS LAST_DATE,
       count(DISTINCT CASE WHEN day IS NOT NULL AND graded THEN day END) AS GRADED_DATES,
       count(violation_code) AS CITATIONS
FROM r GROUP BY camis
"""

ESTABLISHMENT_LATEST_GRADE_SQL = f"""
WITH r AS (SELECT camis, {DAY_SQL.format(c='inspection_date')} AS day, grade
           FROM violations WHERE grade IN ('A', 'B', 'C')),
     k AS (SELECT * FROM r WHERE day IS NOT NULL)
SELECT camis AS CAMIS, max(day) AS LATEST_DATE,
       max(grade) FILTER (WHERE day = (SELECT max(day) FROM k k2 WHERE k2.camis = k.camis)) AS GRADE
FROM k GROUP BY camis
"""

ESTABLISHMENT_GRADE_CHANGES_SQL = f"""
WITH d AS (SELECT camis, {DAY_SQL.format(c='inspection_date')} AS day, grade
           FROM violations WHERE grade IN ('A', 'B', 'C')),
     g AS (SELECT camis, day, max(grade) AS grade FROM d WHERE day IS NOT NULL GROUP BY camis, day),
     p AS (SELECT g.camis, g.day, g.grade,
                  (SELECT max(e.day) FROM g e WHERE e.camis = g.camis AND e.day < g.day) AS previous_day
           FROM g)
SELECT p.camis AS CAMIS, p.previous_day AS PREVIOUS_DATE, q.grade AS PREVIOUS_GRADE,
       p.day AS CHANGE_DATE, p.grade AS GRADE
FROM p JOIN g q ON q.camis = p.camis AND q.day = p.previous_day
WHERE q.grade <> p.grade
"""

RAW_VALUE_AUDIT_SQL = """
WITH v AS (
  SELECT *,
    regexp_matches(inspection_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
      AND try_strptime(inspection_date, '%m/%d/%Y') IS NOT NULL AS date_ok
  FROM violations)
SELECT * FROM (VALUES
 ('dba', 'null', (SELECT count(*) FROM v WHERE dba IS NULL)),
 ('inspection_date', 'null', (SELECT count(*) FROM v WHERE inspection_date IS NULL)),
 ('inspection_date', 'placeholder', (SELECT count(*) FROM v WHERE inspection_date = '01/01/1900')),
 ('inspection_date', 'bad_format', (SELECT count(*) FROM v WHERE inspection_date IS NOT NULL AND NOT coalesce(date_ok, false))),
 ('inspection_type', 'null', (SELECT count(*) FROM v WHERE inspection_type IS NULL)),
 ('violation_code', 'null', (SELECT count(*) FROM v WHERE violation_code IS NULL)),
 ('violation_code', 'bad_format', (SELECT count(*) FROM v WHERE violation_code IS NOT NULL AND NOT regexp_matches(violation_code, '^[0-9]{2}[A-Z]$'))),
 ('critical_flag', 'null', (SELECT count(*) FROM v WHERE critical_flag IS NULL)),
 ('critical_flag', 'unexpected_value', (SELECT count(*) FROM v WHERE critical_flag IS NOT NULL AND critical_flag NOT IN ('Y', 'N'))),
 ('score', 'null', (SELECT count(*) FROM v WHERE score IS NULL)),
 ('score', 'negative', (SELECT count(*) FROM v WHERE score < 0)),
 ('grade', 'null', (SELECT count(*) FROM v WHERE grade IS NULL)),
 ('grade', 'unexpected_value', (SELECT count(*) FROM v WHERE grade IS NOT NULL AND grade NOT IN ('A', 'B', 'C', 'N', 'P', 'Z')))
) t(COLUMN_NAME, ISSUE, ROWS)
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT camis AS CAMIS, inspection_date AS INSPECTION_DATE, violation_code AS VIOLATION_CODE,
       record_date AS RECORD_DATE, COPIES
FROM (SELECT *, count(*) AS COPIES FROM violations
      GROUP BY camis, dba, boro, building, street, zipcode, phone, cuisine_description,
               inspection_date, action, violation_code, violation_description, critical_flag,
               score, grade, grade_date, record_date, inspection_type, latitude, longitude,
               community_board, council_district, census_tract, bin, bbl, nta
      HAVING count(*) > 1) d
"""

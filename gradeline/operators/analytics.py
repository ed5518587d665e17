"""Reports over inspection groups and raw violation rows.

Every report is one or a few aggregations. Where a report needs distinct
counts or per-key totals, it aggregates in stages with map-side partial
aggregation at each stage, so a key that holds a large share of all rows
(a chain name, a common code) is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.columns import inspection_day, is_code_text, is_real_date_text, month_start
from gradeline.operators.grouping import is_graded, table_name_column
from gradeline.schemas import GRADED_LABELS, SNAPSHOT_COLUMNS

# ---------------------------------------------------------------- group level


def split_inspections(clean: DataFrame) -> DataFrame:
    """Inspections that the flag key splits into a critical and a non-critical row.

    Grouping the clean rows once by the five other keys gives both code sets
    in one shuffle; no join of the grouped table with itself is needed.
    """
    keys = ["DBA", "INSPECTIONDATE", "INSPECTIONTYPE", "SCORE", "GRADE"]

    def code_for(flag: int):
        return F.when(F.col("CRITICALFLAG") == flag, F.col("VIOLATIONCODE"))

    return (
        clean.groupBy(*keys)
        .agg(
            F.array_sort(F.collect_set(code_for(1))).alias("critical"),
            F.array_sort(F.collect_set(code_for(0))).alias("other"),
        )
        .where((F.size("critical") > 0) & (F.size("other") > 0))
        .select(
            *keys,
            F.array_join("critical", ",").alias("CRITICAL_CODES"),
            F.array_join("other", ",").alias("OTHER_CODES"),
        )
    )


def repeated_output_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows that occur more than once, with their number of copies."""
    cols = ["TABLE_NAME", *SNAPSHOT_COLUMNS]
    return snapshot.groupBy(*cols).agg(F.count(F.lit(1)).alias("COPIES")).where(F.col("COPIES") > 1)


def codes_per_inspection(groups: DataFrame) -> DataFrame:
    """Histogram of distinct codes per group, for Graded and Ungraded."""
    return (
        groups.select(table_name_column().alias("TABLE_NAME"), F.size("CODE_LIST").cast("int").alias("N_CODES"))
        .groupBy("TABLE_NAME", "N_CODES")
        .agg(F.count(F.lit(1)).alias("GROUPS"))
    )


def grade_mix_by_inspection_type(graded: DataFrame) -> DataFrame:
    """Graded rows per inspection type and grade, with the share of A."""

    def count_of(grade: str):
        return F.count(F.when(F.col("GRADE") == grade, F.lit(1)))

    return (
        graded.groupBy("INSPECTIONTYPE")
        .agg(count_of("A").alias("A_ROWS"), count_of("B").alias("B_ROWS"), count_of("C").alias("C_ROWS"))
        .withColumn("TOTAL_ROWS", F.col("A_ROWS") + F.col("B_ROWS") + F.col("C_ROWS"))
        .withColumn("A_SHARE", F.col("A_ROWS") / F.col("TOTAL_ROWS"))
    )


def code_frequency_by_grade(groups: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Per grade and code: groups holding the code, and their share of the grade's groups.

    Each group contributes its codes plus one null marker; the marker's count
    is the number of groups of the grade, so one scan and one aggregation give
    both numbers.
    """
    exploded = groups.where(is_graded("GRADE", labels)).select(
        "GRADE", F.explode(F.concat("CODE_LIST", F.array(F.lit(None).cast("string")))).alias("CODE")
    )
    counts = exploded.groupBy("GRADE", "CODE").agg(F.count(F.lit(1)).alias("GROUPS"))
    per_grade = Window.partitionBy("GRADE")
    total = F.max(F.when(F.col("CODE").isNull(), F.col("GROUPS"))).over(per_grade)
    return (
        counts.withColumn("TOTAL", total)
        .where(F.col("CODE").isNotNull())
        .select("GRADE", "CODE", "GROUPS", (F.col("GROUPS") / F.col("TOTAL")).alias("SHARE"))
    )


def code_pair_counts(groups: DataFrame) -> DataFrame:
    """Pairs of different codes cited together in a group, with the number of groups.

    Groups are first reduced to their distinct code lists with a count, so each
    distinct list is expanded into its pairs once. CODE_LIST is sorted and
    distinct, so each pair comes out once with CODE_A before CODE_B.
    """
    lists = groups.groupBy("CODE_LIST").agg(F.count(F.lit(1)).alias("n"))
    firsts = lists.where(F.size("CODE_LIST") > 1).select("CODE_LIST", "n", F.posexplode("CODE_LIST").alias("i", "CODE_A"))
    after = F.slice("CODE_LIST", F.col("i") + 2, F.size("CODE_LIST"))
    return (
        firsts.select("CODE_A", F.explode(after).alias("CODE_B"), "n")
        .groupBy("CODE_A", "CODE_B")
        .agg(F.sum("n").cast("bigint").alias("GROUPS"))
    )


def monthly_grade_trend(groups: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Graded groups per inspection month and grade; undated groups are skipped."""
    day = inspection_day("INSPECTIONDATE")
    return (
        groups.where(is_graded("GRADE", labels))
        .select(month_start(day).alias("MONTH"), "GRADE")
        .where(F.col("MONTH").isNotNull())
        .groupBy("MONTH", "GRADE")
        .agg(F.count(F.lit(1)).alias("GROUPS"))
    )


def score_distribution_by_grade(groups: DataFrame, band: int = 5) -> DataFrame:
    """Groups per grade value and score band (the largest multiple of ``band`` not above the score)."""
    band_col = (F.floor(F.col("SCORE") / F.lit(band)) * F.lit(band)).cast("int")
    return groups.groupBy("GRADE", band_col.alias("SCORE_BAND")).agg(F.count(F.lit(1)).alias("GROUPS"))


def shared_name_merges(clean_with_camis: DataFrame, keys: list[str]) -> DataFrame:
    """Groups whose clean rows come from more than one establishment."""
    return (
        clean_with_camis.groupBy(*keys)
        .agg(F.count_distinct("CAMIS").alias("N_ESTABLISHMENTS"))
        .where(F.col("N_ESTABLISHMENTS") > 1)
    )


# ------------------------------------------------------------------ raw level


def violation_code_catalog(raw: DataFrame, critical_value: str = "Y") -> DataFrame:
    """Per violation code: rows, critical rows, distinct descriptions, longest description.

    Aggregates first per (code, description), which collapses repeated text
    before any shuffle, then per code.
    """
    per_text = (
        raw.where(F.col("violation_code").isNotNull())
        .groupBy("violation_code", "violation_description")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("critical_flag") == critical_value, F.lit(1))).alias("critical"),
        )
    )
    return per_text.groupBy(F.col("violation_code").alias("VIOLATION_CODE")).agg(
        F.sum("rows").cast("bigint").alias("ROWS"),
        F.sum("critical").cast("bigint").alias("CRITICAL_ROWS"),
        F.count("violation_description").alias("DESCRIPTIONS"),
        F.max(F.char_length("violation_description")).cast("int").alias("LONGEST_DESCRIPTION"),
    )


def establishment_inspection_history(raw: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Per establishment: inspections, first and last date, graded dates and citations.

    Three aggregation levels (establishment-date-type, establishment-date,
    establishment), each with partial aggregation, so even one very large
    establishment is reduced to one row per date before its last shuffle.
    """
    day = inspection_day("inspection_date")
    per_visit = raw.groupBy(F.col("camis"), day.alias("day"), F.col("inspection_type")).agg(
        F.count("violation_code").alias("citations"),
        F.max(F.coalesce(is_graded("grade", labels), F.lit(False)).cast("int")).alias("graded"),
    )
    per_day = per_visit.groupBy("camis", "day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.max("graded").alias("graded"),
        F.sum("citations").alias("citations"),
    )
    kept = F.col("day").isNotNull()
    return per_day.groupBy(F.col("camis").alias("CAMIS")).agg(
        F.sum(F.when(kept, F.col("visits")).otherwise(F.lit(0))).cast("bigint").alias("INSPECTIONS"),
        F.min("day").alias("FIRST_DATE"),
        F.max("day").alias("LAST_DATE"),
        F.count(F.when(kept & (F.col("graded") == 1), F.lit(1))).alias("GRADED_DATES"),
        F.sum("citations").cast("bigint").alias("CITATIONS"),
    )


def _grade_rank(labels: list[str]):
    """A grade's 1-based place among ``labels`` from best to worst, and the way back.

    An integer maximum keeps an aggregation hash-based, where a text maximum would
    sort every row.
    """
    ordered = F.array(*[F.lit(x) for x in sorted(labels)])
    return F.array_position(ordered, F.col("grade")), lambda rank: F.element_at(ordered, rank.cast("int"))


def establishment_latest_grade(raw: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Per establishment, the grade of its latest graded inspection (the worst if they disagree)."""
    day = inspection_day("inspection_date")
    # Date and grade packed into one integer: its maximum is the latest date's worst grade.
    rank, grade_at = _grade_rank(labels)
    step = F.lit(len(labels) + 1)
    packed = F.unix_date(day).cast("long") * step + rank
    latest = (
        raw.where(is_graded("grade", labels))
        .where(day.isNotNull())
        .groupBy("camis")
        .agg(F.max(packed).alias("latest"))
    )
    return latest.select(
        F.col("camis").alias("CAMIS"),
        F.date_from_unix_date(F.floor(F.col("latest") / step).cast("int")).alias("LATEST_DATE"),
        grade_at(F.pmod(F.col("latest"), step)).alias("GRADE"),
    )


def establishment_grade_changes(raw: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Per establishment, every change of letter grade between consecutive graded dates.

    A date's grade is the worst one given that day, as in the latest-grade
    report. The rows are first reduced to one per establishment and date with
    partial aggregation, so the window that pairs each date with the previous
    one sees at most one row per calendar day of an establishment, however many
    citations a large establishment has.
    """
    day = inspection_day("inspection_date")
    rank, grade_at = _grade_rank(labels)
    per_day = (
        raw.where(is_graded("grade", labels))
        .select("camis", day.alias("day"), "grade")
        .where(F.col("day").isNotNull())
        .groupBy("camis", "day")
        .agg(grade_at(F.max(rank)).alias("grade"))
    )
    previous = Window.partitionBy("camis").orderBy("day")
    paired = per_day.select(
        "camis",
        "day",
        "grade",
        F.lag("day").over(previous).alias("previous_day"),
        F.lag("grade").over(previous).alias("previous_grade"),
    )
    return paired.where(F.col("previous_grade") != F.col("grade")).select(
        F.col("camis").alias("CAMIS"),
        F.col("previous_day").alias("PREVIOUS_DATE"),
        F.col("previous_grade").alias("PREVIOUS_GRADE"),
        F.col("day").alias("CHANGE_DATE"),
        F.col("grade").alias("GRADE"),
    )


#: The scores that earn each grade: the lowest and the highest (none: no upper bound).
SCORE_BANDS = {"A": (0, 13), "B": (14, 27), "C": (28, None)}


def score_grade_agreement(graded: DataFrame, bands: dict[str, tuple[int, int | None]] = SCORE_BANDS) -> DataFrame:
    """Per inspection type, the share of graded rows whose score lies in the band of their grade."""
    agrees = F.lit(False)
    for grade, (low, high) in bands.items():
        within = (F.col("SCORE") >= low) & (F.lit(True) if high is None else F.col("SCORE") <= high)
        agrees = agrees | ((F.col("GRADE") == grade) & within)
    counted = graded.groupBy("INSPECTIONTYPE").agg(F.count("*").alias("GROUPS"), F.count_if(agrees).alias("AGREEING"))
    return counted.withColumn("AGREEMENT", F.col("AGREEING") / F.col("GROUPS"))


# Checks of raw values: (column, issue, condition). Conditions are null-safe.
def _audit_checks() -> list[tuple[str, str, object]]:
    date = F.col("inspection_date")
    code = F.col("violation_code")
    flag = F.col("critical_flag")
    grade = F.col("grade")
    return [
        ("dba", "null", F.col("dba").isNull()),
        ("inspection_date", "null", date.isNull()),
        ("inspection_date", "placeholder", F.coalesce(date == "01/01/1900", F.lit(False))),
        ("inspection_date", "bad_format", date.isNotNull() & ~F.coalesce(is_real_date_text(date), F.lit(False))),
        ("inspection_type", "null", F.col("inspection_type").isNull()),
        ("violation_code", "null", code.isNull()),
        ("violation_code", "bad_format", code.isNotNull() & ~F.coalesce(is_code_text(code), F.lit(False))),
        ("critical_flag", "null", flag.isNull()),
        ("critical_flag", "unexpected_value", flag.isNotNull() & ~flag.isin("Y", "N")),
        ("score", "null", F.col("score").isNull()),
        ("score", "negative", F.coalesce(F.col("score") < 0, F.lit(False))),
        ("grade", "null", grade.isNull()),
        ("grade", "unexpected_value", grade.isNotNull() & ~grade.isin("A", "B", "C", "N", "P", "Z")),
    ]


def raw_value_audit(raw: DataFrame) -> DataFrame:
    """Rows failing each raw-value check: always one row per check, counts possibly 0.

    One pass computes every count; the single result row is then unpivoted.
    """
    checks = _audit_checks()
    counts = raw.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(col).alias("COLUMN_NAME"), F.lit(issue).alias("ISSUE"), F.col(f"c{i}").alias("ROWS"))
            for i, (col, issue, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))


def repeated_row_hashes(raw: DataFrame) -> DataFrame:
    """The hashes that more than one raw row has: those of all repeated rows, and a few by chance."""
    return raw.groupBy(F.xxhash64(*raw.columns).alias("row_hash")).agg(F.count("*").alias("n")).where("n > 1").select("row_hash")


def duplicate_raw_rows(raw: DataFrame, repeated: DataFrame) -> DataFrame:
    """Raw rows delivered more than once (all columns equal, nulls equal to nulls).

    ``repeated`` are the :func:`repeated_row_hashes`, stored, so that Spark knows their size
    and can leave out all other rows before it compares whole ones.
    """
    suspects = raw.withColumn("row_hash", F.xxhash64(*raw.columns)).join(repeated, "row_hash", "left_semi")
    return (
        suspects.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("COPIES"))
        .where(F.col("COPIES") > 1)
        .select(
            F.col("camis").alias("CAMIS"),
            F.col("inspection_date").alias("INSPECTION_DATE"),
            F.col("violation_code").alias("VIOLATION_CODE"),
            F.col("record_date").alias("RECORD_DATE"),
            "COPIES",
        )
    )


def _estimate(values, log2_buckets: int = 14):
    """Estimated distinct values, with a standard error under 1%; exact for small groups,
    whose sketches also stay small."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, F.lit(log2_buckets))).cast("double")


def approx_establishments_per_name(raw: DataFrame) -> DataFrame:
    """Estimated distinct establishments per business name."""
    return raw.groupBy(F.col("dba").alias("DBA")).agg(
        _estimate("camis").alias("ESTABLISHMENTS")
    )


def approx_inspections_per_month(raw: DataFrame) -> DataFrame:
    """Estimated distinct inspections (establishment, date, type) per inspection month."""
    day = inspection_day("inspection_date")
    return (
        raw.select(month_start(day).alias("MONTH"), F.to_json(F.struct("camis", day.alias("day"), "inspection_type")).alias("k"))
        .where(F.col("MONTH").isNotNull())
        .groupBy("MONTH")
        .agg(_estimate("k").alias("INSPECTIONS"))
    )


def approx_score_quantiles_by_grade(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate 50th, 90th and 99th score percentiles per grade value."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        raw.where(F.col("score").isNotNull())
        .groupBy(F.col("grade").alias("GRADE"))
        .agg(F.count(F.lit(1)).alias("N_ROWS"), q.alias("q"))
        .select(
            "GRADE",
            "N_ROWS",
            F.col("q")[0].cast("int").alias("P50"),
            F.col("q")[1].cast("int").alias("P90"),
            F.col("q")[2].cast("int").alias("P99"),
        )
    )

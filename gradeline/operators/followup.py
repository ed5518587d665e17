"""What happened next at an establishment: repeated violations and later grades.

Both reports first reduce the raw rows of an establishment to its inspection dates, with
partial aggregation, so repeated rows change nothing and a window over one establishment
holds few rows for each calendar day, however many citations a large one has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.columns import encode_flag, inspection_day
from gradeline.operators.grouping import is_graded
from gradeline.schemas import GRADED_LABELS


def recurring_violations(raw: DataFrame, min_dates: int = 2) -> DataFrame:
    """Violations that were not put right: the same code on successive inspection dates.

    A streak is a longest run of an establishment's inspection dates that all cite one
    code; those of at least ``min_dates`` dates are given. Within a streak the number of
    the date and the number of the citation rise together, so their difference names it.
    """
    dated = raw.select("camis", inspection_day("inspection_date").alias("day"), "violation_code")
    dates = dated.where("day is not null").groupBy("camis", "day").agg(F.collect_set("violation_code").alias("codes"))
    numbered = dates.withColumn("number", F.row_number().over(Window.partitionBy("camis").orderBy("day")))
    cited = numbered.select("camis", "day", "number", F.explode("codes").alias("code"))
    citation = F.row_number().over(Window.partitionBy("camis", "code").orderBy("day"))
    streaks = cited.withColumn("streak", F.col("number") - citation).groupBy("camis", "code", "streak")
    found = streaks.agg(F.min("day").alias("FIRST_DATE"), F.max("day").alias("LAST_DATE"), F.count("*").alias("INSPECTION_DATES"))
    return found.where(F.col("INSPECTION_DATES") >= min_dates).select(
        F.col("camis").alias("CAMIS"), F.col("code").alias("VIOLATION_CODE"), "FIRST_DATE", "LAST_DATE", "INSPECTION_DATES"
    )


def ungraded_inspections(raw: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Each establishment's inspection outcomes without a letter grade, with their joined codes."""
    return _outcomes(raw.where(~F.coalesce(is_graded("grade", labels), F.lit(False))))


def graded_inspections(raw: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """Each establishment's inspection outcomes with a letter grade, with their joined codes."""
    return _outcomes(raw.where(is_graded("grade", labels)))


def _outcomes(raw: DataFrame) -> DataFrame:
    needed = ["inspection_type", "violation_code", "critical_flag", "score"]
    used = raw.where(" and ".join(f"{c} is not null" for c in needed))
    outcomes = used.select(
        F.col("camis").alias("CAMIS"),
        inspection_day("inspection_date").alias("INSPECTIONDATE"),
        F.col("inspection_type").alias("INSPECTIONTYPE"),
        encode_flag("critical_flag").alias("CRITICALFLAG"),
        F.col("score").alias("SCORE"),
        F.col("grade").alias("GRADE"),
        "violation_code",
    ).where("INSPECTIONDATE is not null")
    codes = F.array_join(F.array_sort(F.collect_set("violation_code")), ",").alias("CODES")
    return outcomes.groupBy(*outcomes.columns[:-1]).agg(codes)


def with_next_grade(inspections: DataFrame, raw: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """``inspections`` with the date and grade of the establishment's next graded inspection date.

    A date's grade is the worst given on it. Date and grade are packed into one number, so
    the least number of all later dates is the next one. The window runs from the latest
    date back, which lets it keep one running minimum.
    """
    worst_first = F.array(*[F.lit(x) for x in sorted(labels)])
    step = len(labels) + 1
    graded = raw.where(is_graded("grade", labels)).select(F.col("camis").alias("CAMIS"), inspection_day("inspection_date").alias("INSPECTIONDATE"), "grade")
    graded = graded.where("INSPECTIONDATE is not null").groupBy("CAMIS", "INSPECTIONDATE")
    graded = graded.agg(F.max(F.array_position(worst_first, F.col("grade"))).alias("place"))
    graded = graded.select("CAMIS", "INSPECTIONDATE", (F.unix_date("INSPECTIONDATE").cast("long") * step + F.col("place")).alias("_given"))
    later = Window.partitionBy("CAMIS").orderBy(F.unix_date("INSPECTIONDATE").desc()).rangeBetween(Window.unboundedPreceding, -1)
    both = inspections.withColumn("_asked", F.lit(True)).unionByName(graded, allowMissingColumns=True)
    found = both.withColumn("_next", F.min("_given").over(later)).where("_asked")
    return found.select(
        *inspections.columns,
        F.date_from_unix_date(F.floor(F.col("_next") / step).cast("int")).alias("NEXT_DATE"),
        F.when(F.col("_next").isNotNull(), F.element_at(worst_first, F.pmod("_next", F.lit(step)).cast("int"))).alias("NEXT_GRADE"),
    )

"""What was known about an establishment on a date, and the one grade that is current.

A raw row is known from the day after its inspection or its publication, whichever is
later. The features of a date are running totals over the rows in the order in which they
became known, so no date is paired with the rows before it, and nothing that came later can
change them. An inspection has a row for each violation, mostly with the same score and grade,
so rows are first reduced to the day on which a date's score and grade became known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.columns import inspection_day, utc_day
from gradeline.operators.grouping import is_graded
from gradeline.schemas import GRADED_LABELS

HISTORY_COLUMNS = ["DATES_BEFORE", "DAYS_SINCE_LAST", "LAST_SCORE", "LAST_GRADE", "CRITICAL_CODES_YEAR"]


def _ordered(labels: list[str]):
    return F.array(*[F.lit(x) for x in sorted(labels)])


def graded_dates(raw: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """CAMIS, INSPECTION_DATE and GRADE of each date with a letter grade (the worst given on it)."""
    graded = raw.where(is_graded("grade", labels)).select(F.col("camis").alias("CAMIS"), inspection_day("inspection_date").alias("INSPECTION_DATE"), "grade")
    worst = F.max(F.array_position(_ordered(labels), F.col("grade"))).cast("int")
    return graded.where("INSPECTION_DATE is not null").groupBy("CAMIS", "INSPECTION_DATE").agg(F.element_at(_ordered(labels), worst).alias("GRADE"))


def with_history(asked: DataFrame, raw: DataFrame, labels: list[str] = GRADED_LABELS, recent_days: int = 365) -> DataFrame:
    """``asked`` (CAMIS, INSPECTION_DATE and any others) with what was known before each date.

    DATES_BEFORE: inspection dates. DAYS_SINCE_LAST and LAST_SCORE: of the latest of them.
    LAST_GRADE: the latest letter grade. CRITICAL_CODES_YEAR: distinct codes of critical
    violations of the last ``recent_days`` days.
    """
    day, published = F.unix_date(inspection_day("inspection_date")), F.unix_date(utc_day("record_date"))
    dated = raw.select(
        F.col("camis").alias("CAMIS"), day.alias("day"), (F.greatest(day, published) + 1).alias("known"), published.alias("published"), "score",
        F.array_position(_ordered(labels), F.col("grade")).alias("place"),
        F.when(F.col("critical_flag") == "Y", F.col("violation_code")).alias("code"),
    ).where("day is not null and published is not null")
    facts = dated.groupBy("CAMIS", "day", "score", "place").agg(F.min("known").alias("known"))

    is_new = F.row_number().over(Window.partitionBy("CAMIS", "day").orderBy("known")) == 1
    seen = facts.select(
        "CAMIS", F.col("known").alias("at"), is_new.cast("int").alias("dates"), F.struct("day", "score").alias("last"),
        F.when(F.col("place") > 0, F.struct("day", "place")).alias("graded"),
    )

    # A citation counts from the day it is known until it is too old. Where citations of one
    # code overlap, each adds only the days that the earlier ones leave open: a repeated one adds none.
    cited = dated.where("code is not null").select("CAMIS", "known", (F.col("day") + recent_days).alias("until"), "code")
    earlier = Window.partitionBy("CAMIS", "code").orderBy("known", "until").rowsBetween(Window.unboundedPreceding, -1)
    counted = cited.withColumn("since", F.greatest("known", F.max("until").over(earlier) + 1)).where("since <= until")
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("codes"))
    changes = counted.select("CAMIS", F.inline(F.array(change(F.col("since"), 1), change(F.col("until") + 1, -1))))

    questions = asked.select("CAMIS", F.unix_date("INSPECTION_DATE").alias("at"), F.struct(*asked.columns).alias("asked"))
    events = questions.unionByName(seen, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy("CAMIS").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select(
        "asked", "at", F.sum("dates").over(so_far).alias("dates"), F.max("last").over(so_far).alias("last"),
        F.max("graded").over(so_far).alias("graded"), F.sum("codes").over(so_far).alias("codes"),
    ).where("asked is not null")
    return known.select(
        "asked.*",
        F.coalesce("dates", F.lit(0)).cast("long").alias("DATES_BEFORE"),
        (F.col("at") - F.col("last.day")).alias("DAYS_SINCE_LAST"),
        F.col("last.score").alias("LAST_SCORE"),
        F.when(F.col("graded").isNotNull(), F.element_at(_ordered(labels), F.col("graded.place").cast("int"))).alias("LAST_GRADE"),
        F.coalesce("codes", F.lit(0)).cast("long").alias("CRITICAL_CODES_YEAR"),
    )


def current_grades(raw: DataFrame, expected: DataFrame, labels: list[str] = GRADED_LABELS) -> DataFrame:
    """One row for each establishment: its latest inspection date and that date's grade.

    ``expected`` holds CAMIS, INSPECTIONDATE and PREDICTEDGRADE of inspections without a letter
    grade. On one date an official grade comes before an expected one, and the worst of
    several counts. Date, source and grade are packed into one number whose maximum is the
    answer, so each side is reduced to a row for each establishment before they meet.
    """
    step = len(labels) + 1

    def packed(day, official: int, grade: str):
        place = F.coalesce(F.array_position(_ordered(labels), F.col(grade)), F.lit(0))
        return (F.unix_date(day).cast("long") * 2 + official) * step + place

    official = F.when(is_graded("grade", labels), packed(inspection_day("inspection_date"), 1, "grade"))
    given = raw.groupBy(F.col("camis").alias("CAMIS")).agg(F.max(official).alias("best"))
    likely = expected.groupBy("CAMIS").agg(F.max(packed(F.col("INSPECTIONDATE"), 0, "PREDICTEDGRADE")).alias("best"))
    best = given.unionByName(likely).groupBy("CAMIS").agg(F.max("best").alias("best"))
    dated, place = F.floor(F.col("best") / step), F.pmod("best", F.lit(step)).cast("int")
    return best.select(
        "CAMIS",
        F.date_from_unix_date(F.floor(dated / 2).cast("int")).alias("INSPECTION_DATE"),
        F.when(place > 0, F.element_at(_ordered(labels), F.greatest(place, F.lit(1)))).alias("GRADE"),
        F.when(F.pmod(dated, F.lit(2)) == 1, "official").when(dated.isNotNull(), "expected").alias("SOURCE"),
    )

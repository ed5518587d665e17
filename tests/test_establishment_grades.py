"""Latest grade and grade changes per establishment on hand-built rows, against a
brute-force reading of the same rows."""

from datetime import date, datetime

from gradeline.operators import analytics

ROWS = [
    # camis, inspection_date, grade
    (1, "03/01/1965", "B"),
    (1, "03/01/1965", "A"),
    (1, "07/15/1969", "A"),
    (1, "01/02/1970", "C"),
    (2, "12/31/1969", "A"),
    (2, "12/31/1969", "A"),
    (2, "01/01/1900", "C"),
    (2, "02/30/2016", "C"),
    (2, None, "C"),
    (3, "05/05/2016", "Z"),
    (3, "05/06/2016", None),
    (4, "06/01/2016", "A"),
    (4, "07/01/2016", "A"),
    (4, "08/01/2016", "B"),
    (4, "08/01/2016", "P"),
    (4, "09/01/2016", "A"),
]


def _per_day():
    days = {}
    for camis, text, grade in ROWS:
        if grade not in ("A", "B", "C") or text is None or text == "01/01/1900":
            continue
        try:
            day = datetime.strptime(text, "%m/%d/%Y").date()
        except ValueError:
            continue
        key = (camis, day)
        days[key] = max(days.get(key, grade), grade)
    return days


def _raw(spark):
    return spark.createDataFrame(ROWS, "camis long, inspection_date string, grade string")


def test_latest_grade_matches_brute_force(spark):
    expected = {}
    for (camis, day), grade in _per_day().items():
        if camis not in expected or day > expected[camis][0]:
            expected[camis] = (day, grade)
    got = {r.CAMIS: (r.LATEST_DATE, r.GRADE) for r in analytics.establishment_latest_grade(_raw(spark)).collect()}
    assert got == expected
    assert got[2] == (date(1969, 12, 31), "A")


def test_grade_changes_match_brute_force(spark):
    per_day = _per_day()
    expected = set()
    for camis in {c for c, _ in per_day}:
        days = sorted(d for c, d in per_day if c == camis)
        for before, after in zip(days, days[1:]):
            if per_day[(camis, before)] != per_day[(camis, after)]:
                expected.add((camis, before, per_day[(camis, before)], after, per_day[(camis, after)]))
    got = {tuple(r) for r in analytics.establishment_grade_changes(_raw(spark)).collect()}
    assert got == expected
    assert (1, date(1965, 3, 1), "B", date(1969, 7, 15), "A") in got
    assert (4, date(2016, 7, 1), "A", date(2016, 8, 1), "B") in got


def test_grades_of_several_characters_stay_whole(spark):
    rows = [(1, "03/01/2016", "Pass"), (1, "04/01/2016", "Poor"), (1, "04/01/2016", "Pass")]
    raw = spark.createDataFrame(rows, "camis int, inspection_date string, grade string")
    labels = ["Poor", "Pass"]
    latest = analytics.establishment_latest_grade(raw, labels).collect()
    assert [tuple(r) for r in latest] == [(1, date(2016, 4, 1), "Poor")]
    changes = analytics.establishment_grade_changes(raw, labels).collect()
    assert [tuple(r) for r in changes] == [(1, date(2016, 3, 1), "Pass", date(2016, 4, 1), "Poor")]

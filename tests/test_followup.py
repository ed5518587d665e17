"""Streaks, next grades, run differences, calibration and the backtest against brute force.

All rows are made up.
"""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

from gradeline.models.backtest import naive_bayes_backtest
from gradeline.operators import evaluation, followup
from gradeline.sources import snapshot_lines

CODES = ["02A", "04L", "10F", None]
GRADES = ["A", "B", "C", "Z", "a", None]
DATES = [f"{m:02}/01/2019" for m in range(1, 10)] + ["01/01/1900", "02/30/2019", "1/1/2019"]
RAW = "camis long, inspection_date string, inspection_type string, violation_code string, critical_flag string, score int, grade string"


def real(text):
    return dt.datetime.strptime(text, "%m/%d/%Y").date() if text in DATES[:9] else None


def raw_rows(n, seed):
    chance = random.Random(seed)
    pick = lambda: (
        chance.randrange(6), chance.choice(DATES), chance.choice(["Cycle", "cycle ", None]), chance.choice(CODES),
        chance.choice(["Y", "N", None]), chance.choice([0, 13, None]), chance.choice(GRADES),
    )
    rows = [pick() for _ in range(n)]
    return rows + rows[::7]


def test_streaks(spark):
    rows = raw_rows(150, 1)
    dates, cited = defaultdict(set), defaultdict(set)
    for camis, text, _, code, *_ in rows:
        if real(text):
            dates[camis].add(real(text))
            cited[camis, code].add(real(text))
    expected = set()
    for (camis, code), days in cited.items():
        streak = []
        for day in [*sorted(dates[camis]), None]:
            if code and day in days:
                streak.append(day)
            else:
                if len(streak) > 1:
                    expected.add((camis, code, streak[0], streak[-1], len(streak)))
                streak = []
    found = [tuple(r) for r in followup.recurring_violations(spark.createDataFrame(rows, RAW)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert max(Counter(r[:2] for r in expected).values()) > 1


def test_next_grades(spark):
    rows = raw_rows(200, 2)
    codes, graded = defaultdict(set), defaultdict(dict)
    for camis, text, kind, code, flag, score, grade in rows:
        day = real(text)
        if day and grade in ("A", "B", "C"):
            graded[camis][day] = max(grade, graded[camis].get(day, "A"))
        elif day and None not in (kind, code, flag, score):
            codes[camis, day, kind, int(flag == "Y"), score, grade].add(code)
    expected = set()
    for key, found in codes.items():
        after = [d for d in graded[key[0]] if d > key[1]]
        expected.add((*key, ",".join(sorted(found)), min(after, default=None), graded[key[0]].get(min(after, default=None))))
    raw = spark.createDataFrame(rows, RAW)
    result = followup.with_next_grade(followup.ungraded_inspections(raw), raw).collect()
    assert len(result) == len(expected) and set(map(tuple, result)) == expected


def test_snapshot_differences(spark):
    def run(run_id, graded, ungraded):
        lines = [(run_id, t, "a.csv", k, line) for t, found in (("Graded", graded), ("Ungraded", ungraded)) for k, line in enumerate(found)]
        return lines + [(run_id, t, "_SUCCESS", None, None) for t in ("Graded", "Ungraded")]

    first = ['x,"02A,04L",1,5,A', 'x,"02A,04L",1,5,A', "y,02A,0,3,B", "z,,oops,1,C"]
    rows = run(9, first, ["u,02A,1,1,Z"])
    rows += run(10, ['x,"04L, 02A,04L",1,5,A', "z,,oops,1,C", "y,02A,0,3,B", 'x,"04L,02A",1,5,A'], ["u,02A,1,1,Z"])
    rows += [r for r in run(11, [], []) if r[1] == "Graded"]
    rows += run(100, ['x,"02A,04L",1,5,A', "z,,oops,1,C", "z,,,1,C"], ["u,02A,1,1,Z", "x,02A,0,1,Z"])
    lines = spark.createDataFrame(rows, "run_id long, table_name string, file_name string, line_no int, line string")
    assert sorted(map(str, map(tuple, snapshot_lines.snapshot_changes(lines).collect()))) == sorted(map(str, [
        (100, "Graded", "x", "02A,04L", 1, 5, "A", 2, 1),
        (100, "Graded", "y", "02A", 0, 3, "B", 1, 0),
        (100, "Graded", "z", None, None, 1, "C", 1, 2),
        (100, "Ungraded", "x", "02A", 0, 1, "Z", 0, 1),
    ]))


def test_stored_probabilities_fall_into_their_exact_bin(spark):
    rows = [("m", "A", [k / 10, 1 - k / 10, 0.0]) for k in range(11)]
    found = evaluation.calibration(spark.createDataFrame(rows, "model_name string, label string, scores array<float>"))
    bins = {r["BIN"]: r["CASES"] for r in found.where("GRADE = 'A'").collect()}
    # The single-precision numbers nearest 0.7 and 0.9 are smaller, those nearest 0.1 to 0.6 and 0.8 are not.
    assert bins == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 8: 2, 9: 1}


def test_backtest_equals_a_fit_for_each_quarter(spark):
    chance = random.Random(3)
    rows = []
    for k in range(400):
        day = dt.date(2018, 1, 1) + dt.timedelta(days=chance.randrange(900))
        grade = chance.choice("ABC" if day.year > 2018 else "AB")
        codes = ",".join(chance.sample(["1", "2", "3", "4", f"new{day.year}{day.month}"], chance.randrange(4)))
        rows.append((day, chance.choice(["x", "y", f"t{day.year}"]), codes, chance.randrange(2), chance.randrange(30), grade))
    rows += rows[:40]

    def features(row):
        return {f"t{row[1]}": 1, **{f"c{c}": 1 for c in row[2].split(",") if c}, "flag": row[3], "score": row[4]}

    expected = {}
    quarter = lambda day: dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)
    for start in {quarter(r[0]) for r in rows}:
        train, test = [r for r in rows if r[0] < start], [r for r in rows if quarter(r[0]) == start]
        if not train:
            continue
        labels = Counter(r[5] for r in train)
        sums = {g: Counter() for g in sorted(labels)}
        for r in train:
            sums[r[5]].update(features(r))
        known = set().union(*(features(r) for r in train))
        correct = loss = 0
        for r in test:
            score = {}
            for g, s in sums.items():
                weight = lambda f: math.log((s[f] + 1) / (sum(s.values()) + len(known)))
                score[g] = math.log((labels[g] + 1) / (len(train) + len(labels)))
                score[g] += sum(v * weight(f) for f, v in features(r).items() if f in known)
            top = max(score.values())
            correct += r[5] == min(g for g in score if score[g] == top)
            chance_of = math.exp(score[r[5]] - top) / sum(math.exp(x - top) for x in score.values()) if r[5] in score else 0
            loss -= math.log(max(chance_of, 1e-15))
        usual = min(g for g in labels if labels[g] == max(labels.values()))
        expected[start] = (len(train), len(test), correct / len(test), loss / len(test), sum(r[5] == usual for r in test) / len(test))
    columns = "day date, InspectionType string, Codes string, CriticalFlag int, InspectionScore int, Label string"
    found = {r[0]: tuple(r)[1:] for r in naive_bayes_backtest(spark.createDataFrame(rows, columns)).collect()}
    assert found.keys() == expected.keys()
    for start, values in expected.items():
        assert found[start][:2] == values[:2]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(found[start], values)), (start, found[start], values)
    early = naive_bayes_backtest(spark.createDataFrame([r for r in rows if r[0].year < 2020], columns)).collect()
    assert all(math.isclose(a, b) for r in early for a, b in zip(tuple(r)[1:], found[r[0]]))


def test_backtest_shares_its_rows_and_keeps_odd_ones(spark, capsys):
    columns = "day date, InspectionType string, Codes string, CriticalFlag int, InspectionScore int, Label string"
    first, later = dt.date(2018, 1, 5), dt.date(2018, 5, 5)
    rows = [
        (None, "x", "1", 1, 9, "B"), (first, "x", "1,2", 0, 3, "A"), (first, None, "2", 1, 4, "A"), (first, "y", None, 1, 4, "C"),
        (later, None, "2", 0, 3, "A"), (later, "x", "", 0, 3, "B"), (later, "x", None, 0, 3, "B"), (later, "new", "new", 0, 3, "A"),
    ]
    found = naive_bayes_backtest(spark.createDataFrame(rows + rows[-1:], columns))
    # Rows without a day come first, those without codes do not count.
    assert [(str(r[0]), *r[1:3], *(round(x, 6) for x in r[3:])) for r in found.orderBy("PERIOD").collect()] == [
        ("2018-01-01", 1, 2, 0.0, 34.538776, 0.0), ("2018-04-01", 3, 4, 0.5, 0.649491, 0.75),
    ]
    found.collect()
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(period#\d+, InspectionType", line)]
    assert len([line for line in shuffles if "Reused" not in line]) == 1 < len(shuffles)
    assert "hashpartitioning(period" in plan and "SortMergeJoin" not in plan

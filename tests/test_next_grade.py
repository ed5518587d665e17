"""History features, nearby citations, published tables and the forecast on made-up rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from gradeline.models.forecast import count_steps
from gradeline.models.persistence import current_version, load_model
from gradeline.operators import history, nearby
from gradeline.plans import forecast
from gradeline.sources.tables import publish_table, read_published

RAW = (
    "camis long, inspection_date string, record_date timestamp, violation_code string, critical_flag string, "
    "score int, grade string, latitude double, longitude double"
)


def row(camis, day, code="02A", flag="Y", score=5, grade=None, place=(40.0, -74.0), published=None):
    published = published or day + dt.timedelta(hours=20)
    return (camis, f"{day:%m/%d/%Y}", published, code, flag, score, grade, *place)


def day(text):
    return dt.datetime.fromisoformat(text)


def test_history_counts_only_what_was_known(spark):
    rows = [
        row(1, day("2018-01-01"), "02A", score=9, grade="B"),
        row(1, day("2018-06-01"), "02A", score=3),
        row(1, day("2018-06-01"), "04L", score=None),
        row(1, day("2018-07-01"), "06C", grade="C", published=day("2019-03-01T10:00:00")),
        row(1, day("2019-01-01"), None, grade="A"),
        row(1, day("2019-03-01"), "10F", "N", grade="A"),
        row(1, day("2019-03-02"), "10F", "N", grade="B"),
        row(1, day("2019-06-02"), "08A", grade="A"),
        row(2, day("2019-06-02"), "08A", grade="C"),
    ]
    raw = spark.createDataFrame(rows + rows[:4], RAW)
    found = {(r[0], str(r[1])): tuple(r)[2:] for r in history.with_history(history.graded_dates(raw), raw).collect()}
    assert found == {
        (1, "2018-01-01"): ("B", 0, None, None, None, 0),
        (1, "2018-07-01"): ("C", 2, 30, 3, "B", 2),
        (1, "2019-01-01"): ("A", 2, 214, 3, "B", 2),
        (1, "2019-03-01"): ("A", 3, 59, 5, "A", 2),
        # The inspection of July becomes known here, after later ones.
        (1, "2019-03-02"): ("B", 5, 1, 5, "A", 3),
        (1, "2019-06-02"): ("A", 6, 92, 5, "B", 1),
        (2, "2019-06-02"): ("C", 0, None, None, None, 0),
    }


def test_history_equals_a_look_back_from_each_date(spark, capsys):
    chance = random.Random(5)
    start = day("2018-01-01")
    rows = []
    for _ in range(600):
        at = start + dt.timedelta(days=60 * chance.randrange(14) + chance.randrange(2))
        published = at + dt.timedelta(days=chance.choice([-3, 0, 1, 40, 200]), hours=5)
        rows.append(row(
            chance.randrange(12), at, chance.choice(["02A", "04L", "06C", None]), chance.choice(["Y", "Y", "N", None]),
            chance.choice([None, 3, 9, 20]), chance.choice(["A", "B", "C", "Z", None]), published=published,
        ))
    rows += rows[:100] + [(3, None, start, "02A", "Y", 5, "A", 40.0, -74.0), (3, "02/30/2018", start, "02A", "Y", 5, "A", 40.0, -74.0)]
    dated = [(r[0], dt.datetime.strptime(r[1], "%m/%d/%Y"), *r[2:7]) for r in rows[:600]]
    expected = {}
    for camis, at in {r[:2] for r in dated if r[6] in ("A", "B", "C")}:
        known = [r for r in dated if r[0] == camis and r[1] < at and r[2] < at]
        graded = [r for r in known if r[6] in ("A", "B", "C")]
        last = max((r[1] for r in known), default=None)
        expected[camis, at.date()] = (
            max(r[6] for r in dated if r[:2] == (camis, at) and r[6] in ("A", "B", "C")),
            len({r[1] for r in known}),
            (at - last).days if known else None,
            max((r[5] for r in known if r[1] == last and r[5] is not None), default=None),
            max(r[6] for r in graded if r[1] == max(g[1] for g in graded)) if graded else None,
            len({r[3] for r in known if r[3] and r[4] == "Y" and (at - r[1]).days <= 365}),
        )
    raw = spark.createDataFrame(rows, RAW)
    found = history.with_history(history.graded_dates(raw), raw)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == expected
    # Citations are shuffled once before they become changes over time.
    history.with_history(history.graded_dates(raw), raw).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 5 and "collect_set" not in plan


def test_nearby_across_the_date_line_and_at_a_pole(spark):
    step = 400 / 111_194.9
    first, later = day("2019-01-01"), day("2019-02-01")
    rows = [
        row(1, first, "02A", place=(0.001, 180.0)), row(2, later, "02A", place=(0.001, step - 180)),
        row(3, first, "04L", place=(90 - step / 2, 10.0)), row(4, later, "04L", place=(90 - step / 2, -170.0)),
        row(5, first, "06C"), row(6, later, "06C", place=(40 + 2 * step, -74.0)), row(7, later, "02A"), row(8, first, "6c"),
        row(9, first, "08A"), row(9, later, "08A"), row(10, day("2019-04-01"), "08A"), row(11, day("2019-05-03"), "08A"),
    ]
    found = {tuple(r)[0]: (r[3], str(r[4])) for r in nearby.nearby_citations(spark.createDataFrame(rows * 2, RAW)).collect()}
    assert found == {2: (1, "2019-01-01"), 4: (1, "2019-01-01"), 10: (1, "2019-02-01"), 11: (1, "2019-04-01")}


def test_nearby_finds_all_within_reach_anywhere_on_the_globe(spark, capsys):
    chance = random.Random(11)
    first, later = day("2019-01-01"), day("2019-02-01")
    places = [(0.001, 0.001), (0.001, 90.0), (0.001, 179.999), (-0.001, -90.0), (89.999, 5.0), (-89.999, 5.0)] * 20
    places += [(math.degrees(math.asin(chance.uniform(-1, 1))), chance.uniform(-180, 180)) for _ in range(600)]
    rows, expected = [], set()
    for k, place in enumerate(places):
        metres = chance.choice([499.9, 500.1])
        lat, lon = map(math.radians, place)
        turn, far = chance.uniform(0, 2 * math.pi), metres / nearby.EARTH_RADIUS
        other = math.asin(math.sin(lat) * math.cos(far) + math.cos(lat) * math.sin(far) * math.cos(turn))
        east = math.atan2(math.sin(turn) * math.sin(far) * math.cos(lat), math.cos(far) - math.sin(lat) * math.sin(other))
        there = (math.degrees(other), (math.degrees(lon + east) + 180) % 360 - 180)
        rows += [row(2 * k, first, f"c{k}", place=place), row(2 * k + 1, later, f"c{k}", place=there)]
        if metres < 500:
            expected.add(2 * k + 1)
    rows += [row(9001, first, "c0", place=(None, 0.001)), row(9002, later, None, place=places[0]), row(9003, first, "c0", place=(0.0, 0.001))]
    found = nearby.nearby_citations(spark.createDataFrame(rows, RAW))
    assert {r["CAMIS"] for r in found.collect()} == expected
    assert {r["NEARBY_ESTABLISHMENTS"] for r in found.collect()} == {1}
    # Citations are sent to their blocks with the two coordinates they came with.
    found.explain()
    sent = next(line for line in capsys.readouterr().out.splitlines() if "FlatMapGroupsInArrow" in line)
    assert "latitude#" in sent and " x#" not in sent


def test_nearby_equals_all_pairs_and_makes_no_rows_of_them(spark, capsys):
    chance = random.Random(8)
    rows = []
    for _ in range(1500):
        place = (40 + chance.randrange(40) / 1000, -74 + chance.randrange(40) / 1000)
        rows.append(row(chance.randrange(200), day("2018-01-01") + dt.timedelta(days=chance.randrange(900)), chance.choice(["02A", "04L"]), place=place))
    rows += [row(camis, day("2018-05-01"), place=(40.01, -74 + k / 200)) for camis in range(40) for k in range(3)]
    cases = {(r[0], r[3], dt.datetime.strptime(r[1], "%m/%d/%Y").date(), r[7], r[8]) for r in rows}
    expected = {}
    for a in cases:
        for b in cases:
            if a[1] == b[1] and a[0] != b[0] and 1 <= (a[2] - b[2]).days <= 90:
                u, v, w, x = map(math.radians, (*a[3:], *b[3:]))
                half = math.sin((u - w) / 2) ** 2 + math.cos(u) * math.cos(w) * math.sin((v - x) / 2) ** 2
                if 2 * 6_371_000 * math.asin(math.sqrt(half)) <= 500:
                    expected.setdefault(a[:3], []).append((b[2], b[0]))
    found = nearby.nearby_citations(spark.createDataFrame(rows, RAW))
    assert {tuple(r) for r in found.collect()} == {(*k, len({c for _, c in v}), max(v)[0]) for k, v in expected.items()}
    found.explain()
    assert "Join" not in capsys.readouterr().out


def test_a_broken_write_leaves_the_published_table(spark, scratch):
    path = f"{scratch}/list"
    publish_table(spark, spark.range(3), path)
    broken = spark.range(3).selectExpr("if(id = 2, cast(raise_error('stop') as bigint), id) as id")
    try:
        publish_table(spark, broken, path)
    except Exception as stopped:
        assert "stop" in str(stopped)
    assert read_published(spark, path).count() == 3
    publish_table(spark, spark.range(5), path)
    assert read_published(spark, path).count() == 5


def inspections(with_skill):
    chance = random.Random(4)
    rows = []
    for camis in range(150):
        usual = chance.choice("AABC")
        for k in range(8):
            grade = usual if with_skill and chance.random() < 0.9 else chance.choice("ABC")
            rows.append(row(camis, day("2017-01-01") + dt.timedelta(days=100 * k + chance.randrange(60)), grade=grade))
    return rows


def test_forecast_learns_where_there_is_something_to_learn(spark, scratch):
    raw = spark.createDataFrame(inspections(True) + [row(999, day("2017-01-01"))], RAW)
    path = forecast.train_forecast(spark, raw, f"{scratch}/model")
    losses = {r[0]: r[1] for r in spark.read.parquet(f"{path}/trials").collect()}
    inputs = history.with_history(history.graded_dates(raw), raw).select(*history.HISTORY_COLUMNS).schema
    model = load_model(spark, current_version(spark, f"{scratch}/model"), inputs)
    assert losses[model.name] == min(losses.values()) < losses["grade shares"] - 0.1
    found = forecast.forecast_grades(model, raw).collect()
    assert len(found) == 151 and len({r["CAMIS"] for r in found}) == 151
    for r in found:
        assert math.isclose(sum(r["SCORES"]), 1, abs_tol=1e-6)
        assert r["PREDICTED_GRADE"] == "ABC"[r["SCORES"].index(max(r["SCORES"]))]
    assert sum(r["PREDICTED_GRADE"] == r["LAST_GRADE"] for r in found) > 120
    shuffled = raw.repartition(7, "score", "inspection_date")
    again = load_model(spark, forecast.train_forecast(spark, shuffled, f"{scratch}/again"), inputs)
    assert again.metadata() == model.metadata()


def test_steps_are_counted_before_they_meet_in_one_task(spark, capsys):
    raw = spark.createDataFrame(inspections(False), RAW)
    counted = count_steps(history.with_history(history.graded_dates(raw), raw), F.lit(False))
    counted.explain()
    plan = capsys.readouterr().out
    assert "Coalesce" not in plan
    assert plan.index("Exchange SinglePartition") < plan.index("HashAggregate")
    assert counted.rdd.getNumPartitions() == 1 and counted.agg(F.sum("n")).first()[0] == history.graded_dates(raw).count()


def test_forecast_without_rows_or_with_a_single_date(spark, scratch):
    for k, rows in enumerate(([row(1, day("2019-01-01"))], [row(1, day("2019-01-01"), grade="B")])):
        raw = spark.createDataFrame(rows, RAW)
        path = forecast.train_forecast(spark, raw, f"{scratch}/{k}")
        inputs = history.with_history(history.graded_dates(raw), raw).select(*history.HISTORY_COLUMNS).schema
        scores = forecast.forecast_grades(load_model(spark, path, inputs), raw).first()["SCORES"]
        assert [round(x, 3) for x in scores] == ([0.333] * 3 if k == 0 else [0, 1, 0])

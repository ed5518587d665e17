"""Violations that may be spreading: the same code cited shortly before, close by."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.columns import inspection_day

EARTH_RADIUS = 6_371_000.0
#: Pairs of citations that a task compares at a time, about.
PAIRS_AT_ONCE = 1_000_000


def nearby_citations(raw: DataFrame, metres: float = 500.0, days: int = 90) -> DataFrame:
    """Each establishment's citations that others within ``metres`` had 1 to ``days`` days before.

    Places become points in space, which has neither poles nor a date line. Citations of one
    code are sorted into cubes and periods eight times as wide as what a citation reaches, and
    those near a border are copied across it. Each is then counted where it lies, so the pairs,
    whose number grows with the square of the citations, are never rows.
    """
    placed = "latitude between -90 and 90 and longitude between -180 and 180 and latitude <> 0 and longitude <> 0"
    cases = raw.where(placed).where("violation_code is not null").select(
        F.col("camis").alias("CAMIS"), F.col("violation_code").alias("VIOLATION_CODE"),
        F.unix_date(inspection_day("inspection_date")).alias("day"), "latitude", "longitude",
    ).where("day is not null and CAMIS is not null")
    case = ["CAMIS", "VIOLATION_CODE", "day"]
    cases = cases.repartition(*case).distinct().withColumn("places", F.count("*").over(Window.partitionBy(*case)))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cases = cases.select(
        *case, (F.col("places") > 1).alias("moved"), "latitude", "longitude", (F.cos(lat) * F.cos(lon) * EARTH_RADIUS).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS).alias("y"), (F.sin(lat) * EARTH_RADIUS).alias("z"),
    )

    def cell(value: Column, width: float) -> Column:
        return F.floor(value / width)

    def touched(first: Column, last: Column, width: float) -> Column:
        return F.explode(F.array_distinct(F.array(cell(first, width), cell(last, width))))

    dealt = cases.withColumn("period", touched(F.col("day"), F.col("day") + days, 8 * days))
    own = F.col("period") == cell(F.col("day"), 8 * days)
    for c in "xyz":
        # Others lie on the surface too, so they are nearer along an axis that points out of it.
        # The last term is how far the surface bends away.
        flat = F.sqrt(F.greatest(1 - F.pow(F.col(c) / EARTH_RADIUS, F.lit(2)), F.lit(0.0)))
        reach = metres * flat + metres**2 / (2 * EARTH_RADIUS)
        dealt = dealt.withColumn(f"cell_{c}", touched(F.col(c) - reach, F.col(c) + reach, 16 * metres))
        own = own & (F.col(f"cell_{c}") == cell(F.col(c), 16 * metres))
    # Two coordinates say as much as three, and each row is sent several times.
    dealt = dealt.withColumn("own", own).drop("x", "y", "z")

    found = dealt.groupBy("VIOLATION_CODE", "period", "cell_x", "cell_y", "cell_z").applyInArrow(
        lambda block: count_earlier(block, metres, days),
        "CAMIS long, VIOLATION_CODE string, day int, other long, others long, before int",
    )
    # An establishment with several places on one date may meet another at more than one of them.
    found = found.repartition(*case).groupBy(*case, "other").agg(F.max("others").alias("others"), F.max("before").alias("before"))
    found = found.groupBy(*case).agg(F.sum("others").alias("others"), F.max("before").alias("before"))
    return found.select(
        "CAMIS", "VIOLATION_CODE", F.date_from_unix_date("day").alias("INSPECTION_DATE"),
        F.col("others").alias("NEARBY_ESTABLISHMENTS"), F.date_from_unix_date("before").alias("LATEST_NEARBY_DATE"),
    )


def count_earlier(block: pa.Table, metres: float, days: int) -> pa.Table:
    """How many others a block's ``own`` citations follow, and the latest date among them.

    A citation that ``moved`` gets a row for each ``other`` instead. The straight distance of
    two points grows with the one along the surface, so it decides exactly.
    """
    camis, day, own, moved = (block[c].to_numpy() for c in ("CAMIS", "day", "own", "moved"))
    lat, lon = (np.radians(block[c].to_numpy()) for c in ("latitude", "longitude"))
    points = EARTH_RADIUS * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    day = day.astype(np.int64)
    straight = 2 * EARTH_RADIUS * math.sin(min(metres / (2 * EARTH_RADIUS), math.pi / 2))

    # Cubes as wide as a ball of the distance: it touches its first one and the next in each
    # direction. In a cube, citations are in the order of their days.
    first = np.floor((points - metres) / (2 * metres)).astype(np.int64)
    lowest = first.min(1, keepdims=True)
    first -= lowest
    size = first.max(1) + 2
    begin = day.min() - days
    length = day.max() - begin + 1

    def moment(cube: np.ndarray, at: np.ndarray) -> np.ndarray:
        return ((cube[0] * size[1] + cube[1]) * size[2] + cube[2]) * length + at - begin

    moments = moment(np.clip(np.floor(points / (2 * metres)).astype(np.int64) - lowest, 0, size[:, None] - 1), day)
    order = np.argsort(moments, kind="stable")
    moments = moments[order]
    asking = np.flatnonzero(own)
    since, until = [], []
    for corner in product((0, 1), repeat=3):
        cube = first[:, asking] + np.array(corner)[:, None]
        since.append(np.searchsorted(moments, moment(cube, day[asking] - days)))
        until.append(np.searchsorted(moments, moment(cube, day[asking])))
    since, until = np.stack(since, 1), np.stack(until, 1)
    lengths = until - since
    step = np.cumsum(lengths.sum(1)) // PAIRS_AT_ONCE
    cuts = [*np.flatnonzero(np.append(True, step[1:] != step[:-1])).tolist(), len(asking)] if len(asking) else []

    rows, others, counts, latest = ([np.zeros(0, np.int64)] for _ in range(4))
    for a, b in zip(cuts, cuts[1:]):
        n = lengths[a:b].ravel()
        at = order[np.repeat(since[a:b].ravel() - np.cumsum(n) + n, n) + np.arange(n.sum())]
        asker = np.repeat(np.repeat(asking[a:b], 8), n)
        near = ((points[:, at] - points[:, asker]) ** 2).sum(0) <= straight * straight
        near &= camis[at] != camis[asker]
        at, asker = at[near], asker[near]
        by_other = np.lexsort((day[at], camis[at], asker))
        at, asker = at[by_other], asker[by_other]
        last = np.append((asker[1:] != asker[:-1]) | (camis[at][1:] != camis[at][:-1]), True)[: len(at)]
        at, asker = at[last], asker[last]
        heads = np.flatnonzero(np.append(True, (asker[1:] != asker[:-1]) | moved[asker[1:]])[: len(at)])
        rows.append(asker[heads])
        others.append(camis[at[heads]])
        counts.append(np.diff(np.append(heads, len(at))))
        latest.append(np.maximum.reduceat(day[at], heads) if len(heads) else day[:0])
    rows, others, counts, latest = map(np.concatenate, (rows, others, counts, latest))
    return pa.table({
        "CAMIS": camis[rows], "VIOLATION_CODE": block["VIOLATION_CODE"].take(pa.array(rows)), "day": day[rows].astype(np.int32),
        "other": pa.array(others, pa.int64(), mask=~moved[rows]), "others": counts, "before": latest.astype(np.int32),
    })

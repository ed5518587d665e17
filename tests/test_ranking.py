"""Positions within groups computed by ranges agree with a plain window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gradeline.operators.ranking import position_in_group


def test_positions_match_a_window(spark):
    rng = random.Random(3)
    # One hot group with most rows, a few small ones, ids with gaps.
    rows = [("hot", i * 3 + rng.randint(0, 2)) for i in range(3000)]
    rows += [(f"g{k}", rng.randint(0, 10**6) * 7 + k) for k in range(40) for _ in range(rng.randint(1, 5))]
    rows = list({(g, o): None for g, o in rows})
    df = spark.createDataFrame(rows, "g string, o long")
    got = position_in_group(df, "g", "o", "pos", range_width=100)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(map(tuple, got.select("g", "o", "pos").collect())) == sorted(map(tuple, want.collect()))

"""Values with line breaks, quotes, backslashes and edge spaces survive every kind of file.

All values are made up to be awkward.
"""

import os

import pytest

from gradeline.plans.etl import read_snapshot_rows, run_etl
from gradeline.schemas import MODEL_INPUT_DDL, SNAPSHOT_DDL, VIOLATIONS_SCHEMA
from gradeline.sources.csv_io import read_headerless_csv, read_training_csv, write_headerless_csv
from gradeline.sources.snapshots import table_folder

TYPES = [
    "Cycle\rInitial", "Cycle\nInitial", "Cycle\r\nInitial", "\r", "\n", "", " ", " edge ", 'say "hi"', '"', '""', "back\\",
    'a,b\\', '\\"', "a,b", ",", "plain", "\t", "#1", "é",
]


@pytest.mark.parametrize("first", range(len(TYPES)))
def test_any_value_can_come_first(spark, scratch, first):
    rows = [(t, "02B,04L", 1, 7, " A") for t in TYPES[first:] + TYPES[:first]] + [(None, None, None, None, None)]
    path = os.path.join(scratch, "out")
    write_headerless_csv(spark.createDataFrame(rows, SNAPSHOT_DDL).coalesce(1), path)
    assert [tuple(r) for r in read_headerless_csv(spark, path, SNAPSHOT_DDL).collect()] == rows


def test_snapshots_and_training_keep_one_row_each(spark, scratch):
    empty = {name: None for name in VIOLATIONS_SCHEMA.names}
    rows = [
        {**empty, "camis": k, "dba": "d", "inspection_date": "01/02/2020", "inspection_type": t, "violation_code": "02B",
         "critical_flag": "Y", "score": 3, "grade": "A"}
        for k, t in enumerate(TYPES)
    ]
    run_id = run_etl(spark, spark.createDataFrame(rows, VIOLATIONS_SCHEMA), scratch)
    read = read_snapshot_rows(spark, scratch, run_id)
    assert sorted(r["INSPECTIONTYPE"] for r in read.collect()) == sorted(TYPES)
    trained = read_training_csv(spark, table_folder(scratch, run_id, "Graded"), MODEL_INPUT_DDL).collect()
    assert len(trained) == len(TYPES) and {r["Label"] for r in trained} == {"A"}
    assert {"Cycle\rInitial", "Cycle\nInitial", "Cycle\r\nInitial"} <= {r["InspectionType"] for r in trained}

"""Hand-built cases: the ETL on a raw CSV, CSV sources and sinks, snapshot runs,
and metrics on a small scored table."""

import os

import pytest

from gradeline.operators import evaluation as ev
from gradeline.operators.cleaning import clean_by_dropping, clean_violations
from gradeline.plans.enrichment import enrich_snapshot_files
from gradeline.plans.etl import read_snapshot_rows, run_etl
from gradeline.schemas import MODEL_INPUT_DDL, UNGRADED_DDL
from gradeline.sources import snapshots
from gradeline.sources.csv_io import (
    read_headerless_csv,
    read_raw_violations_csv,
    read_training_csv,
    write_headerless_csv,
)
from gradeline.models.linear import LinearGradeModel

# Invented raw rows covering the cleaning and grouping edge cases.
RAW_CSV = """CAMIS,DBA,PHONE,INSPECTION DATE,INSPECTION TYPE,VIOLATION CODE,CRITICAL FLAG,SCORE,GRADE
1,ALDER,,01/05/2019,Cycle,04L,Y,12,A
1,ALDER,,01/05/2019,Cycle,02G,Y,12,A
1,ALDER,,01/05/2019,Cycle,02G,Y,12,A
1,ALDER,,01/05/2019,Cycle,10F,N,12,A
2,"BIRCH, INC",5550002,01/06/2019,Cycle,10F,N,12,A
3,CEDAR,5550003,02/01/2019,Recheck,06C,Y,20,B
4,CEDAR,5550004,02/01/2019,Recheck,06D,Y,20,B
5,DOGWOOD,5550005,02/02/2019,Cycle,08A,y,35,C
6,ELM,5550006,03/01/2019,Permit,04N,Y,18,Z
7,FIR,5550007,03/02/2019,Permit,09B,N,5,a
8,GUM,5550008,03/03/2019,Cycle,02B,Y,9,
9,HAZEL,5550009,03/04/2019,Cycle,02B,,9,A
10,,5550010,03/05/2019,Cycle,02B,Y,9,A
11,JUNIPER,5550011,03/06/2019,Cycle,02B,Y,,A
"""

EXPECTED_GRADED = [
    ("Cycle", "02G,04L", 1, 12, "A"),
    ("Cycle", "10F", 0, 12, "A"),
    ("Cycle", "10F", 0, 12, "A"),
    ("Recheck", "06C,06D", 1, 20, "B"),
    ("Cycle", "08A", 0, 35, "C"),
]
EXPECTED_UNGRADED = [("Permit", "04N", 1, 18, "Z"), ("Permit", "09B", 0, 5, "a")]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


@pytest.fixture()
def raw(spark, scratch):
    path = os.path.join(scratch, "raw", "violations.csv")
    _write(path, RAW_CSV)
    return read_raw_violations_csv(spark, path)


def test_etl_edge_cases(spark, scratch, raw):
    root = os.path.join(scratch, "snapshots")
    run_id = run_etl(spark, raw, root)
    rows = read_snapshot_rows(spark, root, run_id).collect()
    graded = sorted(tuple(r)[1:] for r in rows if r["TABLE_NAME"] == "Graded")
    ungraded = sorted(tuple(r)[1:] for r in rows if r["TABLE_NAME"] == "Ungraded")
    assert graded == sorted(EXPECTED_GRADED)
    assert ungraded == sorted(EXPECTED_UNGRADED)
    # The files are headerless and complete.
    assert os.path.exists(os.path.join(root, str(run_id), "Graded", "_SUCCESS"))
    assert snapshots.select_run(spark, root) == run_id


def test_cleaning_by_selection_equals_cleaning_by_dropping(spark, raw):
    a = sorted(map(tuple, clean_violations(raw).collect()))
    b = sorted(map(tuple, clean_by_dropping(raw).collect()))
    assert a == b and len(a) == 10


def test_inferred_scan_reads_the_same_rows(spark, scratch):
    path = os.path.join(scratch, "raw", "violations.csv")
    _write(path, RAW_CSV)
    inferred = read_raw_violations_csv(spark, path, infer_schema=True)
    assert inferred.count() == 14 and "inspection_date" in inferred.columns


def test_positional_read_with_bad_fields(spark, scratch):
    folder = os.path.join(scratch, "ungraded")
    _write(os.path.join(folder, "part-0.csv"), 't,"a,b",1,oops,Z\nt,a,1\n')
    rows = read_headerless_csv(spark, folder, UNGRADED_DDL, exact=False).collect()
    assert sorted(map(tuple, rows)) == [("t", "a", 1, None, None), ("t", "a,b", 1, None, "Z")]


def test_training_read_skips_other_files_and_trims(spark, scratch):
    folder = os.path.join(scratch, "graded")
    _write(os.path.join(folder, "part-0.csv"), ' t , "a,b" , 1 , 7 , A \n')
    _write(os.path.join(folder, "_SUCCESS"), "")
    _write(os.path.join(folder, "notes.txt"), "not data\n")
    rows = read_training_csv(spark, folder, MODEL_INPUT_DDL).collect()
    assert [tuple(r) for r in rows] == [("t", "a,b", 1.0, 7.0, "A")]


def test_overwrite_replaces_and_writes_no_header(spark, scratch):
    path = os.path.join(scratch, "out")
    write_headerless_csv(spark.createDataFrame([("x", 1)], "a string, b int"), path)
    write_headerless_csv(spark.createDataFrame([("y", 2), ("z", 3)], "a string, b int"), path)
    rows = read_headerless_csv(spark, path, "a string, b int").collect()
    assert sorted(map(tuple, rows)) == [("y", 2), ("z", 3)]


def test_run_selection_and_derived_outputs(spark, scratch):
    root = os.path.join(scratch, "snap")
    table = spark.createDataFrame([("t", "02B", 1, 10, "Z")], UNGRADED_DDL)
    with pytest.raises(snapshots.NoCompleteRunError):
        snapshots.select_run(spark, root)
    snapshots.write_snapshot(spark, root, {"Graded": table, "Ungraded": table}, run_id=999)
    snapshots.write_snapshot(spark, root, {"Graded": table, "Ungraded": table}, run_id=1000)
    write_headerless_csv(table, snapshots.table_folder(root, 1001, "Graded"))
    assert snapshots.select_run(spark, root, "latest") == 1000
    assert snapshots.select_run(spark, root, "earliest") == 999
    assert snapshots.new_run_id(spark, root) > 1001
    # Enriching run 1000 twice after 999 replaces only 1000's output.
    model = LinearGradeModel("naive_bayes", ["A", "B"], ["type=t", "critical_flag", "score"], [[0, 0, 0], [1, 0, 0]], [0, 0])
    out = os.path.join(scratch, "enriched")
    enrich_snapshot_files(spark, model, root, out, run_id=999)
    first_999 = sorted(os.listdir(os.path.join(out, "999")))
    enrich_snapshot_files(spark, model, root, out)
    enrich_snapshot_files(spark, model, root, out)
    assert sorted(os.listdir(os.path.join(out, "999"))) == first_999
    got = read_headerless_csv(spark, os.path.join(out, "1000"), "a string, b string, c int, d int, p string").collect()
    assert [tuple(r) for r in got] == [("t", "02B", 1, 10, "B")]


def test_metrics_on_a_small_scored_table(spark):
    scored = spark.createDataFrame(
        [
            ("m", "A", [0.8, 0.1, 0.1], "A"),
            ("m", "A", [0.5, 0.25, 0.25], "A"),
            ("m", "A", [0.25, 0.5, 0.25], "B"),
            ("m", "B", [0.1, 0.8, 0.1], "B"),
            ("m", "C", [0.5, 0.25, 0.25], "A"),
        ],
        "model_name string, label string, scores array<float>, predicted_label string",
    )
    cells = ev.confusion_cells(scored)
    m = ev.model_metrics(cells).collect()[0]
    assert round(m["LOG_LOSS"], 6) == 0.782405
    assert round(m["MICRO_ACCURACY"], 6) == 0.6
    assert round(m["MACRO_ACCURACY"], 6) == 0.555556
    confusion = {(r["ACTUAL"], r["PREDICTED"]): r["ROWS"] for r in ev.confusion_matrix(scored).collect()}
    assert confusion == {("A", "A"): 2, ("A", "B"): 1, ("B", "B"): 1, ("C", "A"): 1}
    report = {r["LABEL"]: r for r in ev.class_report(cells).collect()}
    assert report["C"]["PRECISION"] is None or report["C"]["RECALL"] == 0.0
    assert round(report["A"]["PRECISION"], 6) == round(2 / 3, 6)
    assert report["B"]["RECALL"] == 1.0


def test_raw_value_audit_has_every_check(spark, raw):
    from gradeline.operators.analytics import raw_value_audit

    rows = {(r["COLUMN_NAME"], r["ISSUE"]): r["ROWS"] for r in raw_value_audit(raw).collect()}
    assert len(rows) == 13
    assert rows[("grade", "null")] == 1 and rows[("critical_flag", "unexpected_value")] == 1
    assert rows[("score", "negative")] == 0


def test_catalog_without_complete_run_fails_clearly(spark):
    from gradeline.sources import snapshot_lines as sl
    from gradeline.schemas import SNAPSHOT_LINES_SCHEMA

    # Invented lines: run 7 has only its Graded marker.
    lines = spark.createDataFrame(
        [(7, "Graded", "_SUCCESS", None, None), (7, "Graded", "part-0.csv", 1, "t,02B,1,9,A")],
        SNAPSHOT_LINES_SCHEMA,
    )
    with pytest.raises(snapshots.NoCompleteRunError, match="no complete snapshot run"):
        sl.select_run(lines, "latest")
    row = sl.run_catalog(lines).collect()[0]
    assert row["GRADED_DONE"] and not row["UNGRADED_DONE"] and not row["COMPLETE"]
    assert not row["IS_LATEST"] and not row["IS_EARLIEST"]

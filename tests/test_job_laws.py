"""Laws of the enrichment job, the backfill, the enrichment stream, the
quarantines and the approximate reports."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from gradeline.models.persistence import load_model
from gradeline.plans import enrichment, inspections, snapshots, training
from gradeline.sources import snapshot_lines as sl
from gradeline.sources.tables import read_snapshot_lines, read_violations, stream_table
from gradeline.streaming import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model_dir(spark):
    """The model the training job saves for the folder (trained here if absent)."""
    root = data_dir("sf0.01")
    enrichment.trained_model(spark, root)
    return root, training.model_path(spark, root)


def test_enrichment_job_laws(spark, model_dir):
    root, _ = model_dir
    out = enrichment.enrichment_job(spark, root)
    parsed = snapshots.parse_ungraded_lines(spark, root)
    assert out.count() == parsed.count()
    rows = out.collect()
    for r in rows:
        inputs = (r["INSPECTIONTYPE"], r["CODES"], r["CRITICALFLAG"], r["INSPECTIONSCORE"])
        if any(v is None for v in inputs):
            assert r["PREDICTEDGRADE"] is None
        else:
            assert r["PREDICTEDGRADE"] in ("A", "B", "C")
    # Equal inputs get equal predictions, whatever the partitioning.
    again = enrichment.enrich(load_model(spark, model_dir[1]), parsed.repartition(7), keep=list(parsed.columns))
    pairs = again.select("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "INSPECTIONSCORE", "PREDICTEDGRADE").distinct()
    keys = pairs.groupBy("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "INSPECTIONSCORE").count()
    assert keys.where("count > 1").count() == 0
    assert sorted(map(tuple, out.collect())) == sorted(
        map(tuple, again.select(*enrichment.ENRICHED_COLUMNS).collect())
    )


def test_backfill_laws(spark, model_dir, scratch):
    root, path = model_dir
    model = load_model(spark, path)
    lines = read_snapshot_lines(spark, root)
    out = os.path.join(scratch, "backfill")
    first = enrichment.backfill(spark, model, lines, out)
    complete = sorted(r["run_id"] for r in sl.complete_runs(lines).collect())
    assert first == complete
    assert enrichment.backfill(spark, model, lines, out) == []
    written = spark.read.csv(out).withColumnRenamed("RUN_ID", "run")
    assert sorted(r["run"] for r in written.select("run").distinct().collect()) == complete
    # The rows of one run equal the enrichment of that run alone.
    run = complete[0]
    alone = enrichment.enrich(model, sl.parse_ungraded(lines, run), keep=enrichment.ENRICHED_COLUMNS[:-1])
    from gradeline.sources.csv_io import read_headerless_csv

    stored = read_headerless_csv(spark, os.path.join(out, f"RUN_ID={run}"), enrichment.ENRICHED_DDL)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, alone.collect()))


def test_enrichment_stream_laws(spark, model_dir, scratch):
    root, path = model_dir
    model = load_model(spark, path)
    job = jobs.start_enrichment_stream(stream_table(spark, root, "violations"), model, os.path.join(scratch, "s"))
    job.wait()
    got = job.result(spark)
    batch = inspections.inspection_code_sets(spark, root).where(~F.col("GRADE").isin("A", "B", "C"))
    keys = ["DBA", "INSPECTIONDATE", "INSPECTIONTYPE", "CRITICALFLAG", "SCORE", "GRADE"]
    assert sorted(map(tuple, got.select(*keys, "CODES").collect())) == sorted(
        map(tuple, batch.select(*keys, "CODES").collect())
    )
    expected = model.transform(
        batch, cols=("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE"), prediction="P", scores="_s"
    ).select(*keys, "P")
    joined = got.join(expected, keys)
    assert joined.where(~F.col("P").eqNullSafe(F.col("PREDICTEDGRADE"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantines_partition_the_input(spark, folder):
    root = data_dir(folder)
    raw = read_violations(spark, root).count()
    clean = inspections.clean_violations(spark, root).count()
    removed = inspections.null_row_quarantine(spark, root)
    assert clean + removed.count() == raw
    assert removed.where(F.size("NULL_COLUMNS") == 0).count() == 0
    reasons = snapshots.snapshot_line_quarantine(spark, root)
    assert set(r["REASON"] for r in reasons.select("REASON").distinct().collect()) <= {
        "empty", "unclosed_quote", "field_count", "bad_integer", "bad_grade"
    }


def _duck(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW violations AS SELECT * FROM read_parquet('{root}/violations.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reports_are_within_bounds(spark, folder):
    root = data_dir(folder)
    exact = dict(_duck(root, "SELECT dba, count(DISTINCT camis) FROM violations GROUP BY dba"))
    got = {r["DBA"]: r["ESTABLISHMENTS"] for r in inspections.approx_establishments_per_name(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    day = inspections.DAY_SQL.format(c="inspection_date")
    months = dict(
        _duck(
            root,
            f"SELECT CAST(date_trunc('month', {day}) AS DATE) m, "
            f"count(DISTINCT struct_pack(c := camis, d := {day}, t := inspection_type)) "
            f"FROM violations WHERE {day} IS NOT NULL GROUP BY 1",
        )
    )
    got = {r["MONTH"]: r["INSPECTIONS"] for r in inspections.approx_inspections_per_month(spark, root).collect()}
    assert set(got) == set(months)
    assert all(abs(got[k] - months[k]) <= 0.05 * months[k] for k in months)

    scores = {}
    for grade, score in _duck(root, "SELECT grade, score FROM violations WHERE score IS NOT NULL"):
        scores.setdefault(grade, []).append(score)
    for r in inspections.approx_score_quantiles_by_grade(spark, root).collect():
        values = sorted(scores[r["GRADE"]])
        n = len(values)
        assert r["N_ROWS"] == n
        for q, v in ((0.5, r["P50"]), (0.9, r["P90"]), (0.99, r["P99"])):
            below = sum(1 for x in values if x < v)
            not_above = sum(1 for x in values if x <= v)
            assert v in values
            # Positions are whole numbers, so allow at least one position of slack.
            slack = max(0.01 * n, 1.0)
            assert below + 1 - slack <= q * n <= not_above + slack


def test_enrichment_grade_drift(spark, model_dir):
    root, _ = model_dir
    rows = enrichment.enrichment_grade_drift(spark, root).collect()
    lines = read_snapshot_lines(spark, root)
    runs = sorted(r["run_id"] for r in sl.complete_runs(lines).collect())
    assert sorted({r["RUN_ID"] for r in rows}) == runs
    for run in runs:
        mine = [r for r in rows if r["RUN_ID"] == run]
        assert abs(sum(r["SHARE"] for r in mine) - 1.0) < 1e-9
        assert sum(r["ROWS"] for r in mine) == sl.parse_ungraded(lines, run).count()
        for r in mine:
            if run == runs[0]:
                assert r["PREVIOUS_SHARE"] is None and r["SHARE_CHANGE"] is None
            else:
                assert abs(r["SHARE_CHANGE"] - (r["SHARE"] - r["PREVIOUS_SHARE"])) < 1e-12


def test_grouping_ignores_order_and_partitioning(spark):
    from gradeline.operators import cleaning, grouping

    raw = read_violations(spark, data_dir("odd"))
    a = grouping.inspection_code_sets(cleaning.clean_violations(raw))
    b = grouping.inspection_code_sets(cleaning.clean_violations(raw.repartition(13).orderBy(F.rand(5))))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_no_test_row_reaches_fitting(spark, scratch):
    import hashlib

    from gradeline.models import features as fe
    from gradeline.plans.snapshots import parse_graded_lines

    # Invented rows with a type and codes seen nowhere else, kept only if their
    # stable hash sends them to the test side.
    injected = []
    i = 0
    while len(injected) < 3:
        row = (f"Invented / Type {i}", f"Q{i}X", 0.0, 5.0, "A")
        text = f"42|{row[0]}|{row[1]}|0|5"
        if int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 10000 < 2000:
            injected.append(("invented.csv", i, *row))
        i += 1
    real = fe.training_rows(parse_graded_lines(spark, data_dir("sf0.01")))
    rows = real.unionByName(spark.createDataFrame(injected, real.schema))
    out = training.train_from_rows(
        spark, rows, os.path.join(scratch, "m"),
        candidates=[("naive_bayes", {"smoothing": 1.0}), ("logistic_regression", {"l2": 0.005})],
    )
    assert out["N_TEST"] == training.split_rows(spark, data_dir("sf0.01")).where("IS_TEST").count() + 3
    model = load_model(spark, out["model_path"])
    names = set(getattr(model, "features", None) or model.vocabulary)
    for _, _, type_, code, *_ in injected:
        assert f"type={type_}" not in names and f"code={code}" not in names

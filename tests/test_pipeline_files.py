"""The three jobs in sequence over files: raw violations to a snapshot store,
training on its earliest complete Graded folder, enrichment of its latest
Ungraded folder under the same run id."""

import os

from gradeline.models.persistence import load_model
from gradeline.plans.enrichment import ENRICHED_COLUMNS, ENRICHED_DDL, enrich_snapshot_files, file_pipeline_job
from gradeline.plans.etl import build_snapshot_tables, run_etl
from gradeline.plans.training import train_from_snapshot_files
from gradeline.schemas import UNGRADED_DDL
from gradeline.sources.csv_io import read_headerless_csv
from gradeline.sources.snapshots import read_snapshot_table, select_run
from gradeline.sources.tables import read_violations
from tests.conftest import data_dir


def test_jobs_in_sequence(spark, scratch):
    store = os.path.join(scratch, "snapshots")
    first = run_etl(spark, read_violations(spark, data_dir("sf0.001")), store)
    second = run_etl(spark, read_violations(spark, data_dir("sf0.01")), store)
    assert second > first and select_run(spark, store, "earliest") == first

    model_path = os.path.join(scratch, "model")
    out = train_from_snapshot_files(spark, store, model_path, max_trials=2)
    assert out["N_TRAIN"] > 0 and out["N_TEST"] > 0

    model = load_model(spark, model_path)
    enriched = os.path.join(scratch, "enriched")
    run = enrich_snapshot_files(spark, model, store, enriched)
    assert run == second
    rows = read_headerless_csv(spark, os.path.join(enriched, str(run)), ENRICHED_DDL)
    source = read_snapshot_table(spark, store, run, "Ungraded", UNGRADED_DDL)
    assert rows.count() == source.count()
    assert rows.where("PREDICTEDGRADE IS NULL").count() == 0


def test_file_pipeline_predicts_every_ungraded_row(spark):
    root = data_dir("sf0.001")
    rows = file_pipeline_job(spark, root).select(*ENRICHED_COLUMNS[:-1], "PREDICTEDGRADE")
    _, _, ungraded = build_snapshot_tables(read_violations(spark, root))
    expected = ungraded.select("INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE")
    assert sorted(tuple(r)[:-1] for r in rows.collect()) == sorted(map(tuple, expected.collect()))
    assert rows.where("PREDICTEDGRADE IS NULL").count() == 0

"""Streaming jobs: final content equals the batch result, also when input
arrives in pieces, out of order, repeated, or across a stop and restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from gradeline.sources.tables import stream_table
from gradeline.streaming import jobs
from gradeline.plans import evaluation
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

FINAL_CASES = [
    ("etl_stream_job", jobs.etl_stream_job, jobs.ETL_STREAM_JOB_SQL),
    ("stream_daily_citations", jobs.stream_daily_citations, jobs.STREAM_DAILY_CITATIONS_SQL),
    ("stream_publication_lag", jobs.stream_publication_lag, jobs.STREAM_PUBLICATION_LAG_SQL),
    ("stream_latest_citation_upsert", jobs.stream_latest_citation_upsert, jobs.STREAM_LATEST_CITATION_UPSERT_SQL),
    ("stream_best_trial", jobs.stream_best_trial, evaluation.BEST_TRIAL_SQL),
    ("stream_snapshot_ingest", jobs.stream_snapshot_ingest, jobs.STREAM_SNAPSHOT_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", FINAL_CASES, ids=[c[0] for c in FINAL_CASES])
def test_final_content_matches_batch(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_matches_sql(query(spark, root), root, sql)


def _land_pieces(source_root, table, landing, pieces, order="sorted", sort_by=None):
    """Split a table into parquet files in a landing folder, in a chosen order."""
    data = pq.read_table(os.path.join(source_root, f"{table}.parquet"))
    if sort_by:
        data = data.sort_by(sort_by)
    n = data.num_rows
    step = (n + pieces - 1) // pieces
    chunks = [data.slice(i * step, step) for i in range(pieces)]
    if order == "reversed":
        chunks = chunks[::-1]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(landing, f"{table}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stage(paths, landing, start, stop):
    for p in paths[start:stop]:
        shutil.copy(p, landing)


def test_etl_stream_restart_and_repeats(spark, scratch):
    root = data_dir("sf0.01")
    pieces_dir = os.path.join(scratch, "pieces")
    landing = os.path.join(scratch, "landing")
    os.makedirs(pieces_dir)
    os.makedirs(landing)
    paths = _land_pieces(root, "violations", pieces_dir, 6, sort_by="record_date")
    out = os.path.join(scratch, "out")
    # First run sees half the feed, in two micro-batches.
    _stage(paths, landing, 0, 3)
    jobs.start_etl_stream(stream_table(spark, landing, "violations", 1), out).wait()
    # Restart from the checkpoint with the rest, plus one piece delivered a second time.
    _stage(paths, landing, 3, 6)
    shutil.copy(paths[1], os.path.join(landing, "violations-again.parquet"))
    job = jobs.start_etl_stream(stream_table(spark, landing, "violations", 2), out)
    job.wait()
    assert_matches_sql(job.result(spark), root, jobs.ETL_STREAM_JOB_SQL)


def test_etl_stream_keeps_no_state_and_merges_bases(spark, scratch):
    columns = "dba string, inspection_date string, inspection_type string, violation_code string, critical_flag string, score int, grade string"
    row = lambda name, code: (name, "01/02/2020", "Cycle", code, "Y", 3, "A")
    table = jobs.InspectionTable(os.path.join(scratch, "t"))
    table.code_sets.compact_every = 2
    batches = [[row("x", "04L")], [row("x", "02B"), row("y", "02B")], [row("x", "04L"), row("x", "10F")], [row("y", "01A")], [], [row("x", "02B")]]
    for batch_id, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, columns), batch_id)
    assert os.path.exists(os.path.join(scratch, "t", "base", "v=4", "_SUCCESS"))
    assert {r["DBA"]: r["CODES"] for r in table.current(spark).collect()} == {"x": "02B,04L,10F", "y": "01A,02B"}
    feed = stream_table(spark, data_dir("sf0.001"), "violations")
    job = jobs.start_etl_stream(feed, os.path.join(scratch, "s"))
    job.wait()
    assert job.query.lastProgress.stateOperators == []


def test_streams_read_only_their_own_table(spark, scratch):
    for name in ("violations.parquet", "violations-2.parquet", "violations_old.parquet", "violations2.parquet"):
        shutil.copy(os.path.join(data_dir("sf0.001"), "violations.parquet"), os.path.join(scratch, name))
    counted = jobs.stream_daily_citations(spark, scratch).selectExpr("sum(ROWS)").first()[0]
    assert counted == 2 * spark.read.parquet(os.path.join(scratch, "violations.parquet")).count()


def test_snapshot_ingest_markers_arriving_last(spark, scratch):
    """Lines of a folder are withheld until its marker lands, whatever the order."""
    root = data_dir("sf0.01")
    pieces_dir = os.path.join(scratch, "pieces")
    landing = os.path.join(scratch, "landing")
    os.makedirs(pieces_dir)
    os.makedirs(landing)
    # Sorting by file name descending puts '_SUCCESS' rows first and, reversed, last.
    paths = _land_pieces(root, "snapshot_lines", pieces_dir, 5, order="reversed", sort_by="file_name")
    out = os.path.join(scratch, "out")
    _stage(paths, landing, 0, 2)
    job = jobs.start_snapshot_ingest(stream_table(spark, landing, "snapshot_lines", 1), out)
    job.wait()
    _stage(paths, landing, 2, 5)
    job = jobs.start_snapshot_ingest(stream_table(spark, landing, "snapshot_lines", 1), out)
    job.wait()
    assert_matches_sql(job.result(spark), root, jobs.STREAM_SNAPSHOT_INGEST_SQL)


def test_best_trial_stream_out_of_order(spark, scratch):
    root = data_dir("sf0.01")
    pieces_dir = os.path.join(scratch, "pieces")
    landing = os.path.join(scratch, "landing")
    os.makedirs(pieces_dir)
    os.makedirs(landing)
    paths = _land_pieces(root, "search_log", pieces_dir, 4, order="reversed", sort_by="log_id")
    _stage(paths, landing, 0, 4)
    job = jobs.start_best_trial(stream_table(spark, landing, "search_log", 1), os.path.join(scratch, "out"))
    job.wait()
    assert_matches_sql(job.result(spark), root, evaluation.BEST_TRIAL_SQL)


def test_latest_citation_reverse_arrival(spark, scratch):
    root = data_dir("odd")
    pieces_dir = os.path.join(scratch, "pieces")
    landing = os.path.join(scratch, "landing")
    os.makedirs(pieces_dir)
    os.makedirs(landing)
    paths = _land_pieces(root, "violations", pieces_dir, 3, order="reversed", sort_by="record_date")
    _stage(paths, landing, 0, 3)
    job = jobs.start_latest_citation(stream_table(spark, landing, "violations", 1), os.path.join(scratch, "out"))
    job.wait()
    assert_matches_sql(job.result(spark), root, jobs.STREAM_LATEST_CITATION_UPSERT_SQL)


def test_changelog_compaction_keeps_the_current_table(spark, scratch):
    from gradeline.streaming.changelog import ChangeLog
    from gradeline.schemas import simple_schema

    schema = simple_schema("k string, v bigint")
    log = ChangeLog(os.path.join(scratch, "t"), ["k"], schema, compact_every=2)
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]):
        log.write_batch(spark.createDataFrame(rows, schema), batch_id)
    assert os.path.exists(os.path.join(scratch, "t", "base", "v=4", "_SUCCESS"))
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 5), ("b", 4), ("c", 3)]
    # Replaying the last batch changes nothing.
    log.write_batch(spark.createDataFrame([("a", 5)], schema), 4)
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 5), ("b", 4), ("c", 3)]


def test_daily_citations_restart(spark, scratch):
    root = data_dir("odd")
    pieces_dir = os.path.join(scratch, "pieces")
    landing = os.path.join(scratch, "landing")
    os.makedirs(pieces_dir)
    os.makedirs(landing)
    paths = _land_pieces(root, "violations", pieces_dir, 4, sort_by="record_date")
    out = os.path.join(scratch, "out")
    _stage(paths, landing, 0, 2)
    jobs.start_daily_citations(stream_table(spark, landing, "violations", 1), out).wait()
    _stage(paths, landing, 2, 4)
    job = jobs.start_daily_citations(stream_table(spark, landing, "violations", 1), out)
    job.wait()
    assert_matches_sql(job.result(spark), root, jobs.STREAM_DAILY_CITATIONS_SQL)


def test_stream_reads_part_files_of_a_table_folder(spark, scratch):
    source = os.path.join(data_dir("sf0.001"), "violations.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(os.path.join(scratch, "violations.parquet"))
    from_folder, from_file = (jobs.stream_daily_citations(spark, root) for root in (scratch, data_dir("sf0.001")))
    assert from_file.count() > 0
    assert set(map(tuple, from_folder.collect())) == set(map(tuple, from_file.collect()))

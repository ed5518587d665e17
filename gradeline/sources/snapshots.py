"""Versioned snapshot folders.

A snapshot run publishes several tables at once under one numeric run id:
``<root>/<run_id>/<table>/part-*.csv``. A table folder is complete once its
``_SUCCESS`` marker exists (Spark's committer writes it after the last task
commits), and readers choose only among runs whose tables are all complete,
so a half-written run is never picked. Earlier runs are
kept; derived outputs (such as predictions) are written under the run id of
their input, so a rerun replaces only that run.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from gradeline.session import list_dir, path_exists, write_text
from gradeline.sources.csv_io import read_headerless_csv, write_headerless_csv

SUCCESS_MARKER = "_SUCCESS"


class NoCompleteRunError(RuntimeError):
    """Raised when a snapshot root holds no complete run."""


def _mark_complete(spark: SparkSession, folder: str) -> None:
    marker = f"{folder}/{SUCCESS_MARKER}"
    if not path_exists(spark, marker):
        write_text(spark, marker, "")


def new_run_id(spark: SparkSession, root: str) -> int:
    """UTC epoch seconds now, or one more than the newest existing run, whichever is larger."""
    existing = [int(n) for n in list_dir(spark, root) if n.isdigit()]
    return max(int(time.time()), (max(existing) + 1) if existing else 0)


def table_folder(root: str, run_id: int, table: str) -> str:
    return f"{root.rstrip('/')}/{run_id}/{table}"


def write_snapshot(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    run_id: int | None = None,
) -> int:
    """Publish ``tables`` as one run and return its id.

    Each table is written as headerless CSV; the run counts as complete only
    once every table folder carries its completion marker.
    """
    run_id = new_run_id(spark, root) if run_id is None else int(run_id)
    for name, df in tables.items():
        folder = table_folder(root, run_id, name)
        write_headerless_csv(df, folder)
        _mark_complete(spark, folder)
    return run_id


def run_catalog(spark: SparkSession, root: str, tables: tuple[str, ...] = ("Graded", "Ungraded")) -> list[dict]:
    """Runs found under ``root`` with the completeness of each table folder.

    Only folder names and markers are read (driver-side metadata calls, one
    per run and table); no data file is opened.
    """
    runs = []
    for name in list_dir(spark, root):
        if not name.isdigit():
            continue
        run_id = int(name)
        done = {t: path_exists(spark, f"{table_folder(root, run_id, t)}/{SUCCESS_MARKER}") for t in tables}
        runs.append({"run_id": run_id, "done": done, "complete": all(done.values())})
    return sorted(runs, key=lambda r: r["run_id"])


def select_run(spark: SparkSession, root: str, which: str = "latest", run_id: int | None = None) -> int:
    """The latest or earliest complete run (run ids compare as numbers), or an explicit one."""
    complete = [r["run_id"] for r in run_catalog(spark, root) if r["complete"]]
    if run_id is not None:
        if int(run_id) not in complete:
            raise NoCompleteRunError(f"run {run_id} under {root} is not complete")
        return int(run_id)
    if not complete:
        raise NoCompleteRunError(f"no complete snapshot run under {root}")
    if which == "latest":
        return max(complete)
    if which == "earliest":
        return min(complete)
    raise ValueError(f"unknown run choice {which!r}; use 'latest' or 'earliest'")


def read_snapshot_table(
    spark: SparkSession, root: str, run_id: int, table: str, ddl: str, file_glob: str = "*csv"
) -> DataFrame:
    """One table of one run, read by position against ``ddl``."""
    return read_headerless_csv(spark, table_folder(root, run_id, table), ddl, file_glob=file_glob)


def write_derived(df: DataFrame, out_root: str, run_id: int) -> str:
    """Write a result derived from run ``run_id`` under the same id, replacing only that run."""
    path = f"{out_root.rstrip('/')}/{run_id}"
    write_headerless_csv(df, path, mode="overwrite")
    return path

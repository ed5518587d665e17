"""Run array functions over the text column of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gradeline.llm.words import runs, texts_of
from gradeline.session import new_work_dir

#: Up to so many rows of an id and a few numbers (some 50 MB) are sent to every executor.
MAX_SENT_ROWS = 1_000_000
#: Bytes of text, about, that a worker computes on and sends back at a time.
MAPPED_BYTES = 1 << 19


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` (a stored table of ids), to be broadcast in a join if they are few enough, else shuffled."""
    return F.broadcast(rows) if rows.count() <= MAX_SENT_ROWS else rows


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that do not share a name (in any case) with ``names``."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def map_texts(
    df: DataFrame,
    text_column: str,
    added: StructType,
    compute: Callable[[pa.Array], dict],
    carry: list[str] | None = None,
) -> DataFrame:
    """``df`` with columns computed from whole texts.

    ``compute`` gets a run of texts (nulls as empty texts) and returns an array for
    each added column. ``text_column`` may be a field of a struct column (``row.text``).
    ``carry`` names the columns to keep (all by default); a kept column with the name of
    an added one gives way to it.
    """
    names = [f.name for f in added]
    kept = [c for c in without(df, names) if carry is None or c in carry]
    types = [df.schema[c].dataType for c in kept]
    fields = [StructField(c, t, True) for c, t in zip(kept, types)] + [StructField(f.name, f.dataType, True) for f in added]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for first, run in runs(texts_of(batch, text_column), MAPPED_BYTES):
                found, rows = compute(run), batch.slice(first, len(run))
                old = [rows.column(rows.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*old, *(pa.array(found[n]) for n in names)], [*kept, *names])

    needed = list(dict.fromkeys([*kept, text_column.split(".")[0]]))
    return df.select(*(f"`{c}`" for c in needed)).mapInArrow(apply, StructType(fields))


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read the files, whichever executors are lost meanwhile.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

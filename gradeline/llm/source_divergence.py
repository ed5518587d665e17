"""How far the sources of each language differ in their words.

Each language has a matrix of counts: a row for each source, a column for each term. Two
sources are compared by the sum, over all terms, of a symmetric distance between their
smoothed shares of the term. Most cells are zero, and every zero of a source has the same
share, so zeros are priced by formula: for a pair of sources, ``both zero`` costs one value
times the number of such terms, and ``one zero`` needs only how often the other source has
each share. What is left are the terms that both sources use.

Those are found with a K-squared tree (K = 2): the matrix is a square of quadrants, each of
which is either empty, and then one zero bit, or split again. Two rows are compared by going
down the tree for both at once, leaving every quadrant that is empty for either. The matrix
is cut into tiles of some sources and some terms, one tree each, so that neither a large
language nor many sources meet in one task.

All arithmetic is on whole numbers. Defined results: null texts, languages and sources count
as empty ones; a source without terms is compared like any other; in a language without kept
terms every distance is 0; a repeated row is a document of its own; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeline.llm.frames import sent_if_small, stored
from gradeline.llm.words import LOWER, ragged, runs, split_words, texts_of

#: A term is a run of ASCII letters and characters beyond ASCII.
NO_TERM = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
#: Rows a task gathers before it hands on their sums, and pairs of quadrants compared at a time.
GATHER_ROWS = 1_000_000
COMPARED = 1 << 18

SHARE = 1_000_000_000


# Counting


def _text_terms(texts: pa.Array, group: np.ndarray) -> pa.Table:
    """For each group of texts and term: its occurrences and the texts that hold it."""
    words = split_words(texts, gaps=NO_TERM)
    hashes = words.hash()
    order = np.lexsort((hashes, words.text, group[words.text]))
    text, hashes = words.text[order], hashes[order]
    new_text = np.ones(len(order), bool)
    new_text[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new_text)
    n = np.diff(np.append(at, len(order)))
    word, of, hashes = order[at], group[text[at]], hashes[at]
    order = np.lexsort((hashes, of))
    new = np.ones(len(order), bool)
    new[1:] = (of[order][1:] != of[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return pa.table({"group": pa.array([], pa.int64()), "term": pa.array([], pa.string()), "n": pa.array([], pa.int64()), "docs": pa.array([], pa.int64())})
    first = word[order][at]
    lengths = words.ends[first] - words.starts[first]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    spelled = LOWER[words.data[ragged(words.starts[first], lengths)]]
    terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(spelled))
    docs = np.diff(np.append(at, len(order)))
    return pa.table({"group": of[order][at], "term": terms, "n": np.add.reduceat(n[order], at), "docs": docs})


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple, int] = {}
    held: list[pa.Table] = []

    def flush() -> Iterator[pa.RecordBatch]:
        found = pa.concat_tables(held).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        held.clear()
        names = list(groups)
        lang, source = (pa.array([g[k] for g in names], pa.string()) for k in (0, 1))
        for part in found.to_batches(max_chunksize=1 << 16):
            of = part["group"]
            yield pa.record_batch({"lang": lang.take(of), "source": source.take(of), "term": part["term"], "n": part["n_sum"], "docs": part["docs_sum"]})

    for batch in batches:
        keys = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist()))
        group = np.array([groups.setdefault(k, len(groups)) for k in keys], np.int64)
        for first, run in runs(texts_of(batch, "text")):
            held.append(_text_terms(run, group[first : first + len(run)]))
            if sum(t.num_rows for t in held) >= GATHER_ROWS:
                yield from flush()
    if held:
        yield from flush()


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``lang, source, term, n``: how often each source of a language uses each term it has.

    Only terms in at least ``min_docs`` documents of the language stay. ``lang_n`` is the
    term's count in the whole language, and ``first`` is true in one row of each term.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    whole = counted.select(
        "lang", "source", "term", "n",
        F.sum("docs").over(of_term).alias("in_docs"),
        F.sum("n").over(of_term).alias("lang_n"),
        (F.min("source").over(of_term) == F.col("source")).alias("first"),
    )
    return whole.where(F.col("in_docs") >= min_docs).drop("in_docs")


# Comparing


def _share(count: Column | str, total: Column | str, n_terms: Column | str) -> Column:
    """The smoothed share of a term in billionths, exact at any count."""
    wide = lambda c: F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c
    return F.call_function("div", (wide(count) + 2) * SHARE, wide(total) + 2 * wide(n_terms)).cast("long") + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


class QuadTree:
    """The nonzero cells of a matrix as quadrants within quadrants.

    ``bits[k]`` has four bits for each filled quadrant of level k: which quarters are filled.
    The filled quarters of all are the quadrants of the next level, in the same order.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, height: int):
        code = np.zeros(len(rows), np.int64)
        for k in range(height):
            code |= (columns >> k & 1) << 2 * k | (rows >> k & 1) << 2 * k + 1
        self.cells = np.argsort(code)
        self.bits, self.below = [], []
        inner = code[self.cells]
        while height:
            outer = np.unique(inner >> 2)
            bits = np.zeros(4 * len(outer), bool)
            bits[4 * np.searchsorted(outer, inner >> 2) + (inner & 3)] = True
            self.bits.insert(0, bits)
            self.below.insert(0, np.cumsum(bits) - 1)
            inner, height = outer, height - 1


def common_cells(a: QuadTree, b: QuadTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of cells of two trees that share a column; within one tree, each pair of different rows once."""
    open_pairs = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while open_pairs:
        level, x, y = open_pairs.pop()
        if len(x) > COMPARED:
            half = len(x) // 2
            open_pairs += [(level, x[:half], y[:half]), (level, x[half:], y[half:])]
        elif level == len(a.bits):
            keep = x != y if a is b else slice(None)
            yield a.cells[x[keep]], b.cells[y[keep]]
        else:
            next_x, next_y = [], []
            for upper, lower, column in np.ndindex(2, 2, 2):
                p, q = 4 * x + 2 * upper + column, 4 * y + 2 * lower + column
                both = a.bits[level][p] & b.bits[level][q]
                if a is b and upper > lower:
                    both &= x != y
                next_x.append(a.below[level][p[both]])
                next_y.append(b.below[level][q[both]])
            open_pairs.append((level + 1, np.concatenate(next_x), np.concatenate(next_y)))


def _compare_tile(tile: pa.Table, side: int) -> pa.Table:
    """For each pair of sources of a tile of ``side`` rows, what the terms that both use add to the sum of priced zeros."""
    lang, low, high = (tile[c][0].as_py() for c in ("lang", "low", "high"))
    rows, p, zero = (tile[c].to_numpy() for c in ("place", "p", "zero"))
    columns = pc.dictionary_encode(tile["term"].combine_chunks())
    columns = (columns.combine_chunks() if isinstance(columns, pa.ChunkedArray) else columns).indices.to_numpy().astype(np.int64)
    height = int(max(side - 1, columns.max())).bit_length()
    halves = [np.flatnonzero(rows // side == k) for k in dict.fromkeys((low, high))]
    if any(not len(half) for half in halves):
        return pa.table({"lang": pa.array([], pa.string()), **{c: pa.array([], pa.int64()) for c in ("a", "b", "common")}})
    trees = [QuadTree(rows[half] % side, columns[half], height) for half in halves]
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    sums = np.zeros((side, side), np.int64)
    met = np.zeros((side, side), bool)
    for x, y in common_cells(trees[0], trees[-1]):
        x, y = halves[0][x], halves[-1][y]
        at = rows[x] % side, rows[y] % side
        met[at] = True
        np.add.at(sums, at, distance(p[x], p[y]) - distance(p[x], zero[y]) - distance(zero[x], p[y]) + distance(zero[x], zero[y]))
    a, b = np.nonzero(met)
    found = {"a": a + low * side, "b": b + high * side, "common": sums[a, b]}
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), **found})


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 10, top_terms: int = 10, tile: tuple[int, int] = (256, 8192)) -> DataFrame:
    """Each source's distance to every other source of its language, and the terms that set it apart.

    Rows are ``lang, source, part, item, value, rank``. In part ``pair`` the item is another
    source; in part ``term`` it is a term that the source uses more than its language does,
    of which the ``top_terms`` strongest are given. ``tile`` is how many sources and, about,
    how many terms are compared in one task.
    """
    tile_sources, tile_terms = tile
    filled = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    docs = docs.select(filled("lang"), filled("source"), "text")
    cells = stored(spark, term_counts(docs, min_docs), "divergence-cells")

    of_lang = Window.partitionBy("lang")
    used = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("n_used"), F.count_if("first").alias("n_first"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").na.fill(0)
    sources = sources.select(
        "lang", "source", "total", "n_used",
        F.sum("n_first").over(of_lang).alias("n_terms"),
        F.sum("total").over(of_lang).alias("lang_total"),
        (F.row_number().over(of_lang.orderBy("source")) - 1).cast("long").alias("place"),
        F.count("*").over(of_lang).alias("n_sources"),
    )
    no_count = F.lit(0).cast("decimal(20,0)")
    sources = sources.withColumn("zero", F.when(F.col("n_terms") > 0, _share(no_count, "total", "n_terms")))
    sources = stored(spark, sources, "divergence-sources")

    shared = cells.join(sent_if_small(sources), ["lang", "source"]).withColumn("p", _share("n", "total", "n_terms"))

    # Terms that set a source apart from its language.
    apart = shared.withColumn("q", _share("lang_n", "lang_total", "n_terms")).where("p > q")
    apart = apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    strongest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = apart.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top_terms)

    # Terms that both sources of a pair use, tile by tile.
    row_tile = F.floor(F.col("place") / tile_sources)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_sources") - 1) / tile_sources)))
    tiles = shared.where("n_sources > 1").select("lang", "term", "place", "p", "zero", "n_terms", row_tile.alias("tile"), other.alias("other"))
    tiles = tiles.select(
        "lang", "term", "place", "p", "zero",
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        F.pmod(F.xxhash64("term"), F.floor(F.col("n_terms") / tile_terms) + 1).alias("column_tile"),
    )
    common = tiles.groupBy("lang", "low", "high", "column_tile").applyInArrow(lambda rows: _compare_tile(rows, tile_sources), "lang string, a long, b long, common long")
    common = common.groupBy("lang", "a", "b").agg(F.sum("common").alias("common"))
    common = common.union(common.select("lang", "b", "a", "common"))

    # One side zero: the shares of one source against the zero of every other.
    pair = sources.select("lang", F.col("place").alias("b"), F.col("source").alias("item"), F.col("zero").alias("other_zero"), F.col("n_used").alias("other_used"))
    pair = sent_if_small(stored(spark, pair, "divergence-others"))
    shares = shared.groupBy("lang", F.col("place").alias("a"), "p").count()
    one_zero = shares.join(pair, "lang").where("a != b").groupBy("lang", "a", "b").agg(F.sum(F.col("count") * _distance(F.col("p"), F.col("other_zero"))).alias("one_zero"))
    one_zero = one_zero.union(one_zero.select("lang", "b", "a", "one_zero")).groupBy("lang", "a", "b").agg(F.sum("one_zero").alias("one_zero"))

    pairs = sources.withColumnRenamed("place", "a").join(pair, "lang").where("a != b")
    pairs = pairs.join(common, ["lang", "a", "b"], "left").join(one_zero, ["lang", "a", "b"], "left")
    both_zero = (F.col("n_terms") - F.col("n_used") - F.col("other_used")) * _distance(F.col("zero"), F.col("other_zero"))
    value = sum((F.coalesce(c, F.lit(0)) for c in (F.col("common"), F.col("one_zero"), both_zero)), F.lit(0).cast("long"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    return pairs.withColumn("rank", F.row_number().over(strongest)).union(apart)


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of the ``documents`` table within each language."""
    return source_divergence(spark, spark.read.parquet(f"{root}/documents.parquet"))

"""Similarity join of documents on their word n-grams, exact for any Jaccard threshold.

Two documents link when their shingle sets overlap enough. Candidate pairs come from
keys that any two linked sets must share, made in a way that fits their size:

- Small sets enumerate subsets: linked sets of ``n`` and ``m`` shingles share at least
  ``c`` of them, so both list all their subsets of that fixed size.
- Large sets go into inverted lists. A list per single shingle would gather every
  document that quotes a common passage, so the hash range is cut into blocks, one
  more than linked sets can have differences: then some block holds the same
  shingles in both, and its content is the list's key.

The boundary between the two is the one with the least estimated cost over the sizes
that occur.

Copies with equal sets count as one node, so a group of them costs no pairs. Each node
is first compared with the document it shares most keys with, then with the nodes of its
lists that are not yet connected to it. Sketches, which bound the difference of two sets from
below, rule out most pairs; only the texts of the few pairs left are moved and checked. That
finds every component without listing the pairs within one.

Defined results: a null or empty text has no shingles and links with nothing; a text
shorter than a shingle has its whole word sequence as its one shingle; repeated rows of
one id count once; a document without an id only joins those with an equal set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from gradeline.llm.components import connected_components
from gradeline.llm.frames import map_texts, sent_if_small, stored
from gradeline.llm.words import mix, ragged, raw_bytes, runs, shingle_sets, split_words, texts_of

#: What one entry of an inverted list costs, counted in subset keys: lists of a few
#: shingles also bring together sets that do not link and must be told apart.
LIST_ENTRY_COST = 8
#: Keys that a task compares at a time, and that it packs at a time, about. These and the
#: next bound the memory of a Python worker, which it hardly gives back between steps.
KEYS_PER_BUCKET = 1_000_000
KEYS_PER_PACK = 250_000
#: List entries with sketches that one task compares at a time, and the longest list compared whole.
ROWS_PER_GROUP = 5_000
LIST_PART = 4096


@dataclass(frozen=True)
class Threshold:
    """Sets link when ``scale * |A and B| >= percent * |A or B|``."""

    percent: int = 80
    scale: int = 100

    def overlap(self, n: int, m: int) -> int:
        """The least number of common shingles of linked sets of these sizes."""
        return -(-self.percent * (n + m) // (self.percent + self.scale))

    def largest_partner(self, n: int) -> int:
        return n * self.scale // self.percent

    def differences(self, largest: int) -> int:
        """The most shingles that only one of two linked sets of at most ``largest`` can have."""
        return 2 * largest * (self.scale - self.percent) // (self.scale + self.percent)


def size_classes(largest: int) -> list[int]:
    """First sizes of the classes that share one cut into blocks."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(firsts[-1] * 8 // 5 + 1)
    return firsts


def subset_sizes(n: int, largest: int, threshold: Threshold) -> list[int]:
    """The subset sizes a set of ``n`` lists to meet all partners of at most ``largest``."""
    least = -(-n * threshold.percent // threshold.scale)
    partners = range(max(1, least), min(largest, threshold.largest_partner(n)) + 1)
    return sorted({threshold.overlap(n, m) for m in partners})


def blocks_of(firsts: list[int], k: int, threshold: Threshold) -> tuple[int, int]:
    """Differences that class ``k`` must bear, and its number of blocks; some more as some stay empty."""
    differences = threshold.differences(firsts[k + 1] - 1)
    return differences, differences + 3 + differences // 12


def choose_boundary(sizes: dict[int, int], threshold: Threshold) -> int:
    """The class from which on sets use inverted lists; ``sizes`` counts sets by class."""
    firsts = size_classes(1 << 40)
    best, choice = None, 0
    for boundary in range(0, 9):
        cost = 0
        for k, count in sizes.items():
            n = firsts[k]
            if k < boundary:
                cost += count * sum(comb(n, c) for c in subset_sizes(n, firsts[boundary] - 1, threshold))
            else:
                cost += count * blocks_of(firsts, k, threshold)[1] * LIST_ENTRY_COST
        if best is None or cost < best:
            best, choice = cost, boundary
    return choice


def set_keys(text: np.ndarray, hashes: np.ndarray, boundary: int, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """The keys of every set of a run, as (text, key) arrays; the input is sorted by text and hash."""
    if not len(text):
        return text, hashes
    begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    counts = np.diff(np.append(begins, len(text)))
    spread = mix(hashes + np.uint64(0x5851F42D4C957F2D))
    firsts = size_classes(int(threshold.largest_partner(int(counts.max()))))
    own = np.searchsorted(firsts, counts, "right") - 1
    top = np.searchsorted(firsts, counts * threshold.scale // threshold.percent, "right") - 1
    owners, keys = [], []

    largest_small = firsts[min(boundary, len(firsts) - 1)] - 1
    for n in np.unique(counts[own < boundary]).tolist():
        sets = np.flatnonzero(counts == n)
        members = spread[begins[sets][:, None] + np.arange(n)]
        whole = members.sum(1, dtype=np.uint64)
        for c in subset_sizes(n, largest_small, threshold):
            for left_out in combinations(range(n), n - c):
                part = whole - members[:, list(left_out)].sum(1, dtype=np.uint64)
                owners.append(text[begins[sets]])
                keys.append(mix(part + np.uint64(c)))

    for k in range(boundary, len(firsts) - 1):
        sets = np.flatnonzero((own <= k) & (top >= k))
        if not len(sets):
            continue
        differences, n_blocks = blocks_of(firsts, k, threshold)
        at = ragged(begins[sets], counts[sets])
        owner = np.repeat(sets, counts[sets])
        block = (hashes[at] >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (block[1:] != block[:-1])))
        salt = np.uint64(k << 40)
        owners.append(text[begins[owner[new]]])
        keys.append(mix(np.add.reduceat(spread[at], new) + block[new] + salt))
        # With too many empty blocks the common one may be empty: such sets also list
        # their first shingles, of which linked sets share one.
        filled = np.bincount(owner[new], minlength=len(begins))
        for s in sets[filled[sets] <= differences].tolist():
            n = int(counts[s])
            lead = n + 1 - -(-n * threshold.percent // threshold.scale)
            owners.append(np.full(lead, text[begins[s]]))
            keys.append(mix(hashes[begins[s] : begins[s] + lead] ^ (salt + np.uint64(1))))
    return np.concatenate(owners), np.concatenate(keys)


SETS = StructType([StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b", "size_class")] + [StructField("sketch", BinaryType())])


def sketches(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, threshold: Threshold) -> pa.Array:
    """A sketch of each set of a run: one bit for each of some classes of hashes, set if an odd number is in it.

    A shingle that only one of two sets has changes one bit, so sketches differ in no more
    bits than the sets differ in shingles. The number of classes is a power of two, some six
    times the differences that a link allows or more (see :func:`folded` for unequal ones).
    """
    widths = np.where(counts > 0, 1 << np.maximum(6, np.frexp(6.0 * threshold.differences(counts))[1].astype(np.int64)), 0)
    ends = np.cumsum(widths)
    places = (mix(~hashes) & (widths[text] - 1).astype(np.uint64)).astype(np.int64) + (ends - widths)[text]
    bits = np.packbits(np.bincount(places, minlength=int(widths.sum())) & 1 == 1)
    bounds = np.append(0, ends // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(bits)])


def folded(sketch: bytes, width: int) -> np.ndarray:
    """A sketch as it would be with only ``width`` bytes, as 64-bit numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width // 8), axis=0)


def describe_sets(docs: DataFrame, shingle: int, threshold: Threshold) -> DataFrame:
    """Each document's number of distinct shingles, a 128-bit digest of the set, and its sketch."""

    def compute(texts: pa.Array) -> dict:
        words = split_words(texts)
        text, hashes = shingle_sets(words, shingle)
        counts = np.bincount(text, minlength=words.n_texts)
        digests = []
        for salt in (0x2545F4914F6CDD1D, 0x61C8864680B583EB):
            running = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
            ends = np.cumsum(counts)
            digests.append((running[ends] - running[ends - counts]).view(np.int64))
        classes = np.searchsorted(size_classes(int(counts.max(initial=1))), counts, "right") - 1
        sketch = sketches(text, hashes, counts, threshold)
        return {"n_shingles": counts, "set_a": digests[0], "set_b": digests[1], "size_class": classes, "sketch": sketch}

    return map_texts(docs, "text", SETS, compute, ["doc_id"])


def packed(owners: np.ndarray, keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """One row for each bucket with keys; keys, owners and whether a key is known to be paired lie in it as bytes."""
    order = np.argsort(keys, kind="stable")
    owners, keys = owners[order], keys[order]
    again = np.append(False, keys[1:] == keys[:-1])
    paired = again | np.append(again[1:], False)
    route = np.where(again, mix(keys + owners.astype(np.uint64)), keys) % np.uint64(n_buckets)
    order = np.argsort(route, kind="stable")
    used, begins = np.unique(route[order], return_index=True)
    bounds = np.append(begins, len(keys))

    def cut(array: np.ndarray) -> pa.Array:
        ends = pa.py_buffer((bounds * array.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(used), [None, ends, pa.py_buffer(array[order])])

    return pa.record_batch({"bucket": used.astype(np.int64), "keys": cut(keys), "owners": cut(owners), "paired": cut(paired)})


def shared_keys(bucket: pa.Table) -> pa.Table:
    """The entries of a bucket's packs whose key occurs twice or more, or is known to be paired."""

    def join(name: str, kind: type) -> np.ndarray:
        return np.concatenate([raw_bytes(chunk)[0].view(kind) for chunk in bucket[name].chunks])

    keys = join("keys", np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    found = np.append(False, same) | np.append(same, False) | join("paired", bool)[order]
    return pa.table({"key": keys[found].view(np.int64), "doc_id": join("owners", np.int64)[order[found]]})


def key_lists(docs: DataFrame, shingle: int, boundary: int, threshold: Threshold, n_buckets: int) -> DataFrame:
    """``(key, doc_id)`` for all keys that two documents or more share.

    Keys travel packed, by bucket. Where a pack holds a key several times, one of its
    documents stands for it in the bucket; the others, known to have a partner, go to
    buckets of their own, so no group of near copies gathers in one task.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            seen: set[tuple[int, int]] = set()
            owners, keys = [], []
            for first, run in runs(texts_of(batch, "text")):
                text, hashes = shingle_sets(split_words(run), shingle)
                if not len(text):
                    continue
                begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
                digests = np.add.reduceat(mix(hashes), begins), np.add.reduceat(mix(~hashes), begins)
                fresh = np.zeros(len(run), bool)
                for t, digest in zip(text[begins].tolist(), zip(*(d.tolist() for d in digests))):
                    fresh[t] = digest not in seen
                    seen.add(digest)
                rows = fresh[text]
                owner, key = set_keys(text[rows], hashes[rows], boundary, threshold)
                owners.append(ids[first + owner])
                keys.append(key)
                if sum(map(len, keys)) >= KEYS_PER_PACK:
                    yield packed(np.concatenate(owners), np.concatenate(keys), n_buckets)
                    owners, keys = [], []
            if sum(map(len, keys)):
                yield packed(np.concatenate(owners), np.concatenate(keys), n_buckets)

    dealt = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "bucket long, keys binary, owners binary, paired binary"
    )
    return dealt.groupBy("bucket").applyInArrow(shared_keys, "key long, doc_id long")


def may_link(differ: np.ndarray, n: np.ndarray, m: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Whether sets of ``n`` and ``m`` shingles can link if they differ in ``differ`` shingles at least."""
    common = threshold.overlap(n, m)
    return (differ <= n + m - 2 * common) & (common <= np.minimum(n, m))


def promising_pairs(pairs: DataFrame, sketched: DataFrame, threshold: Threshold) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sketches leave room for a link."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())
            widths = ((x, y, min(len(x), len(y))) for x, y in both)
            differ = np.array([int(np.bitwise_count(folded(x, w) ^ folded(y, w)).sum()) for x, y, w in widths], np.int64)
            keep = pa.array(may_link(differ, batch.column(2).to_numpy(), batch.column(3).to_numpy(), threshold))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    side = lambda name: sketched.toDF(name, f"n_{name}", f"sketch_{name}")
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(check, "a long, b long")


def linked_pairs(pairs: DataFrame, docs: DataFrame, shingle: int, threshold: Threshold) -> DataFrame:
    """Those of the stored pairs ``(a, b)`` whose texts link, by counting their common shingles."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            left, right = texts_of(batch, "text_a"), texts_of(batch, "text_b")
            for first, run in runs(left):
                other = right.slice(first, len(run))
                sets = [shingle_sets(split_words(x), shingle) for x in (run, other)]
                sizes = sum(np.bincount(text, minlength=len(run)) for text, _ in sets)
                text, hashes = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                common = (text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])
                shared = np.bincount(text[1:][common], minlength=len(run))
                linked.append((shared > 0) & (threshold.scale * shared >= threshold.percent * (sizes - shared)))
            if linked:
                keep = pa.array(np.concatenate(linked))
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    def side(name: str) -> DataFrame:
        """The texts that the pairs name; no other text is shuffled."""
        named = sent_if_small(pairs.select(F.col(name).alias("doc_id")).distinct())
        texts = docs.select("doc_id", "text").join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return texts.toDF(name, f"text_{name}")

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def close_pairs(lists: DataFrame, threshold: Threshold, n_rows: int) -> DataFrame:
    """Pairs ``(a, b)`` of a list, of different components, whose sketches leave room for a link.

    Sketches are compared inside the tasks, so the many pairs of a list that cannot link
    are never rows. A list of more than ``LIST_PART`` nodes (its length is ``n``) is compared
    in parts, each part with each other one in a task of its own.
    """
    n_parts = 1 + F.floor(F.col("n") / LIST_PART)
    part = F.pmod(F.xxhash64("node"), n_parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1))
    dealt = lists.withColumn("part", part).withColumn("other", other)
    bucket = F.pmod(F.xxhash64("key"), F.lit(1 + n_rows // ROWS_PER_GROUP))
    cell = [bucket.alias("bucket"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]

    def compare(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["key"].to_numpy(), kind="stable")
        key, node, size, component, part = (rows[c].to_numpy()[order] for c in ("key", "node", "n_shingles", "component", "part"))
        sketched = rows["sketch"].combine_chunks()
        across = rows["low"][0].as_py() != rows["high"][0].as_py()
        cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])).tolist() + [len(key)]
        found = [np.zeros((0, 2), np.int64)]
        for first, last in zip(cuts, cuts[1:]):
            if component[first:last].min() == component[first:last].max():
                continue
            sketch = sketched.take(pa.array(order[first:last])).to_pylist()
            width = min(map(len, sketch))
            table = np.stack([folded(x, width) for x in sketch])
            n = size[first:last]
            for i in range(last - first - 1):
                differ = np.bitwise_count(table[i + 1 :] ^ table[i]).sum(1, dtype=np.int64)
                close = may_link(differ, n[i + 1 :], n[i], threshold)
                close &= component[first + i + 1 : last] != component[first + i]
                if across:
                    close &= part[first + i + 1 : last] != part[first + i]
                if close.any():
                    others = node[first + i + 1 : last][close]
                    found.append(np.stack([np.minimum(others, node[first + i]), np.maximum(others, node[first + i])], 1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    columns = ["key", "node", "n_shingles", "component", "part", "sketch"]
    grouped = dealt.select(*columns, *cell).groupBy("bucket", "low", "high")
    return grouped.applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle: int = 5, threshold: Threshold = Threshold(80)
) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id it is linked with."""
    sets = stored(spark, describe_sets(docs, shingle, threshold), "shingle-sets")
    by_class = sets.where("n_shingles > 0").groupBy("size_class").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s")).collect()
    boundary = choose_boundary({r.size_class: r.n for r in by_class}, threshold)
    total = sum(r.s for r in by_class)

    equal = ["set_a", "set_b", "n_shingles"]
    first = sets.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("node"))
    nodes = stored(spark, sets.join(first, equal, "left").select("doc_id", "n_shingles", "node"), "shingle-sets")

    found = key_lists(docs, shingle, boundary, threshold, 1 + total // KEYS_PER_BUCKET)
    lists = found.join(nodes.select("doc_id", "node", "n_shingles"), "doc_id").select("key", "node", "n_shingles").distinct()
    lists = stored(spark, lists, "shingle-lists")

    ids = stored(spark, lists.select(F.col("node").alias("doc_id")).distinct(), "shingle-lists")
    sketched = sets.select("doc_id", "n_shingles", "sketch").where("n_shingles > 0").join(sent_if_small(ids), "doc_id", "left_semi")
    sketched = stored(spark, sketched.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "node"), "shingle-sketches")

    leaders = lists.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    shared = lists.join(leaders, "key").where("node != leader").groupBy("node", "leader").count()
    closest = shared.groupBy("node").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader"))
    tried = stored(spark, closest.select(F.col("leader").alias("a"), F.col("node").alias("b")), "shingle-pairs")
    promising = stored(spark, promising_pairs(tried, sketched, threshold), "shingle-pairs")
    links = stored(spark, linked_pairs(promising, docs, shingle, threshold), "shingle-links")

    known = connected_components(spark, links)
    placed = lists.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Texts with much in common share many lists. Of lists with the same nodes, one is compared.
    members = [F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"members_{salt}") for salt in (1, 2)]
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), *members)
    mixed = mixed.where("low < high").groupBy("low", "high", "n", "members_1", "members_2").agg(F.min("key").alias("key"))
    mixed = stored(spark, mixed.select("key", "n"), "shingle-lists")
    open_lists = placed.join(mixed, "key").join(sketched.select("node", "sketch"), "node")
    left = close_pairs(open_lists, threshold, mixed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    left = stored(spark, left.join(tried, ["a", "b"], "left_anti"), "shingle-pairs")
    links = links.union(linked_pairs(left, docs, shingle, threshold))

    components = connected_components(spark, links)
    return nodes.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")
    )


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """Group the texts of the ``documents`` table that share 85% of their four-word shingles."""
    return near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"), 4, Threshold(85))

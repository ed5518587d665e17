"""Perplexity of documents under an n-gram model of the corpus.

The model is an interpolated modified Kneser-Ney bigram model. Spark counts it over
every training text: first the words, which become numbers by the order of their
hashes, then the word pairs. Both are stored as sorted arrays in the shared folder,
and workers memory-map them to score texts, so no model passes through the driver
and a worker only touches the pages it looks up.

A text's tokens are its words, lower-cased in A-Z, then one end token. A word that
training never saw has the probability of one more, unseen, word type.

Defined results: a null or empty text is scored for its end token alone; repeated
rows count and score as often as they occur; without training texts every token has
probability one, as the end and the unseen word share a single type.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from gradeline.llm.frames import map_texts
from gradeline.llm.shared_arrays import map_arrays, write_arrays
from gradeline.llm.words import Words, mix, runs, split_words, texts_of
from gradeline.session import list_dir, new_work_dir

END = np.int64(0x0E0D)
#: Tokens a task gathers before it hands on their counts, and word pairs in one stored shard, about.
GATHER_TOKENS = 2_000_000
SHARD_PAIRS = 1_000_000
WORDS_PER_FILE = 1 << 20


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of a run of texts, and the bounds of each text in them."""
    counts = words.counts() + 1
    bounds = np.concatenate([[0], np.cumsum(counts)])
    found = np.full(bounds[-1], END)
    inner = np.ones(bounds[-1], bool)
    inner[bounds[1:] - 1] = False
    found[inner] = words.hash().view(np.int64)
    return found, bounds


def _counted(batches: Iterator[pa.RecordBatch], keys_of, name: str) -> Iterator[pa.RecordBatch]:
    """Distinct keys of the texts with their counts, handed on every ``GATHER_TOKENS``."""
    held: list[np.ndarray] = []

    def flush():
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        for k in range(0, len(keys), 1 << 18):
            yield pa.record_batch({name: keys[k : k + (1 << 18)], "n": n[k : k + (1 << 18)]})

    for batch in batches:
        for _, run in runs(texts_of(batch, "text")):
            held.append(keys_of(split_words(run)))
            if sum(map(len, held)) >= GATHER_TOKENS:
                yield from flush()
    if held:
        yield from flush()


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What to take off counts of 1, 2 and 3 or more, from how many items have count 1 to 4."""
    found = np.array([0.5, 1.0, 1.5])
    if n1 > 0 and n2 > 0:
        y = n1 / (n1 + 2 * n2)
        below = np.array([n1, n2, n3])
        better = np.arange(1, 4) - np.arange(2, 5) * y * np.array([n2, n3, n4]) / np.maximum(below, 1)
        found = np.where((below > 0) & (better > 0) & (better < np.arange(1, 4)), better, found)
    return np.concatenate([[0.0], found])


@dataclass(frozen=True)
class WordIndex:
    """The training words: sorted hashes with counts, in files that continue each other."""

    files: tuple[str, ...]
    sizes: tuple[int, ...]
    firsts: tuple[int, ...]
    n_tokens: int

    @property
    def n_words(self) -> int:
        return sum(self.sizes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's word number (-1 if unseen) and training count."""
        asked, which = np.unique(hashes, return_inverse=True)
        numbers, counts = np.full(len(asked), -1), np.zeros(len(asked), np.int64)
        cuts = [*np.searchsorted(asked, self.firsts), len(asked)]
        before = 0
        for k, size in enumerate(self.sizes):
            a, b = cuts[k], cuts[k + 1]
            if b > a:
                known, n = map_arrays(self.files[k], ("i8", "i8"))
                at = np.minimum(np.searchsorted(known, asked[a:b]), size - 1)
                hit = known[at] == asked[a:b]
                numbers[a:b][hit] = before + at[hit]
                counts[a:b][hit] = n[at[hit]]
            before += size
        return numbers[which], counts[which]


def index_words(spark: SparkSession, texts: DataFrame, folder: str) -> WordIndex:
    """Count the words of all texts and store them in the order of their hashes."""
    count = lambda batches: _counted(batches, lambda w: tokens(w)[0], "word")
    counted = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = pa.Table.from_batches(batches, pa.schema([("word", pa.int64()), ("n", pa.int64())]))
        if rows.num_rows:
            words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
            part = TaskContext.get().partitionId()
            write_arrays(f"{folder}/part-{part}", words, n)
            yield pa.record_batch({"part": [part], "first": words[:1], "size": [len(words)], "n": [n.sum()]})

    ordered = counted.sort("word").mapInArrow(store, "part long, first long, size long, n long")
    parts = sorted(ordered.collect(), key=lambda r: r["first"])
    column = lambda name: tuple(r[name] for r in parts)
    return WordIndex(tuple(f"{folder}/part-{k}" for k in column("part")), column("size"), column("first"), sum(column("n")))


#: For each word as a context: how often it occurs, and how many words follow it once, twice, ... ; ``before`` counts the distinct words before it.
ROLES = ("total", "one", "two", "three", "four", "more", "before")


@dataclass(frozen=True)
class BigramModel:
    """A fitted model: where its arrays lie, and its few global numbers."""

    folder: str
    index: WordIndex
    n_shards: int
    filled_shards: frozenset[int]
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_pairs: int
    unseen: float

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Token counts and log10 probabilities of each text of a run."""
        found, bounds = tokens(split_words(texts))
        numbers, counts = self.index.find(found)
        contexts = np.append(self.index.n_words, numbers[:-1])
        contexts[bounds[:-1]] = self.index.n_words
        per_text = lambda values: np.add.reduceat(values, bounds[:-1])
        n_all, n_words = self.index.n_tokens, self.index.n_words
        base = np.log10((counts + 1.0) / (n_all + n_words + 1.0))
        return {
            "n_tokens": np.diff(bounds),
            "n_known": per_text((counts > 0).astype(np.int64)),
            "train_tokens": np.full(len(texts), n_all),
            "base_score": per_text(base),
            "score": per_text(np.log10(self.chance(contexts, numbers))),
        }

    def chance(self, contexts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The probability of each word after its context; -1 stands for an unseen word."""
        if not self.n_pairs:
            return np.ones(len(numbers))
        before = self._roles(numbers, ["before"])["before"]
        alone = (before - self.word_discounts[np.minimum(before, 3)]) / self.n_pairs + self.unseen
        roles = self._roles(contexts, ["total", "one", "two", "three", "four", "more"])
        total = np.maximum(roles["total"], 1)
        several = roles["three"] + roles["four"] + roles["more"]
        _, one, two, three = self.pair_discounts
        left = (one * roles["one"] + two * roles["two"] + three * several) / total
        pairs = self._pair_counts(contexts, numbers)
        seen = (pairs - self.pair_discounts[np.minimum(pairs, 3)]) / total
        return np.where(roles["total"] > 0, seen + left * alone, alone)

    def _roles(self, numbers: np.ndarray, names: list[str]) -> dict[str, np.ndarray]:
        asked, which = np.unique(numbers, return_inverse=True)
        found = {name: np.zeros(len(asked), np.int64) for name in names}
        files = asked // WORDS_PER_FILE
        for k in np.unique(files[asked >= 0]).tolist():
            here = files == k
            first, *arrays = map_arrays(f"{self.folder}/words-{k}", ("i8",) * (1 + len(ROLES)))
            for name in names:
                found[name][here] = arrays[ROLES.index(name)][asked[here] - first[0]]
        return {name: values[which] for name, values in found.items()}

    def _pair_counts(self, contexts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        known = np.flatnonzero((contexts >= 0) & (numbers >= 0))
        keys, which = np.unique(pair_keys(contexts[known], numbers[known], self.index.n_words), return_inverse=True)
        shards = shard_of(keys, self.n_shards)
        order = np.argsort(shards, kind="stable")
        cuts = np.searchsorted(shards[order], np.arange(self.n_shards + 1)).tolist()
        found = np.zeros(len(keys), np.int64)
        for k in range(self.n_shards):
            here = order[cuts[k] : cuts[k + 1]]
            if len(here) and k in self.filled_shards:
                stored, counts, large_at, large = map_arrays(f"{self.folder}/pairs-{k}", ("i8", "u1", "i8", "i8"))
                at = np.minimum(np.searchsorted(stored, keys[here]), len(stored) - 1)
                n = counts[at].astype(np.int64)
                big = np.flatnonzero(n == 255)
                n[big] = large[np.searchsorted(large_at, at[big])]
                found[here] = np.where(stored[at] == keys[here], n, 0)
        result = np.zeros(len(numbers), np.int64)
        result[known] = found[which]
        return result


def pair_keys(contexts: np.ndarray, numbers: np.ndarray, n_words: int) -> np.ndarray:
    """One number for each pair of a context (a word, or ``n_words`` for a text's begin) and a word."""
    return contexts * (n_words + 1) + numbers


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(n_shards)).astype(np.int64)


def fit_bigrams(spark: SparkSession, texts: DataFrame) -> BigramModel:
    """Count word pairs over all ``texts`` and store the model in the shared folder."""
    folder = new_work_dir(spark, "language-model")
    index = index_words(spark, texts, folder)
    n_words = index.n_words
    if n_words >= 3_000_000_000:
        raise ValueError("more than three billion distinct words: a pair no longer fits into one 64-bit number")
    n_shards = 1 + index.n_tokens // (2 * SHARD_PAIRS)

    def pairs_of(words: Words) -> np.ndarray:
        found, bounds = tokens(words)
        numbers = index.find(found)[0]
        contexts = np.append(n_words, numbers[:-1])
        contexts[bounds[:-1]] = n_words
        return pair_keys(contexts, numbers, n_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _counted(batches, pairs_of, "pair"):
            yield rows.append_column("shard", pa.array(shard_of(rows["pair"].to_numpy(), n_shards)))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("pair", pa.int64()), ("n", pa.int64()), ("shard", pa.int64())])
        rows = pa.Table.from_batches(batches, kinds)
        shard = rows["shard"].to_numpy()
        for k in np.unique(shard).tolist():
            here = np.flatnonzero(shard == k)
            keys, which = np.unique(rows["pair"].to_numpy()[here], return_inverse=True)
            n = np.bincount(which, rows["n"].to_numpy()[here]).astype(np.int64)
            large = np.flatnonzero(n >= 255)
            write_arrays(f"{folder}/pairs-{k}", keys, np.minimum(n, 255).astype(np.uint8), large, n[large])
            yield from _roles_of(keys, n, n_words)

    counted = texts.select("text").mapInArrow(count, "pair long, n long, shard long").repartition(n_shards, "shard")
    roles = counted.mapInArrow(store, "word long, " + ", ".join(f"{r} long" for r in ROLES))
    summed = roles.groupBy("word").agg(*(F.sum(r).alias(r) for r in ROLES))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in ("word", *ROLES, "file")]))
        files = rows["file"].to_numpy()
        for k in np.unique(files).tolist():
            here = files == k
            first = k * WORDS_PER_FILE
            at = rows["word"].to_numpy()[here] - first
            size = min(WORDS_PER_FILE, n_words + 1 - first)
            arrays = {r: np.zeros(size, np.int64) for r in ROLES}
            for r in ROLES:
                arrays[r][at] = rows[r].to_numpy()[here]
            write_arrays(f"{folder}/words-{k}", np.array([first]), *arrays.values())
            before = np.bincount(np.minimum(arrays["before"], 5), minlength=6)
            sums = {r: [int(arrays[r].sum())] for r in ROLES}
            yield pa.record_batch({**sums, **{f"before_{i}": [int(before[i])] for i in range(1, 6)}})

    names = [*ROLES, *(f"before_{i}" for i in range(1, 6))]
    placed = summed.withColumn("file", F.floor(F.col("word") / WORDS_PER_FILE)).repartition(1 + n_words // WORDS_PER_FILE, "file")
    sums = placed.mapInArrow(store_words, ", ".join(f"{c} long" for c in names)).agg(*(F.sum(c).alias(c) for c in names)).first()
    value = {c: sums[c] or 0 for c in names}
    n_pairs = value["before"]
    of_pairs = _discounts(*(value[c] for c in ("one", "two", "three", "four")))
    of_words = _discounts(*(value[f"before_{i}"] for i in range(1, 5)))
    several = value["before_3"] + value["before_4"] + value["before_5"]
    spare = of_words[1] * value["before_1"] + of_words[2] * value["before_2"] + of_words[3] * several
    # A shard that no pair fell into has no file.
    filled = frozenset(int(name[6:]) for name in list_dir(spark, folder) if name.startswith("pairs-") and name[6:].isdigit())
    return BigramModel(folder, index, n_shards, filled, of_pairs, of_words, n_pairs, spare / max(n_pairs, 1) / (n_words + 1))


def _roles_of(keys: np.ndarray, n: np.ndarray, n_words: int) -> Iterator[pa.RecordBatch]:
    """What distinct pairs tell of each of their words, as a context and as a follower."""
    contexts, numbers = keys // (n_words + 1), keys % (n_words + 1)
    words, which = np.unique(np.concatenate([contexts, numbers]), return_inverse=True)
    context, follower = which[: len(keys)], which[len(keys) :]
    count = lambda at, weights=None: np.bincount(at, weights, len(words)).astype(np.int64)
    arrays = {"word": words, "total": count(context, n)}
    for k, name in enumerate(("one", "two", "three", "four"), 1):
        arrays[name] = count(context[n == k])
    arrays["more"] = count(context[n > 4])
    arrays["before"] = count(follower)
    yield pa.record_batch(arrays)


SCORES = StructType(
    [StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
    + [StructField(c, DoubleType()) for c in ("base_score", "score")]
)


def score_texts(docs: DataFrame, model: BigramModel, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with token counts and the log10 probability of each text.

    ``base_score`` is the score under plain word counts with one added to each.
    The perplexity of a text is ``10 ** (-score / n_tokens)``.
    """
    return map_texts(docs, "text", SCORES, model.score, carry)


def held_out(folds: int = 7) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Score every text of the ``documents`` table under a model of those not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_bigrams(spark, docs.where(~held_out()))
    scored = score_texts(docs, model, ["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), *SCORES.names, F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    )

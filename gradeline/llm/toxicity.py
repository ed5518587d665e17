"""Toxic spans by a linear-chain conditional random field.

The field labels each word of a document as clean or toxic. A word's features are
hashes of the word, of its first bytes and of its last ones, so inflected and unseen
forms of an offensive stem are found too; transition weights let neighbouring words
support each other. The forward-backward pass gives each word's marginal
probability of being toxic. The highest marginal of a document is its score, and
the byte ranges of the words above one half are its offending spans.

Word labels come from document labels: in a document marked toxic, the words whose
features occur in toxic documents and (nearly) never in clean ones are the toxic
words. The fit uses a bounded sample of labelled documents on the driver; scoring
runs over every whole text in Spark tasks.

A run of documents is one chain of 2x2 matrices with a reset at each document's
start, scanned in columns, so the cost does not depend on how long one document is.

Defined results: a null or empty text has score 0 and no spans; null labels are left
out; without labelled toxic and clean documents every score is 0; repeated rows get
equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from gradeline.llm.frames import map_texts
from gradeline.llm.words import Words, mix, runs, shingle_sets, split_words

#: Documents of each class that the fit takes.
MAX_FIT_DOCS = 2_000
#: Words that a step of the fit works on at a time, about; this bounds the driver's memory.
FIT_WORDS = 200_000
#: Bytes of a word's beginning and end that count as features, beside the whole word.
PREFIXES, SUFFIXES = (4, 5, 6, 7), (4,)
SLOTS = 1 << 18
N_FEATURES = 1 + len(PREFIXES) + len(SUFFIXES)


def word_features(words: Words) -> np.ndarray:
    """A slot of the weight table for each feature of each word: (features, words)."""
    hashes = [words.hash()]
    hashes += [words.hash(n) for n in PREFIXES]
    hashes += [words.span_hash(np.maximum(words.starts, words.ends - n), words.ends) for n in SUFFIXES]
    kinds = np.arange(N_FEATURES, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return (mix(np.stack(hashes) + kinds) >> np.uint64(64 - 18)).astype(np.int32)


def marginals(gain: np.ndarray, first: np.ndarray, transitions: np.ndarray, begin: np.ndarray):
    """Each word's probability of being toxic, and of each pair of labels with the word before.

    ``gain`` is the toxic label's score over the clean one's; ``first`` marks the
    first word of each document; ``transitions`` are scores of (label before, label)
    and ``begin`` those of a document's first label.
    """
    n = len(gain)
    columns = max(1, int(np.sqrt(n)))
    rows = -(-n // columns)
    gain = np.clip(gain, -30, 30)
    chance = 1 / (1 + np.exp(-np.stack([-gain, gain])))
    steps = np.zeros((2, 2, rows * columns))
    steps[0, 0, n:] = steps[1, 1, n:] = 1
    for i in (0, 1):
        for j in (0, 1):
            steps[i, j, :n] = np.where(first, np.exp(begin[j]), np.exp(transitions[i, j])) * chance[j]
    # Row r holds the r-th word of every column; column c holds neighbouring words.
    steps = np.ascontiguousarray(steps.reshape(2, 2, columns, rows).transpose(3, 0, 1, 2))

    whole = np.zeros((2, 2, columns))
    whole[0, 0] = whole[1, 1] = 1
    for step in steps:
        whole = whole[:, 0, None] * step[0] + whole[:, 1, None] * step[1]
        whole /= whole.sum((0, 1))
    enter, leave = np.empty((2, columns)), np.empty((2, columns))
    state = np.full(2, 0.5)
    for c in range(columns):
        enter[:, c] = state
        state = state @ whole[:, :, c]
        state /= state.sum()
    state = np.full(2, 0.5)
    for c in reversed(range(columns)):
        leave[:, c] = state
        state = whole[:, :, c] @ state
        state /= state.sum()
    before, after = np.empty((rows, 2, columns)), np.empty((rows, 2, columns))
    for r, step in enumerate(steps):
        before[r] = enter
        enter = enter[0] * step[0] + enter[1] * step[1]
        enter /= enter[0] + enter[1]
    for r in reversed(range(rows)):
        after[r] = leave
        leave = steps[r][:, 0] * leave[0] + steps[r][:, 1] * leave[1]
        leave /= leave[0] + leave[1]
    pairs = before[:, :, None] * steps * after[:, None]
    pairs /= pairs.sum((1, 2), keepdims=True)
    pairs = pairs.transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]
    return pairs[:, 1].sum(0), pairs


@dataclass
class ToxicField:
    """A fitted field: a weight for each feature slot, and label transitions."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    begin: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Each word's probability of being toxic."""
        if not len(words.text) or not self.weights.any():
            return np.zeros(len(words.text))
        gain = self.weights[word_features(words)].sum(0, dtype=np.float64) + self.bias
        first = np.append(True, words.text[1:] != words.text[:-1])
        return marginals(gain, first, self.transitions, self.begin)[0]

    def tag(self, texts: pa.Array) -> dict:
        """Score and offending byte spans of each text of a run."""
        words = split_words(texts)
        chance = self.word_scores(words)
        score = np.zeros(words.n_texts)
        np.maximum.at(score, words.text, chance)
        found = np.flatnonzero(chance >= 0.5)
        text = words.text[found]
        spans = np.stack([words.starts[found] - words.bounds[text], words.ends[found] - words.bounds[text]], 1).astype(np.int32)
        bounds = np.searchsorted(text, np.arange(words.n_texts + 1)).astype(np.int32)
        pair = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * 2, pa.array(spans.reshape(-1)))
        return {"score": score, "spans": pa.ListArray.from_arrays(pa.array(bounds), pair)}


def parts(text: np.ndarray) -> list[slice]:
    """Cut the words of a run of texts into parts of about ``FIT_WORDS``, each of whole texts."""
    begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    cuts = [*begins[np.unique(begins // FIT_WORDS, return_index=True)[1]].tolist(), len(text)]
    return list(map(slice, cuts, cuts[1:]))


def toxic_words(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents carry the label.

    A feature is offensive if so many toxic documents and so few clean ones hold it
    that chance would hardly do that for any feature. The search is repeated on the
    toxic documents without an offensive word so far, whose common features (those
    of a rarer language, say) stand out once the others are explained.
    """
    held = []
    for part in parts(text):
        pairs = np.unique(features[:, part].astype(np.int64) << 32 | text[part])
        held.append(((pairs >> 32).astype(np.int32), pairs.astype(np.int32)))

    def holders(chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen documents hold each feature."""
        return sum(np.bincount(slot[chosen[holder]], minlength=SLOTS) for slot, holder in held)

    clean = holders(~toxic)
    offensive = np.zeros(SLOTS, bool)
    unexplained = toxic.copy()
    while unexplained.any():
        found = holders(unexplained)
        rate = unexplained.sum() / (unexplained.sum() + (~toxic).sum())
        expected = rate * (found + clean)
        with np.errstate(divide="ignore", invalid="ignore"):
            surprise = found * np.log(found / expected) + np.where(clean > 0, clean * np.log(clean / (found + clean - expected)), 0)
        new = (surprise > np.log(10 * max((found > 0).sum(), 1))) & (found > 50 * clean) & ~offensive
        if not new.any():
            break
        offensive |= new
        for slot, holder in held:
            unexplained[holder[new[slot]]] = False
    return offensive[features].any(0) & toxic[text]


def fit_field(texts: pa.Array, toxic: np.ndarray, rounds: int = 40, step: float = 0.4, decay: float = 1e-5) -> ToxicField:
    """Fit the field to labelled documents by gradient ascent on its log-likelihood.

    Of documents that share their smallest shingle, near copies as a rule, one
    counts, so a passage copied many times does not pass for an offensive phrase.
    """
    field = ToxicField(np.zeros(SLOTS, np.float32), -3.0, np.zeros((2, 2)), np.zeros(2))
    leads = np.zeros(len(texts), np.uint64)
    for first, run in runs(texts):
        text, shingles = shingle_sets(split_words(run), 4)
        lead = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, int)
        leads[first + text[lead]] = shingles[lead]
    chosen = np.unique(leads, return_index=True)[1]
    chosen = np.sort(chosen[leads[chosen] > 0])
    toxic = toxic[chosen]
    if toxic.all() or not toxic.any():
        return field
    features, text = [], []
    for first, run in runs(texts.take(pa.array(chosen))):
        words = split_words(run)
        features.append(word_features(words))
        text.append((first + words.text).astype(np.int32))
    features, text = np.concatenate(features, axis=1), np.concatenate(text)
    label = toxic_words(features, text, toxic)
    if not label.any():
        return field
    first = np.append(True, text[1:] != text[:-1])
    before = np.append(False, label[:-1])
    inner = ~first
    seen = np.zeros((2, 2))
    np.add.at(seen, (before[inner].astype(int), label[inner].astype(int)), 1)
    at_first = np.bincount(label[first], minlength=2)
    weights = np.zeros(SLOTS)
    squares, other = np.full(SLOTS, 1e-2), [1e-2, np.full((2, 2), 1e-2), np.full(2, 1e-2)]
    for _ in range(rounds):
        slope = -decay * len(label) * weights
        slopes = [0.0, seen.copy(), at_first.astype(float)]
        for part in parts(text):
            gain = weights[features[:, part]].sum(0) + field.bias
            chance, pairs = marginals(gain, first[part], field.transitions, field.begin)
            error = label[part] - chance
            for slots in features:
                slope += np.bincount(slots[part], error, SLOTS)
            toxic_first = chance[first[part]].sum()
            slopes[0] += error.sum()
            slopes[1] -= pairs[:, :, inner[part]].sum(2)
            slopes[2] -= np.array([first[part].sum() - toxic_first, toxic_first])
        squares += slope**2
        weights += step * slope / np.sqrt(squares)
        for k, s in enumerate(slopes):
            other[k] = other[k] + s**2
        moves = [step * s / np.sqrt(o) for s, o in zip(slopes, other)]
        field.bias += float(moves[0])
        field.transitions, field.begin = field.transitions + moves[1], field.begin + moves[2]
    field.weights = weights.astype(np.float32)
    return field


def held_out(folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no fit may see."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def learn(docs: DataFrame, labels: DataFrame) -> ToxicField:
    """Fit the field to a sample of the labelled documents outside the held-out fold.

    The sample holds the whole texts of up to ``MAX_FIT_DOCS`` documents of each class,
    drawn by a hash of their ids from those that have both a text and a label.
    """
    labels = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    usable = docs.where("text != ''").select("doc_id").join(labels, "doc_id")
    chosen = [
        usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_FIT_DOCS) for kind in (0, 1)
    ]
    chosen = chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").where("text != ''").join(F.broadcast(chosen), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = rows["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    return fit_field(texts, rows["toxic"].to_numpy() == 1)


SCORES = StructType([StructField("score", DoubleType()), StructField("spans", ArrayType(ArrayType(IntegerType())))])


def tag_toxic(docs: DataFrame, field: ToxicField, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the toxicity ``score`` of each ``text`` and the byte ``spans`` of its toxic words."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return map_texts(docs, text, SCORES, lambda texts: shared.value.tag(texts), carry)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the ``documents`` table, learning from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    field = learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return tag_toxic(docs, field, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )

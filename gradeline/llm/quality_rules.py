"""Quality rules: ordered, readable threshold rules learned from labelled documents.

Each document is measured once (words, symbols, repeated lines and passages, and
so on). From the measures of labelled documents, sequential covering learns a
decision list of junk rules: a rule is a conjunction of thresholds grown on one
part of the rows and pruned on another, the documents it covers are set aside, and
the next rule is learned from the rest. The list becomes one Spark conditional
expression, so judging documents is a projection.

Defined results: a null or empty text has all measures 0; null labels are left
out of the fit; without usable labels, or when one class is missing, the list is
empty and keeps every document; repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gradeline.llm.frames import map_texts, stored
from gradeline.llm.words import sequences, split_words

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks", "n_short_lines",
)
MEASURE_TYPES = StructType([StructField(m, LongType()) for m in MEASURES])

MAX_FIT_ROWS = 50_000
LINE_FEED = 10


def _bytes_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS = _bytes_in(b"#*$%&|<>")
UPPER = _bytes_in(bytes(range(65, 91)))
DIGITS = _bytes_in(b"0123456789")
MARKS = _bytes_in(b"!?")


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text of a run.

    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds at least twice; ``n_dup_lines`` the lines with a word that equal an
    earlier line; ``n_short_lines`` the lines of one to three words.
    """
    words = split_words(texts, fold=False)
    data, bounds, n = words.data, words.bounds, words.n_texts
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    windows, first = sequences(words.hash(), words.text, 3)
    covered = np.zeros(len(words.text), bool)
    again = _repeated(windows, words.text[first])[0]
    for k in range(3):
        covered[first[again] + k] = True

    breaks = np.flatnonzero(data == LINE_FEED)
    nonempty = bounds[:-1][np.diff(bounds) > 0]
    begins = np.union1d(nonempty, breaks + 1)
    begins = begins[begins < len(data)]
    of = np.searchsorted(bounds, begins, "right") - 1
    ends = np.minimum(np.append(begins[1:], len(data)), bounds[of + 1])
    ends = ends - (data[ends - 1] == LINE_FEED)
    in_line = np.searchsorted(words.starts, np.append(begins, len(data)))
    in_line = np.diff(in_line)
    worded = np.flatnonzero(in_line > 0)
    lines = words.span_hash(begins[worded], ends[worded])
    later = _repeated(lines, of[worded])[1]

    count = lambda text, flags=None: np.bincount(text if flags is None else text[flags], minlength=n)
    return {
        "n_words": words.counts(),
        "word_chars": np.bincount(words.text, letters[words.ends] - letters[words.starts], n).astype(np.int64),
        "n_symbols": total(SYMBOLS[data]),
        "n_dup_lines": count(of[worded], later),
        "n_repeat_words": count(words.text, covered),
        "n_lines": count(of[worded]),
        "n_upper": total(UPPER[data]),
        "n_digits": total(DIGITS[data]),
        "n_marks": total(MARKS[data]),
        "n_short_lines": count(of[worded], in_line[worded] <= 3),
    }


def _repeated(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items their text holds more than once, and which repeat an earlier item."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    later = np.zeros(len(order), bool)
    later[order[1:][same]] = True
    again = later.copy()
    again[order[:-1][same]] = True
    return again, later


#: What rules compare: a measure, or one measure per unit of another.
FEATURES = {
    "words": ("n_words", None),
    "word length": ("word_chars", "n_words"),
    "symbols per word": ("n_symbols", "n_words"),
    "repeated lines per line": ("n_dup_lines", "n_lines"),
    "repeated share of words": ("n_repeat_words", "n_words"),
    "capitals per letter": ("n_upper", "word_chars"),
    "digits per letter": ("n_digits", "word_chars"),
    "exclamations per word": ("n_marks", "n_words"),
    "short lines per line": ("n_short_lines", "n_lines"),
}


def feature(name: str) -> Column:
    """A feature as a Spark expression over the measure columns (0 where its unit is 0)."""
    top, unit = FEATURES[name]
    if unit is None:
        return F.col(top).cast("double")
    return F.when(F.col(unit) > 0, F.col(top) / F.col(unit)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, bool)
    for condition in rule:
        found &= condition.holds(table)
    return found


def _grow(table: dict[str, np.ndarray], junk: np.ndarray, max_conditions: int, steps: int) -> Rule:
    """Add the threshold with the highest information gain until only junk is covered."""
    rule: Rule = ()
    inside = np.ones(len(junk), bool)
    while len(rule) < max_conditions and (inside & ~junk).any():
        p, n = (inside & junk).sum(), (inside & ~junk).sum()
        best, choice = 1e-9, None
        for name, values in table.items():
            edges = np.unique(np.quantile(values[inside], np.linspace(0, 1, steps)))
            at = np.searchsorted(edges, values[inside])
            bad = np.cumsum(np.bincount(at[junk[inside]], minlength=len(edges)))
            good = np.cumsum(np.bincount(at[~junk[inside]], minlength=len(edges)))
            for above, q, m in ((False, bad, good), (True, p - bad, n - good)):
                gain = q * (np.log2((q + 1e-9) / (q + m + 1e-9)) - np.log2(p / (p + n)))
                k = int(np.argmax(gain))
                if gain[k] > best:
                    best, choice = gain[k], Condition(name, above, float(edges[k]))
        if choice is None:
            break
        rule += (choice,)
        inside &= choice.holds(table)
    return rule


def learn_rules(
    table: dict[str, np.ndarray],
    junk: np.ndarray,
    min_precision: float = 0.97,
    min_cover: int = 8,
    max_tries: int = 6,
    max_rules: int = 16,
    max_conditions: int = 4,
    seed: int = 1,
) -> list[Rule]:
    """Sequential covering over feature arrays; ``junk`` marks the rows to catch.

    A rule is kept if at least ``min_precision`` of what it covers is junk, on the
    rows it was grown on and on those it was pruned on, and it covers ``min_cover``
    rows of them or more. A rule that fails is sought again on other parts of the rows,
    ``max_tries`` times in a row at most.
    """
    rules: list[Rule] = []
    random = np.random.default_rng(seed)
    left = np.ones(len(junk), bool)
    tries = 0
    while len(rules) < max_rules and tries < max_tries and (left & junk).any() and (left & ~junk).any():
        grow = left & (random.random(len(junk)) < 0.67)
        prune = left & ~grow
        part = lambda rows: {k: v[rows] for k, v in table.items()}
        tries += 1
        if not (grow & junk).any() or not (grow & ~junk).any():
            continue
        rule = _grow(part(grow), junk[grow], max_conditions, 65)
        held = part(prune)

        def worth(r: Rule) -> float:
            found = _covers(r, held, int(prune.sum()))
            bad = (found & junk[prune]).sum()
            return (2 * bad - found.sum()) / max(found.sum(), 1) if r else -1.0

        while len(rule) > 1:
            shorter = max((rule[:k] + rule[k + 1 :] for k in range(len(rule))), key=worth)
            if worth(shorter) < worth(rule):
                break
            rule = shorter
        found = _covers(rule, table, len(junk)) & left
        exact = lambda rows: (found & rows & junk).sum() >= min_precision * max((found & rows).sum(), 1)
        if not rule or found.sum() < min_cover or not exact(grow) or not exact(prune):
            continue
        tries = 0
        rules.append(rule)
        left &= ~found
    return rules


def as_expression(rules: list[Rule]) -> Column:
    """The decision list over the measure columns: false for junk, else true."""
    verdict: Column | None = None
    for rule in rules:
        condition = rule[0].column()
        for more in rule[1:]:
            condition = condition & more.column()
        verdict = (F if verdict is None else verdict).when(condition, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def fit_rules(measured: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> list[Rule]:
    """Learn junk rules from measured documents whose ``quality`` label is 0 or 1.

    The fit takes at most ``max_fit_rows`` labelled rows, chosen by a hash of the
    document id, so reruns agree.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    rows = (
        measured.join(labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_fit_rows)
        .select("quality", *(feature(name).alias(name) for name in FEATURES))
        .toPandas()
    )
    table = {name: rows[name].to_numpy(float) for name in FEATURES}
    return learn_rules(table, rows["quality"].to_numpy() == 0)


def with_measures(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the measure columns of its ``text``."""
    return map_texts(docs, text, MEASURE_TYPES, measure, carry)


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short to judge, or mostly repeated passages."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's id, measures, ``base_failed`` and ``kept``."""
    measured = stored(spark, with_measures(docs, ["doc_id"]), "quality-measures")
    verdict = as_expression(fit_rules(measured, labels))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the ``documents`` table by rules learned from ``labels``."""
    judged = judge_documents(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(m for m in MEASURES if m not in first))

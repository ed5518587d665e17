"""Words of Arrow text columns as numpy arrays.

Text operators run inside Spark tasks on Arrow batches. Here a run of texts is
taken apart in whole-array steps: word positions, 64-bit word hashes and word
sequences (shingles) come out as arrays, with no Python loop over words. A
word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; words never cross from one text to the next. A
null text counts as an empty one.

Hashes depend only on a word's bytes (A-Z optionally lower-cased), so they
agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``sign`` 1) or of its inverse (-1)."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, RUN_BYTES + 1), _BASE if sign == 1 else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps, dtype=np.uint64)
    return _powers[sign][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can pick a bucket."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def byte_sums(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """Running sums over bytes from which :func:`span_hash` takes the hash of any span."""
    values = _BYTE_VALUES[LOWER] if fold else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(1, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``start:end`` of each pair; equal bytes have equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _power(-1, len(sums))[starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every pair, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@dataclass
class Words:
    """The words of a run of texts. ``bounds[i]:bounds[i + 1]`` are text i's bytes in ``data``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    sums: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def hash(self, length: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``length`` bytes (the whole word if shorter)."""
        return self.span_hash(self.starts, self.ends if length is None else np.minimum(self.ends, self.starts + length))

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes ``start:end`` of each pair."""
        return span_hash(self.sums, starts, ends)


def texts_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column, or a text field of a struct column (``row.text``), with nulls as empty texts."""
    column, *field = name.split(".")
    found = batch.column(batch.schema.get_field_index(column))
    return pc.fill_null(pc.struct_field(found, field) if field else found, "")


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of each text in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of about ``run_bytes`` (one text at least), each with its first row's number.

    Working arrays are several times the size of a run, so this bounds memory by
    the longest single text.
    """
    _, bounds = raw_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + run_bytes, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, fold: bool = True, gaps: np.ndarray = SPACE) -> Words:
    """Take a run of texts apart at the bytes that ``gaps`` marks; ``fold`` hashes A-Z as a-z."""
    data, bounds = raw_bytes(texts)
    gap = gaps[data]
    after_gap = np.concatenate([[True], gap[:-1]]) if len(gap) else gap
    before_gap = np.concatenate([gap[1:], [True]]) if len(gap) else gap
    inner = bounds[1:-1]
    after_gap[inner[inner < len(gap)]] = True
    before_gap[inner[inner > 0] - 1] = True
    starts = np.flatnonzero(~gap & after_gap)
    ends = np.flatnonzero(~gap & before_gap) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(bounds, starts, "right") - 1, byte_sums(data, fold))


def sequences(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` neighbouring words of one text, and the number of its first word."""
    n = max(0, len(hashes) - size + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * _BASE + hashes[k : k + n]
    first = np.flatnonzero(text[:n] == text[size - 1 : size - 1 + n])
    return mix(joined[first]), first


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: (text, hash) pairs sorted by both.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes = words.hash()
    full, first = sequences(hashes, words.text, size)
    text, found = [words.text[first]], [full]
    counts = words.counts()
    begins = np.cumsum(counts) - counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        joined = np.full(len(short), n, np.uint64)
        for k in range(n):
            joined = joined * _BASE + hashes[begins[short] + k]
        text.append(short)
        found.append(mix(joined + np.uint64(n)))
    text, found = np.concatenate(text), np.concatenate(found)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]

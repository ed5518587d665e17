"""SentencePiece encoding and decoding of whole documents, by backtracking.

A merge-type (BPE) model joins the best-scored neighbours until none is left. The
same segmentation is found here from left to right: take the longest piece that
starts at a position (found by an Aho-Corasick automaton), keep it if it can stand
beside the piece before it, else try the next shorter one, and step back when none
fits, marking the position as failed in a bit field. Two pieces can stand side by
side if merging their joined text gives these two again.

No piece of a model that splits at white space reaches across the start of a word,
so a text is cut there and each distinct stretch is encoded once per worker; ids are
then gathered for all stretches of a run at once.

Defined results: a null or empty text has only the begin and end ids and decodes to
an empty text; characters outside the vocabulary become byte pieces; ``U+2581`` in a
text decodes to a space, as the model's own mark for one.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from gradeline.llm.frames import map_texts
from gradeline.llm.words import byte_sums, ragged, raw_bytes, span_hash

MODEL_NAME = "piece_bpe_32k.model"
MARK = "▁"
#: Distinct stretches, and pairs of pieces, that a worker remembers before it starts afresh.
MAX_REMEMBERED = 2_000_000
MAX_PAIRS = 1_000_000


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


class PieceCodec:
    """Encodes and decodes runs of texts with the vocabulary of one model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("ﬁ ①  x") != f"{MARK}ﬁ{MARK}①{MARK}{MARK}x":
            raise ValueError("only models that leave characters as they are can be used")
        ids = range(model.get_piece_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in ids if i not in special and not model.is_byte(i)]
        self.pieces = {i: model.id_to_piece(i) for i in plain}
        self.ids = {p: i for i, p in self.pieces.items()}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("only models that split at white space can be used")
        self.scores = {p: model.get_score(i) for i, p in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.longest = max(map(len, self.ids))
        self.fits: dict[int, bool] = {}
        self.prefixes: dict[int, int] = {}

        outside = np.array([chr(b) not in self.ids for b in range(128)] + [False] * 128)
        outside[0x20] = False
        self.outside, self.gap = outside, chr(int(np.flatnonzero(outside)[0]))
        spelled = [b""] * len(ids)
        for i, piece in self.pieces.items():
            spelled[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        self.piece_lengths = np.array([len(x) for x in spelled], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.id_starts = self.id_counts = np.zeros(0, np.int64)
        self.all_ids = np.zeros(0, np.int32)

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours (the first of equals) until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, k = max(joined)
            if score == -np.inf:
                break
            parts[-k : 2 - k] = [parts[-k] + parts[1 - k]]
        return parts

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces can stand side by side."""
        key = left << 32 | right
        if key not in self.fits:
            if len(self.fits) >= MAX_PAIRS:
                self.fits.clear()
            a, b = self.pieces[left], self.pieces[right]
            self.fits[key] = self.merge(a + b) == [a, b]
        return self.fits[key]

    def shorter(self, piece: int) -> int:
        """The longest piece that begins ``piece`` and is shorter, or -1."""
        if piece not in self.prefixes:
            text = self.pieces[piece]
            self.prefixes[piece] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
        return self.prefixes[piece]

    def backtrack(self, text: str) -> list[int]:
        """Encode a text whose characters are all in the vocabulary.

        Each search looks no further than the longest piece, so the time grows with the text's length.
        """
        longest = lambda at: next(self.automaton.iter_long(text[at : at + self.longest]))[1][1]
        found: list[int] = []
        failed, at = bytearray(len(text) // 8 + 1), 0
        piece = longest(0)
        while at < len(text):
            after = at + len(self.pieces[piece])
            if not failed[after >> 3] >> (after & 7) & 1 and (not found or self.fit(found[-1], piece)):
                found.append(piece)
                at = after
                piece = longest(at) if at < len(text) else -1
                continue
            piece = self.shorter(piece)
            while piece < 0:
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at -= len(self.pieces[last])
                piece = self.shorter(last)
        return found

    def encode_stretch(self, text: str) -> list[int]:
        """Encode any text; characters outside the vocabulary become their bytes."""
        found: list[int] = []
        begin = 0
        for k, character in enumerate(text):
            if character not in self.ids:
                found += self.backtrack(text[begin:k]) if k > begin else []
                found += self.byte_ids[list(character.encode())].tolist()
                begin = k + 1
        return found + (self.backtrack(text[begin:]) if begin < len(text) else [])

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new stretches and remember their ids.

        All are matched in one pass of the automaton; those whose longest matches
        cannot stand side by side, or leave characters over, are encoded one by one.
        """
        lengths = ends - starts + 1
        joined = np.full(int(lengths.sum()), ord(self.gap), np.uint8)
        joined[ragged(np.cumsum(lengths) - lengths, lengths - 1)] = data[ragged(starts, lengths - 1)]
        text = joined.tobytes().decode().replace(" ", MARK)
        stretches = text.split(self.gap)[:-1]
        if len(stretches) != len(starts):
            stretches = [data[a:b].tobytes().decode().replace(" ", MARK) for a, b in zip(starts, ends)]
            text = self.gap.join(stretches) + self.gap
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        after = np.cumsum(sizes + 1)
        matches = np.array([(end, size, i) for end, (size, i) in self.automaton.iter_long(text)], np.int64).reshape(-1, 3)
        of = np.searchsorted(after, matches[:, 0], "right")
        ids = matches[:, 2]
        pairs = np.flatnonzero(of[1:] == of[:-1])
        codes, where = np.unique(ids[pairs] << 32 | ids[pairs + 1], return_inverse=True)
        fits = np.array([self.fit(c >> 32, c & 0xFFFFFFFF) for c in codes.tolist()], bool)
        wrong = np.bincount(of, matches[:, 1], len(stretches)) != sizes
        wrong[of[pairs[~fits[where]]]] = True
        counts = np.bincount(of, minlength=len(stretches))
        counts[wrong] = 0
        ids = ids[~wrong[of]].astype(np.int32)
        single = [self.encode_stretch(stretches[k]) for k in np.flatnonzero(wrong)]
        id_starts = np.cumsum(counts) - counts
        counts[wrong] = [len(x) for x in single]
        id_starts[wrong] = len(ids) + np.cumsum(counts[wrong]) - counts[wrong]
        ids = np.concatenate([ids, np.array([i for x in single for i in x], np.int32)])

        if len(self.known) + len(hashes) > MAX_REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.id_starts = np.insert(self.id_starts, at, id_starts + len(self.all_ids))
        self.id_counts = np.insert(self.id_counts, at, counts)
        self.all_ids = np.concatenate([self.all_ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text with begin and end ids: all ids in a row, and each text's bounds."""
        texts = pc.replace_substring(texts, MARK, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, bounds = raw_bytes(texts)
        space, outside = data == 0x20, self.outside[data]
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[1:] |= outside[1:] != outside[:-1]
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, which = np.unique(span_hash(byte_sums(data), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != hashes[~new]
        if new.any() and len(self.known) + new.sum() > MAX_REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(data, hashes[new], starts[first[new]], ends[first[new]])
        at = np.searchsorted(self.known, hashes)[which]
        counts = self.id_counts[at]
        per_text = np.bincount(np.searchsorted(bounds, starts, "right") - 1, counts, len(texts)).astype(np.int64)
        id_bounds = np.concatenate([[0], np.cumsum(per_text + 2)])
        ids = np.empty(id_bounds[-1], np.int32)
        ids[id_bounds[:-1]] = self.begin
        ids[id_bounds[1:] - 1] = self.end
        ids[ragged(id_bounds[:-1] + 1, per_text)] = self.all_ids[ragged(self.id_starts[at], counts)]
        return ids, id_bounds

    def decode(self, ids: np.ndarray, id_bounds: np.ndarray) -> list[bytes]:
        """The text of each id sequence, in UTF-8. The space that encoding puts first is left out."""
        lengths = self.piece_lengths[ids]
        data = self.piece_bytes[ragged(self.piece_starts[ids], lengths)].tobytes()
        bounds = np.concatenate([[0], np.cumsum(lengths)])[id_bounds].tolist()
        return [data[a + (data[a : a + 1] == b" " and a < b) : b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """One codec per worker process and model."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``: the piece ids of each whole text, begin and end ids included."""
    model_file = model_file or default_model()

    def compute(texts: pa.Array) -> dict:
        ids, bounds = codec(model_file).encode(texts)
        return {"ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))}

    return map_texts(docs, "text", StructType([StructField("ids", ArrayType(IntegerType()))]), compute, carry)


DIGESTS = StructType(
    [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
)


def token_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Each document's id count, and digests of its ids and of the text they decode to.

    Digests let two encodings of a corpus be compared without moving their ids.
    """
    model_file = model_file or default_model()

    def compute(texts: pa.Array) -> dict:
        ids, bounds = codec(model_file).encode(texts)
        spans = list(zip(bounds.tolist(), bounds[1:].tolist()))
        raw = ids.astype("<u4", copy=False)
        return {
            "n_tokens": np.diff(bounds),
            "ids_sha256": [hashlib.sha256(raw[a:b]).hexdigest() for a, b in spans],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in codec(model_file).decode(ids, bounds)],
        }

    return map_texts(docs, "text", DIGESTS, compute, ["doc_id"])


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"))

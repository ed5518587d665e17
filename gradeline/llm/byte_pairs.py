"""Byte-level BPE encoding and decoding of whole documents, with character offsets.

The vocabulary is a rank file: a line for each token, its bytes in base64 and its rank,
which is also its id. The tokenizers library works on characters, so each byte value is
written as one visible character; the merges that the library needs follow from the ranks,
as the pair that a token falls into when only lower ranks may merge.

Texts are encoded a run at a time. The split pattern never matches across the start or end
of a word, so a run is cut there, and each distinct stretch is encoded once and then
remembered; a worker forgets all stretches when it holds too many. Memory is bounded by the
longest stretch without white space.

Decoding turns ids into bytes by the reversed byte table. A token may hold only a part of a
character: the offsets of such tokens span the whole character, and ids whose bytes end
within a character decode to U+FFFD there.

Defined results: a null or empty text has no ids and decodes to an empty text; text that
looks like a special token is ordinary text; null ids decode to null, ids outside the
vocabulary raise an error; repeated rows give repeated rows.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from gradeline.llm.frames import map_texts, without
from gradeline.llm.words import SPACE, byte_sums, ragged, raw_bytes, span_hash

RANKS_NAME = "byte_bpe_multi_50k.tiktoken"
#: Ids a worker remembers before it starts afresh, and characters it encodes at a time, about.
MAX_REMEMBERED = 3 << 20
ENCODED_CHARS = 1 << 18

#: What a byte of UTF-8 says of its character: white space, a letter, another ASCII character, or one beyond ASCII.
GAP, LETTER, OTHER, WIDE = range(4)
KINDS = np.array([WIDE if b > 127 else GAP if SPACE[b] else LETTER if chr(b).isalpha() else OTHER for b in range(256)], np.uint8)
#: First bytes of characters beyond ASCII that are never white space.
WORD_LEADS = [b for b in range(0xC3, 0xF5) if b not in (0xE1, 0xE2, 0xE3)]


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_NAME)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if Latin-1 shows it, else the next one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def merged_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``."""
    parts = [token[k : k + 1] for k in range(len(token))]
    while len(parts) > 2:
        rank, k = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"no merge of lower ranks makes the token {token!r}")
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts[0], parts[1]


class _Growing:
    """A numpy array that values are appended to."""

    def __init__(self, kind: type):
        self.room, self.size = np.empty(1 << 12, kind), 0

    def extend(self, values: np.ndarray) -> None:
        until = self.size + len(values)
        if until > len(self.room):
            self.room = np.resize(self.room, 2 * until)
        self.room[self.size : until] = values
        self.size = until


class ByteCodec:
    """Encodes and decodes runs of texts with the vocabulary of one rank file."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        shown = byte_characters()
        spell = lambda token: "".join(shown[b] for b in token)
        merges = [merged_pair(t, ranks) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        model = models.BPE({spell(t): i for t, i in ranks.items()}, [(spell(a), spell(b)) for a, b in merges])
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

        byte_of = {c: b for b, c in enumerate(shown)}
        spelled = [b""] * (1 + max(ranks.values()))
        for token, i in self.tokenizer.get_vocab().items():
            spelled[i] = bytes(byte_of[c] for c in token)
        self.token_lengths = np.array([len(t) for t in spelled], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.first_ids, self.counts = _Growing(np.int64), _Growing(np.int64)
        self.ids, self.begins, self.ends = (_Growing(np.int32) for _ in range(3))

    def _learn(self, hashes: list[int], stretches: Iterator[str]) -> None:
        """Encode new stretches and remember their ids and offsets."""
        held: list[str] = []

        def encode() -> None:
            found = self.tokenizer.encode_batch(held, add_special_tokens=False)
            held.clear()
            counts = np.array([len(e) for e in found])
            self.first_ids.extend(self.ids.size + np.cumsum(counts) - counts)
            self.counts.extend(counts)
            self.ids.extend(np.array([i for e in found for i in e.ids], np.int32))
            offsets = np.array([o for e in found for o in e.offsets], np.int32).reshape(-1, 2)
            self.begins.extend(offsets[:, 0])
            self.ends.extend(offsets[:, 1])

        size = 0
        for stretch in stretches:
            held.append(stretch)
            size += len(stretch)
            if size >= ENCODED_CHARS:
                encode()
                size = 0
        if held:
            encode()
        self.places.update(zip(hashes, range(len(self.places), len(self.places) + len(hashes))))

    def encode(self, texts: pa.Array, offsets: bool = False) -> tuple[np.ndarray, ...]:
        """All ids of a run of texts in a row and each text's bounds, and with ``offsets`` each token's first and end character."""
        data, bounds = raw_bytes(texts)
        starts = stretch_starts(data, bounds)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, which = np.unique(span_hash(byte_sums(data), starts, ends), return_index=True, return_inverse=True)
        asked = hashes.tolist()
        new = [k for k, h in enumerate(asked) if h not in self.places]
        if new and self.ids.size > MAX_REMEMBERED:
            self._forget()
            new = range(len(asked))
        if new:
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn([asked[k] for k in new], (data[a:b].tobytes().decode() for a, b in spans))
        places = np.fromiter(map(self.places.get, asked), np.int64, len(asked))[which]
        counts = self.counts.room[places]
        per_text = np.bincount(np.searchsorted(bounds, starts, "right") - 1, counts, len(texts)).astype(np.int64)
        at = ragged(self.first_ids.room[places], counts)
        found = (self.ids.room[at], np.concatenate([[0], np.cumsum(per_text)]))
        if not offsets:
            return found
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        before = characters[starts] - characters[bounds[np.searchsorted(bounds, starts, "right") - 1]]
        before = np.repeat(before, counts)
        return *found, self.begins.room[at] + before, self.ends.room[at] + before

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each id sequence."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.token_lengths)):
            raise ValueError("an id lies outside the vocabulary")
        lengths = self.token_lengths[ids]
        data = self.token_bytes[ragged(self.token_starts[ids], lengths)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def stretch_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a run of texts can be cut without changing how any text is split.

    That is at each text's begin, after a letter that something else follows, at white space
    after anything else, and at a space before a word (the last space of a gap goes with it).
    Characters beyond ASCII are taken for neither letters nor white space, so they cut less.
    """
    kind = KINDS[data]
    before, after = kind[:-1], kind[1:]
    cut = np.zeros(len(data), bool)
    cut[1:] = (before == LETTER) & (after != LETTER) & (after != WIDE)
    cut[1:] |= (before == OTHER) & (after == GAP)
    filled = np.diff(bounds) > 0
    inside = np.ones(len(data), bool)
    inside[bounds[1:][filled] - 1] = False
    word = (after == LETTER) | (after == OTHER) | np.isin(data[1:], WORD_LEADS)
    cut[:-1] |= inside[:-1] & (data[:-1] == 0x20) & word
    cut[bounds[:-1][filled]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def codec(ranks_file: str) -> ByteCodec:
    """One codec per worker process and vocabulary. A task has one core, so the library must not start threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteCodec(ranks_file)


ENCODED = StructType([StructField(name, ArrayType(IntegerType())) for name in ("ids", "starts", "ends")])


def encode_documents(docs: DataFrame, ranks_file: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``ids`` of each whole text and, for each id, its first character and the one after its last."""
    ranks_file = ranks_file or default_ranks()

    def compute(texts: pa.Array) -> dict:
        ids, bounds, starts, ends = codec(ranks_file).encode(texts, offsets=True)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
        return {"ids": lists(ids), "starts": lists(starts), "ends": lists(ends)}

    return map_texts(docs, "text", ENCODED, compute, carry)


def decode_documents(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` in place of its ``ids`` (an array of whole numbers)."""
    ranks_file = ranks_file or default_ranks()
    kept = without(encoded, ["ids", "text"])
    kinds = StructType([encoded.schema[c] for c in kept] + [StructField("text", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            ids, bounds = lists.flatten().to_numpy(zero_copy_only=False), np.zeros(len(lists) + 1, np.int64)
            np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), out=bounds[1:])
            texts = [t.decode("utf-8", "replace") for t in codec(ranks_file).decode(ids, bounds)]
            texts = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*old, texts], [*kept, "text"])

    return encoded.select(*(f"`{c}`" for c in [*kept, "ids"])).mapInArrow(decode, kinds)


DIGESTS = StructType(
    [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
)


def token_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Each document's id count, and digests of its ids and of the bytes they decode to."""
    ranks_file = ranks_file or default_ranks()

    def compute(texts: pa.Array) -> dict:
        ids, bounds = codec(ranks_file).encode(texts)
        raw = ids.astype("<u4")
        return {
            "n_tokens": np.diff(bounds),
            "ids_sha256": [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in codec(ranks_file).decode(ids, bounds)],
        }

    return map_texts(docs, "text", DIGESTS, compute, ["doc_id"])


def byte_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"))

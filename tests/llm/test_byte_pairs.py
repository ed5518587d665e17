"""Byte-level encoding against a second library, on texts that the tests make up."""

import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from gradeline.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [" ", " ", "  ", "\n", "\t", " ", "　", " ", "\u0085", "\x1c", "a", "the", "'s", "'re", "12", "!", "—", "“", "漢", "é", "é", "🙂", "<|endoftext|>", "▁", "­"]


@pytest.fixture(scope="module")
def other():
    with open(byte_pairs.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("same ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(n):
    chance = random.Random(3)
    return ["", " ", "\n", "x" * 50_000, "漢字" * 20_000, *("".join(chance.choices(PARTS, k=chance.randrange(12))) for _ in range(n))]


def test_ids_equal_the_other_library(other):
    texts = odd_texts(20_000)
    ids, bounds = byte_pairs.codec(byte_pairs.default_ranks()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [other.encode_ordinary(t) for t in texts]


def test_forgetting_changes_nothing(other, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED", 50)
    codec = byte_pairs.ByteCodec(byte_pairs.default_ranks())
    for text in odd_texts(200):
        ids, _ = codec.encode(pa.array([text, "a b"]))
        assert ids.tolist() == other.encode_ordinary(text) + other.encode_ordinary("a b")


def test_documents_round_trip_with_offsets(spark):
    texts = [None, *odd_texts(300)]
    docs = spark.createDataFrame([(k, t, "kept", [7]) for k, t in enumerate(texts)], "doc_id long, text string, Source string, IDS array<int>")
    encoded = byte_pairs.encode_documents(docs.repartition(3))
    rows = {r["doc_id"]: r for r in encoded.collect()}
    codec = byte_pairs.codec(byte_pairs.default_ranks())
    for k, text in enumerate(texts):
        row, at = rows[k], 0
        assert row["Source"] == "kept" and len(row["ids"]) == len(row["starts"]) == len(row["ends"])
        for i, a, b in zip(row["ids"], row["starts"], row["ends"]):
            token = codec.decode(pa.array([i]).to_numpy(), pa.array([0, 1]).to_numpy())[0]
            assert token in text[a:b].encode() and a <= at <= b
            at = b
    back = byte_pairs.decode_documents(encoded.drop("text"))
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_split_characters_and_null_ids(spark):
    ids = byte_pairs.codec(byte_pairs.default_ranks()).encode(pa.array(["\U0001f9ff"]))[0].tolist()
    assert len(ids) > 1
    rows = spark.createDataFrame([(1, ids), (2, ids[:-1]), (3, None), (4, [])], "doc_id long, ids array<int>")
    found = dict(map(tuple, byte_pairs.decode_documents(rows).collect()))
    assert found[1] == "\U0001f9ff" and found[2].strip("�") == "" and found[2] and found[3] is None and found[4] == ""
    outside = byte_pairs.decode_documents(spark.createDataFrame([([10**6],)], "ids array<int>"))
    with pytest.raises(Exception, match="outside the vocabulary"):
        outside.collect()


def test_digests_of_no_and_repeated_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert byte_pairs.token_digests(docs.where("false")).count() == 0
    found = byte_pairs.token_digests(docs).groupBy("doc_id", "n_tokens").count().orderBy(F.col("doc_id")).collect()
    assert [tuple(r) for r in found] == [(None, 0, 1), (1, 2, 2)]

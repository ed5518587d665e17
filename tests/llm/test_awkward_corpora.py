"""Corpora of one repeated word, very long words and few labelled texts, all made up."""

import random
import time

import pyarrow as pa
import sentencepiece

from gradeline.llm import language_model, pieces, shared_arrays, toxicity


def test_a_corpus_that_repeats_itself_is_scored(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_PAIRS", 10)
    texts = ["same " * 400] * 12 + ["a b", "b a", "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    model = language_model.fit_bigrams(spark, docs)
    assert len(model.filled_shards) < model.n_shards
    asked = spark.createDataFrame([(0, "same same"), (1, "a c b same a"), (2, "new words"), (3, None)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(asked, model).collect()}
    assert all(s < 0 for s in scores.values()) and scores[0] > scores[1]


def test_addresses_of_shared_folders():
    assert shared_arrays.arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    assert shared_arrays.arrow_uri("dbfs:/tmp/x") == "file:///dbfs/tmp/x"
    assert shared_arrays.arrow_uri("file:///tmp/x") == "file:///tmp/x"


def test_long_texts_without_spaces_take_time_in_proportion():
    chance = random.Random(4)
    text = "".join(chance.choices("abcdeéntions", k=1_000_000))
    codec = pieces.PieceCodec(pieces.default_model())
    start = time.perf_counter()
    ids, _ = codec.encode(pa.array([text]))
    assert time.perf_counter() - start < 60
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_labels_of_other_documents_and_long_texts_do_not_hinder_learning(spark):
    filler = "plain words about the weather and the garden today "
    rows = [(k, f"{k} " + filler * 300 + ("you vilestem thing" if k % 2 else "you kind thing")) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(100_000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    field = toxicity.learn(docs, labels)
    asked = spark.createDataFrame([(1, "you vilestem thing"), (2, "you kind thing")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.tag_toxic(asked, field).collect()}
    assert scores[1] > 0.5 > scores[2]

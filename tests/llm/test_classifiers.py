import zlib

import numpy as np

from geomarts.llm.quality_model import FEATURES, ngram_features, pack_features, quality_scores, train_quality_model
from geomarts.llm.quality_model import unpack_features
from geomarts.llm.toxicity import MAX_TRAINING_SENTENCES, _Remembered, evidence, noisy_or, sentence_scores, toxicity_scores
from geomarts.llm.toxicity import train_toxicity_model
from odd_texts import ODD


def held_out_accuracy(rows, labels):
    checked = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    return np.mean([a == b for a, b in checked])


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    rows = quality_scores(docs, train_quality_model(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert held_out_accuracy(rows, {r.doc_id: r.quality for r in labels.collect()}) > 0.93


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    rows = toxicity_scores(docs, train_toxicity_model(docs, labels)).collect()
    assert held_out_accuracy(rows, {r.doc_id: r.toxic for r in labels.collect()}) > 0.95


def test_offending_sentence_is_found(spark, documents):
    # Made-up sentences; "grobble" stands for an insult.
    clean = [(i, f"number {i} is fine. we walked home") for i in range(160)]
    toxic = [(i, f"number {i} is fine. you grobble. we walked home") for i in range(160, 240)]
    labels = spark.createDataFrame([(i, int(i >= 160)) for i in range(240)], "doc_id long, toxic int")
    model = train_toxicity_model(documents(clean + toxic), labels)
    spans = [s for s in sentence_scores(b"all good. what a Grobble! bye", _Remembered(model)) if s[2] > 0.5]
    assert [(a, b) for a, b, _ in spans] == [(9, 24)]


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents(ODD)
    labels = spark.createDataFrame([(4, None, None), (4, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for labelled in (labels, labels.where("false")):
        assert quality_scores(docs, train_quality_model(docs, labelled)).count() == len(ODD)
        assert toxicity_scores(docs, train_toxicity_model(docs, labelled)).count() == len(ODD)
        assert quality_scores(docs.where("false"), train_quality_model(docs.where("false"), labelled)).count() == 0
        assert toxicity_scores(docs.where("false"), train_toxicity_model(docs.where("false"), labelled)).count() == 0


def test_what_training_gathers_does_not_follow_text_length(spark, documents):
    rng = np.random.default_rng(4)
    noise = bytes(rng.integers(0, 256, 3_000_000, np.uint8))
    for text in (None, b"", b"short", noise[:5000], noise):
        features = ngram_features(text)
        assert len(pack_features(features)) <= FEATURES // 8 + 4
        assert np.array_equal(unpack_features(pack_features(features)), features)
    index = {f"w{i}$".encode(): i for i in range(1000)}
    text = ". ".join(f"w{i % 1000} w{i * 7 % 999}" for i in range(100_000)).encode()
    assert len(evidence(text, index)) == MAX_TRAINING_SENTENCES
    assert evidence(b"w1 and w2. w3! w2 w1 w1. nothing", index) in ([(2, 1, 2), (1, 3)], [(1, 3), (2, 1, 2)])


def test_very_long_training_texts(spark, documents):
    # Made-up texts of about 300,000 characters; "grobble" stands for an insult.
    body = " ".join(f"we saw house {i} and went on." for i in range(10_000))
    rows = [(i, f"{body} you {'grobble' if i % 2 else 'walker'}{i % 5}. {body}") for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(80)], "doc_id long, toxic int, quality int")
    docs = documents(rows)
    assert {r.doc_id: r.predicted for r in toxicity_scores(docs, train_toxicity_model(docs, labels)).collect()} == {
        i: i % 2 for i in range(80)
    }
    assert quality_scores(docs, train_quality_model(docs, labels)).count() == 80


def test_toxicity_is_the_noisy_or_of_sentences():
    assert noisy_or([]) == 0 and np.isclose(noisy_or([0.5, 0.2, 0.1]), 1 - 0.5 * 0.8 * 0.9)

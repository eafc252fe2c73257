"""Held-out accuracy of the text classifiers on small made-up texts, and their results for odd rows."""

from __future__ import annotations

import random

import pytest

from feedstar.llm.language_id import predict_language, train_language_model
from feedstar.llm.quality_classifier import score_quality, train_quality
from feedstar.llm.storage import Workspace
from feedstar.llm.toxicity import score_toxicity, train_toxicity
from feedstar.llm.training import labelled_sample

SYLLABLES = {"aa": "tho ren ing sta lek", "bb": "quo vir ça né ou"}  # two invented languages


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(600):
        lang = "aa" if i % 3 else "bb"
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(60)]
        toxic, bad = i % 5 == 0, i % 4 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grumpf", "blarghy"])  # invented insults
        if bad:
            words = [w + "###" for w in words]
        docs.append((i, " ".join(words), lang, "x"))
        labels.append((i, int(not bad), int(toxic)))
    odd = [(1000, None, None, None), (1001, "", "aa", "x"), (1002, "12 34 !!", None, "x"), (1003, "a" * 50_000, "aa", "x")]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("train, score, label", [(train_toxicity, score_toxicity, "toxic"), (train_quality, score_quality, "quality")])
def test_classifiers_on_held_out_texts(tables, train, score, label):
    docs, labels = tables
    model = train(docs, labels.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in score(docs, model).collect()}
    truth = {r.doc_id: r[label] for r in labels.where("doc_id % 2 = 1").collect()}
    assert len(found) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert sum(found[i].predicted == x for i, x in truth.items()) / len(truth) > 0.95


def test_classifier_without_labels_scores_every_row(tables):
    docs, labels = tables
    assert score_toxicity(docs, train_toxicity(docs, labels.limit(0))).where("predicted = 0").count() == 604


def test_one_long_text_does_not_displace_the_others(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "repeat('w ', if(id % 10 = 3, 9000, 5)) as text", "'aa' as lang")

    def count_words(batches):
        import pyarrow as pa
        for batch in batches:
            n = pa.array([len(x.split()) for x in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], batch["lang"], n, n], ["doc_id", "label", "lang", "n_words", "n"])

    sample = labelled_sample(docs, docs.selectExpr("doc_id", "1 as toxic"), "toxic", count_words, "n bigint", Workspace(spark, "test"), words=8000)
    assert sorted(r.doc_id for r in sample) == [i for i in range(40) if i % 10 != 3]


def test_languages(tables):
    docs, _ = tables
    found = {r.doc_id: r for r in predict_language(docs, train_language_model(docs.where("doc_id % 2 = 0"))).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 3 else "bb") for i in range(1, 600, 2))
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert predict_language(docs, train_language_model(docs.limit(0))).where("lang_pred = 'und'").count() == 604


def _learned(spark, rows):
    return train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def _predicted(spark, model, texts):
    return [r.lang_pred for r in predict_language(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()]


def test_texts_without_letters_have_no_language(spark):
    model = _learned(spark, [(1, "one two three", "en")])
    assert _predicted(spark, model, ["½ 100", "x² + ²", "Ⅷ 8", None, "", "_", "日本", "é"]) == ["und", "en", "und", "und", "und", "und", "en", "en"]


def test_a_language_of_few_texts_draws_none_of_another(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(3, 8))) for _ in range(3000)]
    rows = [(i, " ".join(draw.choices(words, k=12)), "aa") for i in range(4000)]
    rows += [(5000 + i, f"żółć gęśl jaźń ślimak źdźbło {i}", "bb") for i in range(3)]
    model = _learned(spark, rows)
    assert set(_predicted(spark, model, [" ".join(draw.choices(words, k=4)) for _ in range(300)])) == {"aa"}
    assert _predicted(spark, model, ["gęśl jaźń"]) == ["bb"]


def test_a_language_of_one_repeated_text_is_learned(spark):
    for text in ("uno dos", "tres cuatro cinco", "seis siete"):
        rows = [(i, text, "es") for i in range(20_000)] + [(-1, "one two three", "en")]
        assert set(_learned(spark, rows).languages) == {"en", "es"}

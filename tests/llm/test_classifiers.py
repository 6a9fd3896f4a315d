"""Tests for the quality and language classifiers on synthetic held-out and edge-case rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from isohyet.llm import quality
from isohyet.llm.language import fit_language, identify_language
from isohyet.llm.sampling import collect_labelled_sample, should_sample_text
from tests.llm.corpora import make_documents_df

SYLLABLES = {
    "north": "ska tor vin del ung ett".split(),
    "south": "la mi so re na del".split(),
    "east": "ка то ви де ру на".split(),
}


def generate_language_text(language, seed, n_words=40):
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def generate_low_quality_text(seed, n_words=40):
    return generate_language_text("north", seed, n_words).replace(
        " ", " ### " if seed % 2 else " | "
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_labelled_documents_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (
            n,
            (
                generate_language_text("north", n)
                if n % 3
                else generate_low_quality_text(n)
            ),
        )
        for n in range(120)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(120)]
    edge_case_rows = [(200, None), (None, "no id"), rows[0]]
    edge_case_labels = [(200, 0), (None, 1), (5, None), (7, 9), (999, 1), label_rows[0]]
    corpus = make_documents_df(
        spark, rows + edge_case_rows, clashing=("label", "lot", "quality")
    )
    return quality.fit_quality(corpus, labels(spark, label_rows + edge_case_labels))


@pytest.fixture(scope="module")
def language_model(spark):
    languages = ["north"] * 90 + ["south"] * 40 + ["east"] * 10
    rows = [
        (n, generate_language_text(lang, n), lang) for n, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (200, None, "void"),
        (201, "123", "void"),
        (202, "abc", None),
        (None, "la", "south"),
    ]
    return fit_language(
        make_labelled_documents_df(spark, [*rows, *edge_case_rows, rows[0]]).withColumn(
            "label", F.lit(1)
        )
    )


def test_quality_model_classifies_unseen_texts(spark, quality_model):
    doc_sizes = enumerate(range(20, 80), start=500)
    rows = [
        (
            n,
            (
                generate_language_text("north", n, size)
                if n % 3
                else generate_low_quality_text(n, size)
            ),
        )
        for n, size in doc_sizes
    ]
    scores = quality.score_quality(
        make_documents_df(spark, rows, ["score"]), quality_model
    ).collect()
    assert len(scores) == 60
    assert all((row.score > 0.5) == (row.doc_id % 3 > 0) for row in scores)


def test_quality_model_handles_edge_case_texts(spark, quality_model):
    long_text = generate_language_text("north", 1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + generate_low_quality_text(1)),
        (None, "é"),
        (2, ""),
    ]
    actual = quality.score_quality(
        make_documents_df(spark, rows), quality_model
    ).collect()
    scores = dict(actual)
    assert len(actual) == 6 and all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == pytest.approx(scores[2])
    assert scores[4] < scores[3]


def test_gradients_match_finite_differences():
    texts = [
        generate_language_text("north", 1).encode(),
        generate_low_quality_text(2).encode(),
        b"",
    ]
    targets = np.array([1, 0, 1])
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        *(rng.normal(0, 0.2, w.shape) for w in quality.train([], []))
    )

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - quality.predict_probabilities(model, texts))
        ).mean()

    for weights, gradient in zip(
        model, quality.compute_gradients(model, texts, targets)
    ):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


def test_quality_model_handles_empty_input(spark):
    model = quality.fit_quality(make_documents_df(spark, []), labels(spark, []))
    assert quality.score_quality(make_documents_df(spark, []), model).collect() == []
    assert quality.score_quality(
        make_documents_df(spark, [(1, "a")]), model
    ).collect() == [(1, 0.5)]


def test_language_model_classifies_unseen_texts_with_sparse_weights(
    spark, language_model
):
    languages = list(SYLLABLES) * 20
    rows = [
        (n, generate_language_text(lang, 1000 + n, 6 + n).title())
        for n, lang in enumerate(languages)
    ]
    predictions = identify_language(
        make_documents_df(spark, rows, ["score", "lang_pred"]), language_model
    )
    assert [row.lang_pred for row in sorted(predictions.collect())] == languages
    assert language_model.languages == sorted(SYLLABLES)
    assert (
        len(language_model.weights)
        < (language_model.idf < language_model.idf.max()).sum()
    )


def test_language_model_handles_edge_case_texts(spark, language_model):
    mostly_south = f"{generate_language_text('north', 1, 3)} {generate_language_text('south', 2, 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ — 🙂"),
        (4, mostly_south),
        (None, "del"),
        (2, ""),
    ]
    predictions = identify_language(
        make_documents_df(spark, rows), language_model
    ).collect()
    by_id = {doc_id: (lang, score) for doc_id, lang, score in predictions}
    assert len(predictions) == 6 and by_id[1] == by_id[2] == by_id[3] == ("und", 0.0)
    assert by_id[4][0] == "south"
    assert 1 / 3 < by_id[None][1] < 0.95


def test_language_model_handles_empty_input(spark):
    model = fit_language(make_labelled_documents_df(spark, []))
    assert identify_language(make_documents_df(spark, []), model).collect() == []
    assert identify_language(make_documents_df(spark, [(1, "a")]), model).collect() == [
        (1, "und", 0.0)
    ]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    corpus = make_documents_df(spark, [(n, f"{n:010}") for n in range(1000)])
    labels_df = corpus.selectExpr("doc_id", "doc_id < 50 AS label")
    texts, sampled_labels = collect_labelled_sample(
        corpus, labels_df, 60, 500, balanced=True
    )
    assert len(texts) == 50 and 15 < sum(sampled_labels) < 35
    assert collect_labelled_sample(
        corpus.repartition(5), labels_df, 50, 9999, balanced=True
    ) == (texts, sampled_labels)


def test_sampling_caps_expected_bytes_for_long_texts():
    rng = np.random.default_rng(0)
    sampled_bytes = [
        sum(len(text) for _ in range(10_000) if should_sample_text(text, rng))
        for text in (b"x" * 2**15, b"x" * 2**21)
    ]
    assert (
        sampled_bytes[0] == 10_000 * 2**15 == pytest.approx(sampled_bytes[1], rel=0.25)
    )

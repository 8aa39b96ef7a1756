"""The insults here are invented words, made up for the tests."""

import pickle
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimspark.llm.text_cnn import TrainingConfig, fit_text_cnn, tokenize_and_hash
from claimspark.llm.toxicity import ToxicityClassifier, fit_language_thresholds
from claimspark.session import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import INSULTS, documents, random_toxic_text, random_text

FAST_TRAINING = TrainingConfig(steps=200)


def make_english_docs(spark, rows):
    return documents(spark, rows).withColumn("lang", F.lit("en"))


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def hash_texts(texts: list[str]):
    return tokenize_and_hash(pa.array([text.encode() for text in texts]))


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str]]:
    rng = random.Random(1)
    return [
        (i, random_toxic_text(rng, 80) if i % 6 == 0 else random_text(rng, 80))
        for i in range(1200)
    ]


@pytest.fixture(scope="module")
def classifier(spark, corpus) -> ToxicityClassifier:
    labels = [(i, int(i % 6 == 0)) for i in range(600)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (6, 1),
    ]
    docs = make_english_docs(spark, corpus)
    return ToxicityClassifier.fit(
        docs, make_labels_df(spark, labels), 300, training=FAST_TRAINING
    )


def test_drops_only_toxic_documents_from_holdout_set(spark, corpus, classifier):
    docs = make_english_docs(spark, corpus[600:])
    filtered_df = classifier.drop_toxic(docs)
    assert sorted(collect_rows(filtered_df)) == collect_rows(
        docs.filter("doc_id % 6 > 0")
    )


def test_handles_null_empty_duplicate_and_large_documents(spark, classifier):
    insult = f"{INSULTS[0].upper()}!!! «{INSULTS[1]}»,{INSULTS[2]}s"
    padding = random_text(random.Random(2), 1000) * 400
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "ba"),
        (3, "ba"),
        (4, "ce"),
        (None, "di"),
        (5, padding),
    ]
    toxic_rows = [(4, insult), (None, insult), (6, f"{padding} {insult}")]
    docs = documents(spark, clean_rows + toxic_rows).withColumn(
        "lang", F.lit(None).cast("string")
    )
    scores = dict(collect_rows(classifier.judge(docs).select("doc_id", "score")))
    assert 0 <= scores[1] == scores[2] < 0.5 < scores[6] <= 1
    filtered_rows = collect_rows(classifier.drop_toxic(docs).select("doc_id", "text"))
    assert sorted(filtered_rows, key=repr) == sorted(clean_rows, key=repr)


def test_classifier_fit_on_empty_input_rejects_nothing(spark):
    docs = make_english_docs(spark, [(1, INSULTS[0])])
    empty_df = make_english_docs(spark, [])
    untrained = ToxicityClassifier.fit(empty_df, make_labels_df(spark, []))
    assert untrained.drop_toxic(docs).count() == 1
    assert collect_rows(untrained.judge(empty_df)) == []


def test_fitting_and_scoring_use_little_driver_memory(spark, corpus, classifier):
    docs = make_english_docs(spark, corpus)
    labels = make_labels_df(spark, [(i, int(i % 6 == 0)) for i in range(600)])
    tracemalloc.start()
    try:
        scored_df = ToxicityClassifier.fit(
            docs, labels, 300, training=FAST_TRAINING
        ).judge(docs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 << 20
    assert sorted(collect_rows(scored_df)) == sorted(
        collect_rows(classifier.judge(docs))
    )


def test_model_pickled_after_scoring_is_small_and_gives_same_scores(corpus, classifier):
    hashed_texts = hash_texts([text for _, text in corpus[:50]])
    scores = classifier.network.scores(hashed_texts)
    serialized = pickle.dumps(classifier.network)
    assert len(serialized) < 1 << 20
    assert np.array_equal(pickle.loads(serialized).scores(hashed_texts), scores)


def test_thresholds_are_fit_per_language(spark):
    examples = [
        ("low", 0.1, 0),
        ("low", 0.305, 1),
        ("high", 0.705, 0),
        ("high", 0.9, 1),
    ] * 20
    examples += [("even", 0.1, 0), ("even", 0.9, 1), ("few", 0.05, 1)]
    scored_df = create_small_df(spark, examples, "lang string, score double, toxic int")
    thresholds = dict(collect_rows(fit_language_thresholds(scored_df)))
    assert thresholds == {"low": 0.3, "high": 0.71, "even": 0.5, "few": 0.5}


def test_thresholds_reflect_full_label_distribution_when_negatives_are_downsampled(
    spark,
):
    # Identical texts get the same score, so predictions depend only on each language's toxic rate.
    docs = documents(spark, [(i, "ba ce di") for i in range(4000)])
    docs = docs.withColumn("lang", F.expr("if(doc_id < 1000, 'rude', 'polite')"))
    labels = make_labels_df(spark, [(i, int(i < 700)) for i in range(4000)])
    model = ToxicityClassifier.fit(docs, labels, 700, training=TrainingConfig(steps=20))
    predictions = model.judge(docs).select("lang", "rejected").distinct()
    assert sorted(collect_rows(predictions)) == [("polite", False), ("rude", True)]


def test_wide_conv_filters_learn_word_order():
    rng = random.Random(3)
    labels = np.arange(800) % 2
    texts = [
        f"{random_text(rng, 5)} {['off buzz', 'buzz off'][y]} {random_text(rng, 5)}"
        for y in labels
    ]
    config = TrainingConfig(word_dropout=0.0, shrinkage=0.0005)
    model = fit_text_cnn(hash_texts(texts[:600]), labels[:600], odds=1, training=config)
    assert (
        np.mean((model.scores(hash_texts(texts[600:])) >= 0.5) == labels[600:]) >= 0.95
    )


def test_gradients_match_finite_differences(corpus):
    hashed_texts = hash_texts([text for _, text in corpus[:24]])
    labels = np.arange(24) % 2
    model = fit_text_cnn(hashed_texts, labels, odds=1, training=TrainingConfig(steps=2))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.scores(hashed_texts))).mean()

    for name, gradient in model.gradients(hashed_texts, labels).items():
        weights = getattr(model, name)
        max_idx = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        weights[max_idx] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient[max_idx], rel=0.05
        ), name
        weights[max_idx] -= 1e-4


def test_batch_scores_match_individual_scores(corpus, classifier):
    texts = [text for _, text in corpus[:300]]
    individual_scores = [
        classifier.network.scores(hash_texts([text]))[0] for text in texts
    ]
    assert classifier.network.scores(hash_texts(texts)) == pytest.approx(
        individual_scores, rel=1e-4
    )

"""Test word vectors, network training and calibration, and classifier accuracy on unseen texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    create_dataframe,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import table
from tierfit.llm.network import calibrate_temperature, train_network
from tierfit.llm.quality_classifier import (
    train_word_vectors,
    score_quality,
    train_quality_classifier,
)
from tierfit.llm.texts import TokenizedTexts


def labelled_text(n):
    """Return ``(text, label)``: synthetic prose labelled 1, or one of three corrupted variants labelled 0."""
    words = generate_text(n, 30 + n % 90).split()
    corrupted = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(np.repeat(words[:5], 15)),
    ]
    return (corrupted[n % 8], 0) if n % 8 < 3 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def corpus(spark):
    docs = create_dataframe(
        spark,
        [make_document(n, labelled_text(n)[0]) for n in range(160)]
        + [make_document(160, None)],
    )
    labels = table(
        spark, doc_id=range(161), quality=[labelled_text(n)[1] for n in range(161)]
    )
    return docs, labels, train_word_vectors(docs)


@pytest.fixture(scope="module")
def classifier(corpus):
    return train_quality_classifier(*corpus)


def test_classifies_unseen_texts_correctly(classifier):
    texts, labels = zip(*map(labelled_text, range(1000, 1200)))
    assert np.array_equal(
        classifier.score(pa.array(texts))["quality_score"] >= 0.7, labels
    )


def test_words_with_same_neighbours_have_same_context_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "one red door", "cat", "door"]
    vectors = train_word_vectors(
        create_dataframe(
            spark, [make_document(*item) for item in enumerate(texts)], partitions=2
        )
    )
    cat, dog, red = vectors.of(pa.array(["cat", "dog", "red"]))[
        :, : vectors.contexts.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ red) < 0.6


def test_context_vectors_are_normalized_sums_of_neighbour_index_vectors(corpus):
    sums = np.zeros_like(corpus[2].contexts)
    for n in range(160):
        hashes = [
            xxhash.xxh64_intdigest(word.encode(), 42)
            for word in labelled_text(n)[0].split()
        ]
        for word_hash, neighbour_hash in (*pairwise(hashes), *pairwise(hashes[::-1])):
            for chunk in (
                neighbour_hash >> shift & 0xFFFF for shift in (0, 16, 32, 48)
            ):
                sums[
                    word_hash % (2**31 - 1) % len(sums), chunk // 2 % sums.shape[1]
                ] += (1 if chunk % 2 else -1)
    expected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    np.testing.assert_allclose(corpus[2].contexts, expected, atol=1e-6)


def test_scores_match_per_document_forward_pass(corpus, classifier):
    network = classifier.network
    for row in score_quality(corpus[0].dropna(), classifier).collect():
        embeddings = classifier.vectors.of(pa.array(row.text.split())).astype(float)
        pooled = np.array(
            [
                *embeddings.mean(axis=0),
                *np.abs(np.diff(embeddings, axis=0)).mean(axis=0),
                1 / len(embeddings),
            ]
        )
        hidden = (
            (pooled - network.mean) / network.scale @ network.hidden_weights
            + network.hidden_bias
        ).clip(0)
        logit = (
            hidden @ network.output_weights + network.output_bias
        ).item() / network.temperature
        assert row.quality_score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_pooling_covers_every_word_of_a_long_text(corpus):
    vectors = corpus[2]
    words = (generate_text(1, 5000) + " END!!" * 3000).split()
    embeddings = vectors.of(pa.array(words)).astype(float)
    expected = [
        *embeddings.mean(axis=0),
        *np.abs(np.diff(embeddings, axis=0)).mean(axis=0),
        1 / len(words),
    ]
    assert vectors.pool(TokenizedTexts.of(pa.array(["other", " ".join(words)])))[
        1
    ] == pytest.approx(expected, abs=1e-5)


def test_network_learns_calibrated_probabilities_on_noisy_xor():
    rng = np.random.default_rng(0)
    inputs = rng.choice([-1.0, 1.0], (6000, 2)) + rng.normal(0, 0.1, (6000, 2))
    true_probs = np.where(inputs[:, 0] * inputs[:, 1] > 0, 0.85, 0.15)
    network = train_network(inputs, (rng.random(6000) < true_probs).astype(int))
    assert np.abs(network.probabilities(inputs) - true_probs).mean() < 0.03


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert calibrate_temperature(
        3 * logits, rng.random(20_000) < 1 / (1 + np.exp(-logits))
    ) == pytest.approx(3, rel=0.05)


def test_training_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, corpus, classifier
):
    docs, labels, vectors = corpus
    invalid_labels = table(
        spark, doc_id=[None, 3, 999, 500, 500], quality=[1, None, 0, 0, 1]
    )
    noisy_docs = with_conflicting_columns(
        docs.union(docs).union(
            create_dataframe(spark, [make_document(500, "disputed")])
        ),
        "features",
    )
    retrained = train_quality_classifier(
        noisy_docs,
        with_conflicting_columns(labels.union(labels).union(invalid_labels)),
        vectors,
    )

    assert np.array_equal(
        train_word_vectors(docs.repartition(7)).contexts, vectors.contexts
    )
    assert np.array_equal(
        retrained.network.hidden_weights, classifier.network.hidden_weights
    )


def test_scores_all_edge_case_texts(spark, classifier):
    rows = [
        make_document(None, text, None, None)
        for text in (*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x" * 600_000)
    ]
    result = score_quality(
        with_conflicting_columns(create_dataframe(spark, rows), "quality_score"),
        classifier,
    ).collect()

    assert len(result) == len(rows) and extra_columns_preserved(result)
    assert (
        len({(row.text, row.quality_score) for row in result})
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert all(
        (
            0 < row.quality_score < 1
            if (row.text or "").strip()
            else row.quality_score == 0
        )
        for row in result
    )


def test_score_is_one_half_without_labels(corpus):
    docs, labels, vectors = corpus
    assert train_quality_classifier(docs, labels.limit(0), vectors).score(
        pa.array(["a b"])
    )["quality_score"] == [0.5]

"""Tests for language identification filters against exact n-gram sets and on unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_document,
    create_dataframe,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tierfit.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_filters,
)

TRAINING_DOCS = [
    make_document(n, generate_text(n, 150, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 8)
]


@pytest.fixture(scope="module")
def filters(spark):
    invalid_docs = [
        make_document(100, None),
        make_document(101, "unlabelled words", None),
        make_document(None, "", "south"),
    ]
    return train_language_filters(
        with_conflicting_columns(
            create_dataframe(spark, TRAINING_DOCS + invalid_docs), "ngram", "n"
        )
    )


def ngrams(text):
    return [f" {text} "[i : i + n] for n in (3, 5) for i in range(len(text) + 3 - n)]


def test_identifies_language_of_unseen_texts(filters):
    langs = list(SYLLABLES) * 20
    predictions = filters.identify(
        pa.array(
            [generate_text(-n, 3 + n, lang).upper() for n, lang in enumerate(langs)]
        )
    )
    assert (
        list(predictions["lang_pred"]) == langs
        and predictions["lang_score"].min() > 0.7
    )


def test_long_text_is_scored_without_truncation(filters):
    predictions = filters.identify(
        pa.array(
            [
                f"{generate_text(1, 60_000, 'north')} {generate_text(2, 120_000, 'south')}"
            ]
        )
    )
    assert (
        predictions["lang_pred"][0] == "south"
        and 0.5 < predictions["lang_score"][0] < 0.75
    )


@pytest.mark.parametrize("cells", [16, 1.5])
def test_scores_match_exact_hit_rate_despite_false_positives(spark, cells):
    model = train_language_filters(
        create_dataframe(spark, TRAINING_DOCS), cells_per_ngram=cells
    )
    text = (
        generate_text("new", 1500)
        + " "
        + "".join(random.Random(1).choices("αβγδεζηθικλμνξοπρτυφχψω", k=9000))
    )
    known_ngrams = {
        ngram
        for row in TRAINING_DOCS
        if row["lang"] == "north"
        for ngram in ngrams(row["text"])
    }
    hit_rate = sum(ngram in known_ngrams for ngram in ngrams(text)) / len(ngrams(text))

    assert (model.sliced.false_positive_rates.max() > 0.3) == (cells < 16)
    assert model.identify(pa.array([text]))["lang_score"][0] == pytest.approx(
        hit_rate, abs=0.02
    )


def test_training_excludes_foreign_quotations_from_filters(spark):
    docs_with_quotes = [
        make_document(
            n,
            f"{generate_text(n, 1900, 'south')} {generate_text(-n, 100, 'north')}",
            "south",
        )
        for n in range(20)
    ]
    model = train_language_filters(
        create_dataframe(
            spark,
            docs_with_quotes
            + [make_document(n, generate_text(n, 2000)) for n in range(20)],
        )
    )
    predictions = model.identify(
        pa.array(
            [f"{generate_text('new', 70, 'north')} {generate_text('new', 30, 'south')}"]
        )
    )
    assert predictions["lang_pred"][0] == "north"


def test_retains_documents_of_language_with_mostly_rare_ngrams(spark):
    # Synthetic data: an alphabet so large that almost every n-gram is unique.
    letters = [chr(0x4E00 + offset) for offset in range(3000)]
    large_alphabet_docs = [
        make_document(
            1000 + n, "".join(random.Random(n).choices(letters, k=300)), "wide"
        )
        for n in range(20)
    ]
    docs = create_dataframe(spark, TRAINING_DOCS + large_alphabet_docs)
    filtered_rows = filter_by_language_score(
        docs, train_language_filters(docs, min_share=1e-4)
    ).collect()
    assert len(filtered_rows) == len(TRAINING_DOCS + large_alphabet_docs)
    assert all(
        row.lang_pred == row.lang and row.lang_score > 0.9 for row in filtered_rows
    )


def test_rare_ngrams_are_excluded_once_coverage_is_reached(spark):
    # Synthetic data: one outlier document in a different script among regular documents.
    docs = create_dataframe(
        spark,
        [
            *(make_document(n, generate_text(n, 2000)) for n in range(20)),
            make_document(20, "αβγδεζηθικλμνξοπρ"),
        ],
    )
    filtered_df = filter_by_language_score(
        docs, train_language_filters(docs, min_share=1e-4)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(20))


@pytest.mark.parametrize("max_bytes", [1 << 26, 12_000, 1000])
def test_sharded_and_unsharded_filters_match_exact_ngram_sets(spark, max_bytes):
    langs = list(SYLLABLES)
    mixed_texts = [
        f"{generate_text(-n, 200, langs[n % 3])} {generate_text(-n, 300 + 50 * n, langs[(n + 1) % 3])}"
        for n in range(1, 13)
    ]
    rows = [
        make_document(n, text)
        for n, text in enumerate([*mixed_texts, mixed_texts[0], None, "", "12"])
    ]
    model = train_language_filters(
        create_dataframe(spark, TRAINING_DOCS), min_ratio=0, max_bytes=max_bytes
    )
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "row", "document", "lang_score"
    )
    predictions = identify_language(docs, model).orderBy("doc_id").collect()

    ngrams_by_lang = {
        lang: {
            ngram
            for row in TRAINING_DOCS
            if row["lang"] == lang
            for ngram in ngrams(row["text"])
        }
        for lang in langs
    }
    for row in predictions[:-3]:
        hit_rates = {
            lang: np.mean([ngram in ngrams_by_lang[lang] for ngram in ngrams(row.text)])
            for lang in langs
        }
        assert row.lang_pred == max(hit_rates, key=hit_rates.get)
        assert row.lang_score == pytest.approx(hit_rates[row.lang_pred], abs=0.02)
    assert [(row.lang_pred, row.lang_score) for row in predictions[-3:]] == [
        ("und", 0)
    ] * 3 and extra_columns_preserved(predictions)
    assert (
        max_bytes == 1 << 26
        or max(len(row.masks) for row in model.table.collect()) <= max_bytes
    )


def test_handles_skewed_ngram_counts_across_languages(spark, large_batches):
    # Synthetic data: an alphabet so large that almost every n-gram is unique.
    letters = [chr(0x4E00 + offset) for offset in range(3000)]
    rows = [
        make_document(n, "".join(random.Random(n).choices(letters, k=20_000)), "wide")
        for n in range(50)
    ]
    rows += [make_document(n, chr(0x6000 + n) * 9, f"tiny {n}") for n in range(176)]
    docs = create_dataframe(spark, rows)
    predictions = (
        identify_language(docs, train_language_filters(docs, max_bytes=1 << 23))
        .drop("text")
        .collect()
    )
    assert len(predictions) == len(rows) and all(
        row.lang_pred == row.lang and row.lang_score > 0.99 for row in predictions
    )


def test_corroboration_rejects_labelled_noise_in_training_data(spark):
    # Synthetic data: enough random letters that most trigrams occur more than once.
    noise_texts = [
        "".join(random.Random(n).choices("αβγδεζηθικλμνξοπρστυφχψω", k=1500))
        for n in range(20)
    ]
    clean_docs = [make_document(n, generate_text(n, 1000)) for n in range(40)] + [
        make_document(40, generate_text(0, 90, "east"), "east")
    ]
    docs = create_dataframe(
        spark,
        clean_docs
        + [
            make_document(100 + n, text)
            for n, text in enumerate(noise_texts + noise_texts[:3])
        ],
    )
    filtered_df = filter_by_language_score(
        docs, train_language_filters(docs, corroborate=True)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(41))


def test_supports_more_than_64_languages(spark):
    def make_text(seed, lang_index):
        return "".join(
            random.Random(seed).choices(
                [chr(0x4E00 + 3 * lang_index + offset) for offset in range(3)], k=400
            )
        )

    model = train_language_filters(
        create_dataframe(
            spark, [make_document(n, make_text(0, n), f"lang{n}") for n in range(70)]
        )
    )
    predictions = model.identify(pa.array([make_text(1, n) for n in range(70)]))
    assert list(predictions["lang_pred"]) == [f"lang{n}" for n in range(70)]


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_rejected(
    spark, filters
):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 15 😀",
        "́",
        "ξ",
        generate_text(99, 30),
        generate_text(99, 30),
    ]
    docs = with_conflicting_columns(
        create_dataframe(
            spark, [make_document(n, text, None) for n, text in enumerate(texts)]
        ),
        "lang_pred",
    )
    predictions = identify_language(docs, filters).orderBy("doc_id").collect()

    assert [(row.lang_pred, row.lang_score) for row in predictions[:6]] == [
        ("und", 0)
    ] * 5 + [(filters.languages[0], 0)]
    assert predictions[6].lang_score == predictions[
        7
    ].lang_score and extra_columns_preserved(predictions)
    assert sorted(
        row.doc_id for row in filter_by_language_score(docs, filters).collect()
    ) == [6, 7]


def test_ties_are_broken_by_training_size_then_language_name(spark):
    model = train_language_filters(
        create_dataframe(
            spark, [make_document(0, "same words", lang) for lang in "accbb"]
        )
    )
    assert model.identify(pa.array(["same words"]))["lang_pred"][0] == "b"


def test_language_is_undetermined_without_training_text(spark):
    docs = create_dataframe(
        spark,
        [
            make_document(1, "some words", None),
            make_document(2, "12", None),
            make_document(3, None),
        ],
    )
    empty_model = train_language_filters(docs)
    assert empty_model.identify(pa.array(["some words"]))["lang_pred"] == ["und"]
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_model).collect()
    ] == [1]

"""Tests for language identification on held-out documents and synthetic languages."""

import math
import zlib

import pytest

from rostrum.llm import queries
from rostrum.llm.language_id import LanguageModel
from tests.comparison import assert_same_rows
from tests.llm.brute_force import backoff_languages
from tests.llm.corpus import make_documents, random_text, read_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("early", "abab abba baab cab both both"),
        ("late", "xyxy yxxy zyx ababab ézé both"),
    ]
    return LanguageModel.fit(
        spark.createDataFrame([*rows, (None, "qq"), ("late", None)], LABELLED_SCHEMA)
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    rows = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_backs_off_from_words_to_shorter_ngrams(spark, model):
    expected = {
        **{
            "ababab": "late",
            "abbab": "early",
            "cc": "early",
            "ÉÉ": "late",
            "qq": "early",
        },
        **{
            None: "und",
            "": "und",
            "12 \u0301 — 😀": "und",
            "cab " * 90_000 + "zyx " * 200_000: "late",
        },
    }
    docs = make_documents(spark, [(None, text) for text in [*expected, "ÉÉ"]])
    predictions = model.identify(docs)
    assert predictions.columns == [*docs.columns, "lang_pred", "score"]
    assert_same_rows(
        predictions.select("text", "lang_pred"), [*expected.items(), ("ÉÉ", "late")]
    )


def test_score_reflects_word_frequencies(spark, model):
    scores = model.identify(
        make_documents(spark, enumerate(["Both", "both both", "qq", None]))
    )
    expected = [(0, 2 / 3), (1, 1 / (1 + 2 ** -math.sqrt(2))), (2, 0.5), (3, 0.0)]
    assert_same_rows(scores.select("doc_id", "score"), expected, tolerance=1e-6)


def test_filters_out_unidentified_documents(spark, model):
    docs = make_documents(spark, enumerate(["cab", "zyx", "qq", None, "42"]))
    assert_same_rows(model.keep_identified(docs), docs.filter("doc_id < 2"))
    assert_same_rows(
        model.keep_identified(docs, languages=["late"]), docs.filter("doc_id = 1")
    )


def test_fit_respects_max_entries_and_accepts_empty_input(spark):
    rows = [
        ("early", random_text(1, 5000, "abcdefg")),
        ("late", random_text(2, 5000, "efghijk")),
    ]
    bounded_model = LanguageModel.fit(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_entries=500
    )
    docs = make_documents(spark, [(1, random_text(3, 9, "efghijk"))])
    assert 0 < len(bounded_model.lexicon.words) <= 500
    assert bounded_model.identify(docs).first().lang_pred == "late"
    empty_model = LanguageModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert empty_model.identify(docs).first()[-2:] == ("und", 0.0)
    assert_same_rows(empty_model.keep_identified(docs), docs)


@pytest.mark.parametrize("max_entries", [0, 300, 10**6])
def test_scores_match_brute_force_for_any_broadcast_limit(spark, max_entries):
    alphabets = {"early": "abcdé", "middle": "cdéf𐐨", "late": "éf𐐨日本"}
    rows = [
        (lang, random_text(1, 2000, alphabet)) for lang, alphabet in alphabets.items()
    ]
    texts = [random_text(seed, 1 + seed % 5, "abcdéf𐐨日本qz") for seed in range(60)]
    texts += [random_text(1, 3, alphabet) for alphabet in alphabets.values()] + [
        "cdé" * 50_000,
        "qz",
    ]
    model = LanguageModel.fit(spark.createDataFrame(rows, LABELLED_SCHEMA), max_entries)
    predictions = model.predict(make_documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *prediction)
        for doc_id, prediction in enumerate(backoff_languages(rows, texts))
    ]
    assert len(model.lexicon.words) <= max_entries
    assert_same_rows(
        predictions.select("doc_id", "lang_pred", "score"), expected, tolerance=1e-6
    )

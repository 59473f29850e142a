"""Tests for decontamination, comparing the positional index with a brute-force scan."""

import random

import pytest

from rostrum.llm import queries, queries_sql
from rostrum.llm.decontamination import PositionalIndex, decontaminate
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.brute_force import benchmark_hits, proximity_hits
from tests.llm.corpus import make_documents, random_text


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def test_benchmark_overlap_matches_sql(spark, medium_dir):
    report = queries.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(report, queries_sql.BENCHMARK_OVERLAP, medium_dir)


def test_overlap_handles_edge_cases_across_segments_and_blocks(
    spark, session_conf, monkeypatch
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("rostrum.llm.decontamination.WINDOWS_PER_BLOCK", 5)
    passage = random_text(1, 14).split()
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (2, "Été X9"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless"), (5, "la " * 12), (6, " ".join(passage[2:12]))]
    rows = [
        *[
            (0, None),
            (1, ""),
            (2, " ".join(passage[:5])),
            (3, " ".join(passage[5:])),
            (4, "..."),
        ],
        *[(5, ",\n".join(passage).upper())] * 2,
        *[
            (5, "été x9, Été_x9"),
            (None, "a nameless item"),
            (6, "la " * 9),
            (7, "la " * 300_000),
        ],
        (8, f"{random_text(2, 200_000)} {' '.join(passage[1:12])}"),
    ]
    index = PositionalIndex.build(make_documents(spark, rows), segment_bytes=200)
    hits = benchmark_hits([text for _, text in rows], items)
    expected = [
        (row[0], n_words, len(positions), sorted(ids))
        for row, (n_words, positions, ids) in zip(rows, hits)
    ]
    overlap = index.overlap(make_benchmark(spark, items))
    assert_same_rows(overlap.select("doc_id", "n_words", "n_hit", "items"), expected)


@pytest.mark.parametrize("slop", [0, 3])
def test_proximity_matches_cover_shortest_spans(spark, slop):
    rng = random.Random(slop)
    texts, phrases = (
        [
            " ".join(rng.choices("abcdef", k=rng.randint(1, max_words)))
            for _ in range(25)
        ]
        for max_words in (40, 5)
    )
    index = PositionalIndex.build(make_documents(spark, enumerate(texts)))
    spans = index.matches(
        make_benchmark(spark, list(enumerate(phrases))), slop=slop
    ).collect()
    assert {
        (doc_id, item_id, pos)
        for doc_id, item_id, start, end in spans
        for pos in range(start, end)
    } == {
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, phrase in enumerate(phrases)
        for pos in proximity_hits(text, phrase, slop)
    }


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    docs = make_documents(
        spark, [(1, "a leak"), (1, "clean"), (None, "leak"), (2, None), (2, None)]
    )
    clean_df = decontaminate(docs, make_benchmark(spark, [(1, "Leak")]))
    assert_same_rows(clean_df, docs.filter("text IS NULL OR text = 'clean'"))
    assert_same_rows(decontaminate(docs, make_benchmark(spark, [])), docs)

"""Tests for suffix sorting and substring deduplication against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostrum.llm import queries
from rostrum.llm.hashing import GOLDEN_GAMMA, PolynomialHash
from rostrum.llm.substring_dedup import dedupe_substrings
from rostrum.llm.suffix_sort import sort_suffixes
from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256, remove_duplicate_substrings
from tests.llm.corpus import make_documents, random_text, read_texts


def collect_results(df) -> list[tuple]:
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


# With base 1, all anagrams have the same hash.
@pytest.mark.parametrize("base", [GOLDEN_GAMMA, 1])
@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"ab", b"ba", b"a" * 9, b"\xff"]),
        min_size=1,
        max_size=40,
    )
)
def test_sorts_suffixes_despite_hash_collisions(base, parts):
    data = b"".join(parts)
    starts = np.arange(len(data))
    ends = np.full(len(data), len(data))
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, ends, PolynomialHash(base)
    )
    suffixes = [data[start:] for start in order]
    assert suffixes == sorted(data[start:] for start in starts)
    assert list(lcp) == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_repeated_passages_report_matches_brute_force(spark, small_dir):
    texts = read_texts(small_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), remove_duplicate_substrings(texts.values())
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


@pytest.mark.parametrize(("size", "max_group"), [(1, 5), (14, 3), (14, 10_000)])
def test_small_alphabet_matches_brute_force_for_any_group_size(spark, size, max_group):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("abé", (5, 5, 1), k=rng.randint(0, 150))) for _ in range(60)
    ]
    actual = dedupe_substrings(make_documents(spark, enumerate(texts)), size, max_group)
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(remove_duplicate_substrings(texts, size))
    ]
    assert sorted(collect_results(actual)) == expected


def test_handles_long_periodic_and_boilerplate_texts(spark):
    long_text = random_text(1, 90_000)
    footer = random_text(2, 30)[:100]
    texts = [
        long_text + long_text[262_000:262_300],
        "x" * 300_000,
        "ab " * 500,
        footer[:99],
        footer[:99],
    ]
    texts += [
        random_text(seed, 20) + footer[seed % 2 :] + random_text(-seed - 99, 9)
        for seed in range(3, 80)
    ]
    actual = dedupe_substrings(make_documents(spark, enumerate(texts)), max_group=16)
    assert sorted(collect_results(actual)) == [
        (i, *result) for i, result in enumerate(remove_duplicate_substrings(texts))
    ]


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    text = random_text(1, 40)
    docs = make_documents(
        spark, [(None, text), (7, text), (7, text), (7, "other"), (1, None), (2, "")]
    )
    unchanged_row = (7, [], text.encode())
    expected = [
        (None, [(0, len(text))], b""),
        unchanged_row,
        unchanged_row,
        (7, [], b"other"),
    ]
    assert_same_rows(
        collect_results(dedupe_substrings(docs)),
        [*expected, (1, [], b""), (2, [], b"")],
    )
    assert dedupe_substrings(make_documents(spark, [])).isEmpty()

"""Tests for line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from rostrum.llm import queries
from rostrum.llm.line_dedup import dedupe_lines, drop_repeated_lines
from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_near_duplicate_lines
from tests.llm.corpus import make_documents, random_text, read_texts


def test_repeated_lines_report_matches_brute_force(spark, small_dir):
    texts = read_texts(small_dir)
    expected = list(zip(texts, remove_near_duplicate_lines(texts.values())))
    assert_same_rows(
        queries.repeated_lines(spark, small_dir).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force_for_all_edit_types_and_positions(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("ab😀", k=rng.randint(1, 9))) for _ in range(150)]
    for seed in range(200):
        line = random_text(seed, 9, "abcdefé")[: 19 + seed % 2]
        pos = seed // 2 % (len(line) + 1)
        inserted, n_deleted = rng.choice(
            [("X", 0), ("X", 1), ("", 1), ("XY", 1), ("", 3)]
        )
        lines += [line, line[:pos] + inserted + line[pos + n_deleted :]]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::40]) for start in range(40)]
    actual = dedupe_lines(make_documents(spark, enumerate(texts)), edits).select(
        "doc_id", "text"
    )
    assert_same_rows(actual, list(enumerate(remove_near_duplicate_lines(texts, edits))))


def test_handles_edge_case_rows(spark):
    long_line = random_text(1, 50_000)
    distinct_lines = [f"{n} {n * n} {-n}" for n in range(20_000)]
    cases = [
        (1, None, None, 0, []),
        (2, "", "", 1, []),
        *[(3, "first\n\n \nfirst!\n", "first\n\n \n", 5, [3])] * 2,
        (None, "First", "", 1, [0]),
        (
            4,
            f"{long_line}\n{long_line[:70_001]}?{long_line[70_001:]}",
            long_line,
            2,
            [1],
        ),
        (
            5,
            "\n".join(["first", *distinct_lines]),
            "\n".join(distinct_lines),
            20_001,
            [0],
        ),
    ]
    docs = make_documents(spark, [case[:2] for case in cases])
    actual = dedupe_lines(docs)
    assert actual.columns == [*docs.columns, "n_lines", "removed_lines"]
    expected = [(case[0], *case[2:]) for case in cases]
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "removed_lines"), expected
    )
    expected_docs = make_documents(
        spark, [row[:2] for row in expected if row[0] is not None]
    )
    assert_same_rows(drop_repeated_lines(docs), expected_docs)

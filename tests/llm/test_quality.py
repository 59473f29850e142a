"""Tests for positive-unlabelled (PU) learning of document quality. All spam is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rostrum.llm import queries
from rostrum.llm.quality import extract_style_features, fit_quality, score_quality
from rostrum.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, random_text, read_rows


def make_web_corpus(n_docs: int) -> list[tuple[int, str]]:
    """Generate ``(doc_id, text)`` rows, 30% of which are spam."""
    spam_separators = {0: " $$$ ", 1: "!! BUY ", 2: " | "}
    return [
        (i, random_text(i, 40 + i % 97).replace(" ", spam_separators.get(i % 10, " ")))
        for i in range(n_docs)
    ]


def test_held_out_accuracy_is_independent_of_held_out_and_negative_labels(
    spark, medium_dir, tmp_path
):
    scores = queries.quality_scores(spark, medium_dir)
    scores_by_id = {row.doc_id: row for row in scores.collect()}
    labels = read_rows(medium_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores_by_id.items()
    )
    for quality in (0, 1):
        class_rows = (
            scores_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        )
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.9
        )

    for label in labels:
        flipped = 1 - label["quality"]
        label["quality"] = (
            flipped
            if scores_by_id[label["doc_id"]].held_out
            else label["quality"] or None
        )
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), scores, tolerance=1e-6
    )


def test_estimates_corpus_prior_with_bounded_sample(spark):
    corpus = materialize(
        extract_style_features(make_documents(spark, make_web_corpus(3000)))
    )
    model = fit_quality(corpus.filter("doc_id % 10 > 6"), corpus, max_sample_rows=500)
    assert model.prior == pytest.approx(0.7, abs=0.03)
    misclassified_df = corpus.filter(
        (model.score() >= 0.5) != (F.col("doc_id") % 10 > 2)
    )
    assert misclassified_df.count() < 30


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_cases = [
        (None, "no id"),
        (500, None),
        (501, ""),
        (502, "$$$ " * 500_000),
        *[(503, "twice")] * 2,
    ]
    docs = make_documents(spark, make_web_corpus(200) + edge_cases)
    trusted_ids = spark.createDataFrame(
        [(None,), (9,), *zip(range(9, 900, 10))], "doc_id long"
    )
    scores = score_quality(docs, trusted_ids).select("doc_id", "score").collect()
    assert len(scores) == 206 and len(set(scores)) == 205
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[500] == dict(scores)[501]
    )
    assert {
        row.score for row in score_quality(docs, trusted_ids.limit(0)).collect()
    } == {0.5}
    assert score_quality(make_documents(spark, []), trusted_ids).isEmpty()

"""Tests for the corpus pipeline stages, covering clean documents, edge cases and empty input."""

from pyspark.sql import functions as F

import corpus_pipeline
from rostrum.llm.queries import read_table
from rostrum.sources.scratch import materialize
from tests.llm.corpus import random_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = random_text(99, 12)


def write_tables(spark, data_dir, rows) -> str:
    docs = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    with_conflicting_columns(docs.coalesce(2)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.range(1).select(
        F.col("id").alias("item_id"), F.lit(LEAKED_TEXT).alias("text")
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_text = random_text(1, 300)
    rows = [
        *[(1, f"Site menu\n{clean_text}", "en")] * 2,
        (2, f"Site menu.\n{random_text(2, 30_000)}", None),
        (None, random_text(3, 20), "en"),
        *[(10, None, "en"), (11, "", None), (12, "404", "en")],
        (20, f"Site menu\n{clean_text}", "en"),
        (30, f"{clean_text} and more", "en"),
        (40, f"{random_text(4, 50)} {LEAKED_TEXT}", "en"),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs = read_table(spark, data_dir, "documents")
    expected_ids = [row[0] for row in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [20], [1, 30], [40]]
    ):
        output_df = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert output_df.dtypes == docs.dtypes, name
        assert sorted((row.doc_id for row in output_df.collect()), key=str) == sorted(
            expected_ids, key=str
        ), name
        docs = output_df
    deduped_doc = docs.filter("doc_id = 2").first()
    assert (deduped_doc.text, deduped_doc.n_chars) == (
        random_text(2, 30_000),
        len(deduped_doc.text),
    )

    packed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in packed_rows} == {1, 2, None}
    expected_rows = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert {row[:5] for row in packed_rows} == {row[:5] for row in expected_rows}


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()

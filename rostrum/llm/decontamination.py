"""Detect benchmark contamination in a corpus with a positional inverted index.

The index is partitioned by document into segments of a few megabytes, so even the most frequent
term's posting list is spread across all tasks. Each benchmark n-gram is routed only to segments
that contain its rarest term. Within a segment, its posting lists are intersected shortest first,
each offset by its term's position in the n-gram. Terms are compared as strings, so every match
is exact.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostrum.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    wrap_with_doc_key,
    exclude_documents,
)
from rostrum.llm.postings import DOCUMENT_STARTS, match_windows, write_segments
from rostrum.llm.shards import group_by_shard
from rostrum.llm.words import extract_words
from rostrum.operators.joins import lookup_join
from rostrum.sources.scratch import Workspace, materialize

WINDOW_WORDS = 10
SEGMENT_BYTES = 8 << 20
WINDOWS_PER_BLOCK = 100_000

_INDEX_DDL = (
    f"segment long, n_words long, term string, positions binary, first_word long, doc_id long, "
    f"{DOC_KEY_DDL}"
)
_LOCATION_COLUMNS = ["segment", "first_word"]


def build_inverted_index(
    docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build the inverted index rows for ``docs``. Write them to a table before querying them."""
    schema = StructType.fromDDL(_INDEX_DDL)
    writer = partial(
        write_segments, schema=to_arrow_schema(schema), segment_bytes=segment_bytes
    )
    return wrap_with_doc_key(docs).drop("row").mapInArrow(writer, schema)


@dataclass(frozen=True)
class PositionalIndex:
    """The materialized output of ``build_inverted_index``, reusable across benchmarks.

    A benchmark has the columns ``item_id`` and ``text``. Each item is split into n-grams of
    ``window`` words; a shorter item yields one n-gram, and a null or wordless item yields none.
    An n-gram matches where a document contains its words in order with at most ``slop``
    intervening words; 0 requires the exact phrase. Rows sharing an ``item_id`` form one item.
    """

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index ``docs`` in a scratch table."""
        return cls(materialize(build_inverted_index(docs, segment_bytes)))

    def matches(
        self, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Return the word spans covered by each item's n-grams as ``doc_id, item_id, start, end``.

        Word positions are zero-based and ``end`` is exclusive.
        """
        documents = self._documents().where(F.col("n_words") > 0)
        spans = self._spans(benchmark, window, slop).join(documents, _LOCATION_COLUMNS)
        return spans.select("doc_id", "item_id", "start", "end")

    def overlap(
        self, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
    ) -> DataFrame:
        """Return the key, ``doc_id``, ``n_words``, ``n_hit`` and ``items`` of every indexed row.

        ``n_hit`` counts the words covered by any match, and ``items`` lists the matching item ids.
        Items with a null id count toward ``n_hit`` but are not listed. Null text has no words,
        duplicate rows each get a result, and an empty benchmark matches nothing.
        """
        doc_window = Window.partitionBy(*_LOCATION_COLUMNS).orderBy("start", "end")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        n_new_words = F.greatest(
            F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
        )
        hits = (
            self._spans(benchmark, window, slop)
            .withColumn("newly_hit", n_new_words)
            .groupBy(*_LOCATION_COLUMNS)
            .agg(
                F.sum("newly_hit").alias("n_hit"),
                F.collect_set("item_id").alias("items"),
            )
            .withColumn("has_words", F.lit(True))
        )
        documents = self._documents().withColumn("has_words", F.col("n_words") > 0)
        return documents.join(hits, [*_LOCATION_COLUMNS, "has_words"], "left").select(
            *DOC_KEY,
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.array_sort("items"), F.array()).alias("items"),
        )

    def _documents(self) -> DataFrame:
        return self.table.where(F.col("term").isNull()).drop("term", "positions")

    def _spans(self, benchmark: DataFrame, window: int, slop: int) -> DataFrame:
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        all_postings = self.table.where(F.col("term").isNotNull())
        with Workspace() as workspace:
            ngrams = workspace.store(_benchmark_windows(benchmark, window))
            n_blocks = ngrams.count() // WINDOWS_PER_BLOCK + 1
            ngrams = ngrams.withColumn(
                "block", F.pmod(F.xxhash64("item_id", "words"), n_blocks)
            )
            terms = ngrams.withColumn(
                "term", F.explode(F.array_append("words", DOCUMENT_STARTS))
            )
            query_terms = workspace.store(terms.select("term", "block").distinct())
            postings = lookup_join(all_postings, query_terms, "term", "inner")

            term_counts = postings.where(F.col("term") != DOCUMENT_STARTS)
            term_counts = workspace.store(
                term_counts.select("term", "block", "segment", "n_words")
            )
            term_freq = term_counts.groupBy("term", "block").agg(
                F.sum("n_words").alias("frequency")
            )
            rarest_terms = workspace.store(
                lookup_join(
                    terms.where(F.col("term") != DOCUMENT_STARTS),
                    term_freq,
                    ["term", "block"],
                )
                .groupBy("item_id", "words", "block")
                .agg(
                    F.min(
                        F.struct(F.coalesce("frequency", F.lit(0)), "term")
                    ).term.alias("term")
                )
            )
            candidates = lookup_join(
                term_counts, rarest_terms, ["term", "block"], "inner"
            )

            keys = ["segment", "block"]
            item_type = benchmark.select("item_id").dtypes[0][1]
            return workspace.keep(
                group_by_shard(postings.select(*keys, "term", "positions"), *keys)
                .cogroup(
                    group_by_shard(candidates.select(*keys, "item_id", "words"), *keys)
                )
                .applyInArrow(
                    lambda posting_lists, queries: match_windows(
                        posting_lists, queries, slop
                    ),
                    f"segment long, item_id {item_type}, first_word long, start long, end long",
                )
            )


def _benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct n-grams of each benchmark item as arrays of words."""
    items = benchmark.select("item_id", extract_words("text").alias("words"))
    last_start = F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    return (
        items.where(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", "start", ngram_size).alias("words"))
        .distinct()
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark n-gram, preserving all columns.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    with Workspace() as workspace:
        overlap = PositionalIndex(workspace.store(build_inverted_index(docs))).overlap(
            benchmark, window, slop
        )
        return exclude_documents(
            docs, workspace.keep(overlap.where(F.col("n_hit") > 0).select(*DOC_KEY))
        )

"""Exact substring deduplication with a sparse, distributed suffix array.

Sorting every suffix would shuffle the corpus many times over. Equal strings have equal anchors
(see ``snippets``), so only suffixes at anchors whose fingerprint occurs more than once need
sorting. Spark partitions them by fingerprint, and each task sorts its partition (see
``suffix_sort``). Fingerprints only co-locate candidates; equality is checked on the bytes.

Boilerplate can make one fingerprint a hot key covering much of the corpus. Such skewed groups
(flagged ``crowded``) are reduced to their distinct snippets, which then go through a second pass
with whole windows as n-grams.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.llm.arrays import BLOCK_BYTES
from rostrum.llm.documents import DOC_KEY, DOC_KEY_DDL, wrap_with_doc_key
from rostrum.llm.snippets import (
    cut_out,
    extract_snippets,
    find_repeats,
    list_fingerprints,
)
from rostrum.operators.joins import lookup_join, union_all
from rostrum.sources.scratch import Workspace

MIN_REPEAT_BYTES = 100
# Longer n-grams produce fewer chance matches, but need more anchors.
NGRAM_FRACTION = 0.37
MAX_GROUP_SIZE = 1024

_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
_SPAN_DDL = f"{DOC_KEY_DDL}, start long, end long"


def dedupe_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Earlier means in an earlier document or at a lower offset in the same one, in the original
    input. For every row, returns ``doc_id``, ``n_bytes``, ``removed`` (the merged spans, as
    ``start`` and ``end`` UTF-8 byte offsets) and ``kept`` (the remaining bytes, as binary, since
    a removal may split a character).

    Null text is treated as empty. Duplicate rows count as one document and get the same result,
    null ids sort last, and other columns are ignored. Fingerprint groups with more than
    ``max_group`` snippets are split further; this does not affect the result.
    """
    if min_bytes < 1 or max_group < 1:
        raise ValueError("min_bytes and max_group must be positive")
    texts = wrap_with_doc_key(docs).select(
        *DOC_KEY, "doc_id", F.col("text").cast("binary").alias("text")
    )
    spans = _find_duplicate_spans(
        _split_overlapping_chunks(texts, min_bytes), min_bytes, max_group
    )
    return lookup_join(texts, spans, DOC_KEY).mapInArrow(
        cut_out,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _split_overlapping_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so each window lies within one chunk."""
    last_window_start = F.length("text") - window
    starts = F.sequence(F.lit(0), last_window_start, F.lit(BLOCK_BYTES))
    chunk = F.substring("text", F.col("start") + 1, BLOCK_BYTES + window - 1)
    return (
        texts.filter(last_window_start >= 0)
        .withColumn("start", F.explode(starts))
        .select(
            *DOC_KEY, F.col("start").cast("long").alias("start"), chunk.alias("text")
        )
    )


def _find_duplicate_spans(chunks: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    span_dfs = []
    with Workspace() as workspace:
        for gram in (max(1, round(window * NGRAM_FRACTION)), window):
            snippets = _find_candidate_snippets(
                chunks, window, gram, max_group, workspace
            )
            span_dfs.append(
                snippets.filter(F.col("text").isNull()).select(*_SPAN_COLUMNS)
            )
            unresolved = snippets.filter(F.col("text").isNotNull())
            span_dfs.append(
                unresolved.filter(~F.col("crowded"))
                .drop("end", "crowded")
                .repartition("fingerprint")
                .sortWithinPartitions("fingerprint")
                .mapInArrow(partial(find_repeats, window=window), _SPAN_DDL)
            )
            skewed = unresolved.filter("crowded")
            if skewed.isEmpty():
                break
            position = F.struct(*DOC_KEY, "start")
            distinct = workspace.store(
                skewed.groupBy("text").agg(F.min(position).alias("first"))
            )
            duplicates = lookup_join(skewed, distinct, "text", "inner").filter(
                position > F.col("first")
            )
            span_dfs.append(duplicates.select(*_SPAN_COLUMNS))
            chunks = distinct.select("first.*", "text")
        spans = F.collect_set(F.struct("start", "end")).alias("spans")
        return workspace.keep(union_all(span_dfs).groupBy(*DOC_KEY).agg(spans))


def _find_candidate_snippets(
    chunks: DataFrame, window: int, gram: int, max_group: int, workspace: Workspace
) -> DataFrame:
    """Return snippets with a non-unique fingerprint. Only these can contain duplicates."""
    chunks = chunks.withColumn("text_hash", F.xxhash64("text"))
    fingerprints = workspace.store(
        chunks.select("text_hash", "text").mapInArrow(
            partial(list_fingerprints, window=window, gram=gram),
            "text_hash long, fingerprint long, n long",
        )
    )
    group_sizes = fingerprints.groupBy("fingerprint").agg(F.sum("n").alias("size"))
    repeated_by_text = workspace.store(
        lookup_join(
            fingerprints.drop("n"),
            workspace.store(group_sizes.filter("size > 1")),
            "fingerprint",
            "inner",
        )
        .groupBy("text_hash")
        .agg(
            F.collect_set("fingerprint").alias("repeated"),
            F.collect_set(
                F.when(F.col("size") > max_group, F.col("fingerprint"))
            ).alias("crowded"),
        )
    )
    workspace.discard(fingerprints)
    return workspace.store(
        lookup_join(chunks, repeated_by_text, "text_hash", "inner").mapInArrow(
            partial(extract_snippets, window=window, gram=gram),
            f"{_SPAN_DDL}, anchor long, fingerprint long, crowded boolean, text binary",
        )
    )

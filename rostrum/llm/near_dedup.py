"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts, so exact duplicates do not affect the weights.
2. Compute each shingle's global document frequency. Per-shard counts are shuffled by hash range
   as packed arrays, and the totals are shuffled back to the shards in the same format.
3. Split consistent weighted samples into LSH bands and bucket the texts that share a band.
   Each text is sampled with and without IDF, as IDF alone would split large duplicate clusters.
4. Verify each text against the leaders of its buckets. If it ends up outside a leader's cluster,
   verify it against that leader's other candidates in tiles of bounded size, so no edge within a
   bucket is missed.
5. Compute the clusters as the connected components of the verified edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.arrays import run_start_mask
from rostrum.llm.components import connected_components
from rostrum.llm.documents import DOC_KEY, text_digest, wrap_with_doc_key
from rostrum.llm.shards import group_by_shard, index_in_partition
from rostrum.llm.weighted_minhash import (
    WEIGHTING_BITS,
    MinHashSettings,
    answer_tallies,
    find_tile_edges,
    pair_similarity,
    sketch_shard,
    count_shard_doc_frequencies,
)
from rostrum.operators.joins import lookup_join, union_all
from rostrum.session import get_shuffle_partitions
from rostrum.sources.scratch import Workspace

SHARD_BYTES = 4 << 20
# Per-shard document frequencies are stored as 16-bit integers.
MAX_SHARD_TEXTS = 2**16 - 1
BYTES_PER_HASH_RANGE = 4 << 20
TILE_SHINGLES = 1 << 18

_VECTOR_COLUMNS = ["hashes", "weights", "total"]


def cluster_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's document key, ``doc_id``, ``class_id``, ``class_size`` and ``is_first``.

    ``class_id`` is the id of the cluster's earliest document, flagged by ``is_first``; null ids
    sort last. A text shorter than the shingle size forms a single shingle. Texts without words
    match only exact duplicates, and null text is treated as empty. Duplicate rows each get their
    document's result and each count towards ``class_size``. Other columns are ignored.
    """
    keyed_docs = wrap_with_doc_key(docs).withColumn("digest", text_digest("text"))
    with Workspace() as workspace:
        n_bytes = F.octet_length("text").alias("n_bytes")
        doc_digests = workspace.store(
            keyed_docs.select(*DOC_KEY, "doc_id", "digest", n_bytes)
        )
        text_sizes = doc_digests.select("digest", "n_bytes").distinct()
        n_texts, n_bytes = text_sizes.agg(
            F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
        ).first()

        texts_per_shard = min(
            SHARD_BYTES * n_texts // (n_bytes + 1) + 1, MAX_SHARD_TEXTS
        )
        row_index = index_in_partition("node")
        texts = workspace.store(
            keyed_docs.groupBy("digest")
            .agg(F.first("text").alias("text"))
            .withColumn("node", F.monotonically_increasing_id())
            .withColumn(
                "shard",
                F.col("node") - row_index + F.floor(row_index / texts_per_shard),
            )
        )
        vectors = _build_sketches(texts, n_texts, n_bytes, settings, workspace)
        components = connected_components(
            _verified_edges(vectors, settings, workspace), workspace
        )

        text_clusters = lookup_join(texts.select("digest", "node"), components, "node")
        text_clusters = text_clusters.select(
            "digest", F.coalesce("root", "node").alias("group")
        )
        doc_clusters = workspace.store(
            lookup_join(doc_digests, text_clusters, "digest").select(
                *DOC_KEY, "doc_id", "group"
            )
        )
        doc_sort_key = F.struct(*DOC_KEY, "doc_id")
        cluster_stats = doc_clusters.groupBy("group").agg(
            F.min(doc_sort_key).alias("first"), F.count("*").alias("class_size")
        )
        return workspace.keep(
            lookup_join(doc_clusters, cluster_stats, "group").select(
                *DOC_KEY,
                "doc_id",
                F.col("first.doc_id").alias("class_id"),
                "class_size",
                (doc_sort_key == F.col("first")).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one full row for the earliest document in each cluster from ``cluster_duplicates``."""
    canonical_keys = (
        cluster_duplicates(docs, settings)
        .filter("is_first")
        .select(*DOC_KEY)
        .distinct()
    )
    unique_docs = (
        wrap_with_doc_key(docs).select(*DOC_KEY, "row").dropDuplicates(DOC_KEY)
    )
    return unique_docs.join(canonical_keys, DOC_KEY, "left_semi").select("row.*")


def _build_sketches(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    settings: MinHashSettings,
    workspace: Workspace,
) -> DataFrame:
    """Compute weighted vectors and LSH band keys for texts that could have a near duplicate."""
    n_ranges = max(
        n_bytes // BYTES_PER_HASH_RANGE, 2 * get_shuffle_partitions(texts.sparkSession)
    )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            starts = np.flatnonzero(run_start_mask(shard_ids))
            for start, end in zip(starts, [*starts[1:], len(shard_ids)]):
                yield count_shard_doc_frequencies(
                    shard_ids[start], batch["text"][start:end], settings, n_ranges
                )

    counts_schema = "shard long, hashes binary, counts binary"
    partial_counts = texts.select("shard", "text").mapInArrow(
        count_frequencies, f"hash_range long, {counts_schema}"
    )
    global_counts = workspace.store(
        group_by_shard(partial_counts, "hash_range").applyInArrow(
            answer_tallies, counts_schema
        )
    )
    return workspace.store(
        group_by_shard(texts.select("shard", "node", "text"), "shard")
        .cogroup(group_by_shard(global_counts, "shard"))
        .applyInArrow(
            lambda shard_texts, doc_freqs: sketch_shard(
                shard_texts, doc_freqs, settings, n_texts
            ),
            "node long, total double, unshared double, size long, hashes binary, weights binary, "
            "bands array<long>",
        )
    )


def _verified_edges(
    vectors: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Return ``node, other`` edges that connect every pair of similar texts sharing a bucket."""

    def vectors_as(id_col: str) -> DataFrame:
        return vectors.select(
            F.col("node").alias(id_col),
            F.struct(*_VECTOR_COLUMNS).alias(f"{id_col}_vector"),
        )

    pairs = _pair_with_bucket_leaders(vectors, settings)
    pairs = lookup_join(
        lookup_join(pairs, vectors_as("node"), "node"), vectors_as("other"), "other"
    )
    similarity = F.arrow_udf(pair_similarity, "double")("node_vector", "other_vector")
    is_similar = (similarity >= settings.least_similarity).alias("is_similar")
    checked_pairs = workspace.store(pairs.select("node", "size", "other", is_similar))
    components = connected_components(
        _to_text_edges(checked_pairs.filter("is_similar")), workspace
    )

    for id_col in ("node", "other"):
        text_id = F.shiftright(id_col, WEIGHTING_BITS)
        checked_pairs = lookup_join(
            checked_pairs.withColumn("text", text_id),
            components.toDF("text", "root"),
            "text",
        )
        checked_pairs = checked_pairs.withColumn(
            f"{id_col}_class", F.coalesce("root", "text")
        ).drop("root")
    is_unmatched = (F.col("node_class") != F.col("other_class")).alias("is_stray")
    candidates = workspace.store(
        checked_pairs.select("node", "size", "other", is_unmatched)
    )
    extra_edges = _to_text_edges(_link_unmatched_members(candidates, vectors, settings))
    return union_all([components.toDF("node", "other"), extra_edges])


def _to_text_edges(edges: DataFrame) -> DataFrame:
    """Convert edges between vector ids to edges between the corresponding text ids."""
    return edges.select(
        *(F.shiftright(c, WEIGHTING_BITS).alias(c) for c in ("node", "other"))
    )


def _pair_with_bucket_leaders(
    vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return distinct candidate pairs of a ``node``, with its ``size``, and a leader ``other``.

    A bucket's leader is the member with the lowest unshared shingle weight. A text that would miss
    the threshold even with only that weight added to the union cannot match any member of the
    bucket, so it is pruned.
    """
    members = vectors.select(
        F.explode("bands").alias("bucket"), "node", "size", "total", "unshared"
    )
    buckets = members.groupBy("bucket").agg(
        F.min(F.struct("unshared", "node")).alias("leader"), F.count("*").alias("n")
    )
    max_similarity = (F.col("total") - F.col("unshared")) / (
        F.col("total") + F.col("leader.unshared")
    )
    return (
        lookup_join(members, buckets.filter("n > 1"), "bucket", "inner")
        .filter(
            (F.col("node") != F.col("leader.node"))
            & (max_similarity >= settings.least_similarity)
        )
        .select("node", "size", F.col("leader.node").alias("other"))
        .distinct()
    )


def _link_unmatched_members(
    candidates: DataFrame, vectors: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare texts outside their leader's cluster with all of that leader's candidates, in tiles.

    The tile size grows with the square root of the candidate count, up to ``TILE_SHINGLES``.
    """
    tile_size = F.least(2 * F.sqrt(F.count("*")) * F.avg("size"), F.lit(TILE_SHINGLES))
    grids = candidates.groupBy("other").agg(
        F.ceil(F.sum(F.when(F.col("is_stray"), F.col("size"))) / tile_size).alias(
            "n_rows"
        ),
        F.ceil(F.sum("size") / tile_size).alias("n_columns"),
        F.count("*").alias("n"),
    )
    grid_members = lookup_join(
        candidates, grids.filter("n_rows > 0 AND n > 1"), "other", "inner"
    )
    grid_members = lookup_join(
        grid_members, vectors.select("node", *_VECTOR_COLUMNS), "node", "inner"
    )

    def explode_tile_indices(is_hashed: Column, count_col: str) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("node"), F.col(count_col)))
        return F.explode(
            F.when(is_hashed, hashed_index).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    probe_flags = F.array_distinct(F.array(F.lit(False), "is_stray"))
    return (
        grid_members.withColumn("is_probe", F.explode(probe_flags))
        .withColumn("tile_row", explode_tile_indices(F.col("is_probe"), "n_rows"))
        .withColumn(
            "tile_column", explode_tile_indices(~F.col("is_probe"), "n_columns")
        )
        .select(
            "other", "tile_row", "tile_column", "is_probe", "node", *_VECTOR_COLUMNS
        )
        .groupBy("other", "tile_row", "tile_column")
        .applyInArrow(
            lambda tile: find_tile_edges(tile, settings), "node long, other long"
        )
    )

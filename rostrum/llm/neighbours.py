"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its permutation prefix, the ordered list of its nearest pivots, and
is added to each of those pivots' posting lists with the pivot's rank. Nearby vectors have similar
prefixes, so a query ranks candidates by Spearman's footrule, reading only the posting lists of its
own pivots. The top candidates are reranked by exact distance.

The index is hash-partitioned into evenly sized shards, so dense clusters do not cause skew.
Queries run against every shard in blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.llm.arrays import Values, sizes_to_offsets, concat_ranges, unpack_binary
from rostrum.llm.documents import bounded_sample
from rostrum.llm.shards import group_by_shard
from rostrum.session import register_module_by_value
from rostrum.sources.scratch import materialize

register_module_by_value(__name__)

N_PIVOTS = 1024
SAMPLE_PER_PIVOT = 4
PREFIX_LENGTH = 128
SHARD_VECTORS = 4096
QUERIES_PER_BLOCK = 4096
RERANK_PER_NEIGHBOUR = 16

_SHARD_FILE_DTYPES = {
    "ids": np.int64,
    "vectors": np.float64,
    "sizes": np.int64,
    "postings": np.uint32,
}


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return distinct ``vec_id, embedding`` rows with a non-null id and a finite, nonzero vector."""
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return (
        df.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(embedding, lambda x: x != 0)
        )
        .select(F.col("vec_id").cast("long"), embedding)
        .distinct()
    )


def _to_matrix(vectors: Values, dimension: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), dimension)


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, since tightly clustered pivots are redundant."""
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    while len(selected) < n_pivots and min_sq_distances.max(initial=0) > 0:
        selected.append(min_sq_distances.argmax())
        deltas = sample - sample[selected[-1]]
        min_sq_distances = np.minimum(
            min_sq_distances, np.einsum("ij,ij->i", deltas, deltas)
        )
    return sample[selected]


def _nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    distances = np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T
    nearest = np.argpartition(distances, prefix_length - 1, axis=1)[:, :prefix_length]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(1), 1
    )


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index: the pivots and a DataFrame with each shard's vectors and posting lists in one row."""

    pivots: np.ndarray
    prefix_length: int
    n_shards: int
    shards: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_pivots: int = N_PIVOTS,
        prefix_length: int = PREFIX_LENGTH,
        shard_vectors: int = SHARD_VECTORS,
    ) -> "PermutationIndex":
        """Index the vectors from ``filter_valid_vectors`` that have the most common dimension.

        Ties go to the smaller dimension. The ``n_pivots`` pivots are selected from a sample of at
        most ``SAMPLE_PER_PIVOT * n_pivots`` vectors. Other columns are ignored.
        """
        vectors = materialize(filter_valid_vectors(df))
        dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        dimension, n_vectors = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        vectors = vectors.filter(F.size("embedding") == dimension)
        row_hash = F.xxhash64("vec_id", "embedding")
        sample = bounded_sample(vectors, row_hash, SAMPLE_PER_PIVOT * n_pivots)
        pivots = _select_pivots(_to_matrix(sample["embedding"], dimension), n_pivots)
        prefix_length, n_shards = (
            min(prefix_length, len(pivots)),
            n_vectors // shard_vectors + 1,
        )
        pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)

        def build_shard(shard: pa.Table) -> pa.Table:
            """Serialise one shard, encoding each posting as ``row * prefix_length + pivot_rank``."""
            shard = shard.sort_by("vec_id")
            matrix = _to_matrix(shard["embedding"], dimension)
            prefixes = _nearest_pivots(matrix, pivots_bc.value, prefix_length).ravel()
            sizes = np.bincount(prefixes, minlength=len(pivots_bc.value))
            arrays = (
                shard["vec_id"].to_numpy(),
                matrix,
                sizes,
                np.argsort(prefixes, kind="stable"),
            )
            columns = {
                name: [arr.astype(dtype).tobytes()]
                for (name, dtype), arr in zip(_SHARD_FILE_DTYPES.items(), arrays)
            }
            return pa.table({"shard": shard["shard"][:1]} | columns)

        sharded_vectors = vectors.withColumn("shard", F.pmod(row_hash, n_shards))
        schema = "shard long, " + ", ".join(
            f"{name} binary" for name in _SHARD_FILE_DTYPES
        )
        shards = group_by_shard(sharded_vectors, "shard").applyInArrow(
            build_shard, schema
        )
        return cls(pivots, prefix_length, n_shards, materialize(shards))

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return ``query_id, rank, vec_id, distance`` for each valid query's approximate top ``k``.

        Distances are Euclidean, in double precision, and ties go to the smaller id. A query never
        matches its own id. Duplicate rows count once, and an id with several vectors uses its
        minimum distance. An empty index returns no rows.
        """
        if k < 1:
            raise ValueError("k must be positive")
        prefix_length = self.prefix_length
        dimension = self.pivots.shape[1]
        pivots_bc = queries.sparkSession.sparkContext.broadcast(self.pivots)

        def compute_prefixes(vectors: pa.Array) -> pa.Array:
            nearest = _nearest_pivots(
                _to_matrix(vectors, dimension), pivots_bc.value, prefix_length
            )
            return pa.array(list(nearest), pa.list_(pa.int32()))

        queries = filter_valid_vectors(queries).filter(F.size("embedding") == dimension)
        prefix = F.arrow_udf(compute_prefixes, "array<int>")("embedding")
        queries = materialize(queries.withColumn("prefix", prefix))
        n_blocks = queries.count() // QUERIES_PER_BLOCK + 1

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

        shard_queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", "embedding"), n_blocks)
        )
        shard_queries = shard_queries.withColumn("shard", explode_range(self.n_shards))
        candidates = (
            group_by_shard(
                self.shards.withColumn("block", explode_range(n_blocks)),
                "shard",
                "block",
            )
            .cogroup(group_by_shard(shard_queries, "shard", "block"))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k),
                "query_id long, vec_id long, distance double",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        return (
            candidates.groupBy("query_id", "vec_id")
            .agg(F.min("distance").alias("distance"))
            .select("query_id", rank.alias("rank"), "vec_id", "distance")
            .filter(F.col("rank") <= k)
        )


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and queries.num_rows:
        ids, vectors, sizes, postings = (
            unpack_binary(shard[name], dtype)[0]
            for name, dtype in _SHARD_FILE_DTYPES.items()
        )
        vectors = vectors.reshape(len(ids), -1)
        prefix_length = len(postings) // len(ids)
        offsets, (rows, ranks) = sizes_to_offsets(sizes), np.divmod(
            postings.astype(np.int64), prefix_length
        )
        for query_id, query_vector, prefix in zip(
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["embedding"], vectors.shape[1]),
            _to_matrix(queries["prefix"], prefix_length).astype(np.int64),
        ):
            # A pivot missing from a prefix has rank ``prefix_length``. Start from the footrule
            # distance between disjoint prefixes and subtract twice each shared pivot's overlap.
            posting_indices = concat_ranges(offsets[prefix], sizes[prefix])
            overlap = prefix_length - np.maximum(
                ranks[posting_indices],
                np.repeat(np.arange(prefix_length), sizes[prefix]),
            )
            footrule = prefix_length * (prefix_length + 1) - 2 * np.bincount(
                rows[posting_indices], overlap, len(ids)
            )
            order = np.argsort(footrule * len(ids) + np.arange(len(ids)))
            neighbour_ids, distances = _rerank(
                order[ids[order] != query_id], ids, vectors, query_vector, k
            )
            results.append(
                (np.full(len(neighbour_ids), query_id), neighbour_ids, distances)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "distance"]
    )


def _rerank(
    order: np.ndarray, ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank candidates by exact distance and return the top ``k`` ids and distances. The rerank
    depth doubles until all ``k`` come from its first half or the candidates are exhausted.
    """
    depth = k * RERANK_PER_NEIGHBOUR
    while True:
        candidates = order[:depth]
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        ranked = np.lexsort((ids[candidates], distances))
        top_k = ranked[
            np.sort(np.unique(ids[candidates[ranked]], return_index=True)[1])[:k]
        ]
        if depth >= len(order) or (len(top_k) == k and top_k.max() < depth // 2):
            return ids[candidates[top_k]], distances[top_k]
        depth *= 2

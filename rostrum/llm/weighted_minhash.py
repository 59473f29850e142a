"""Task-level near-duplicate detection: shingle counting, weighting, sampling and comparison.

Each text has two vectors. The TF-IDF vector weights shingles by
``tf * (1 + ln((1 + N) / (1 + df)))``, so common boilerplate has little effect on similarity.
However, near-duplicates raise the ``df`` of their shared shingles, so similarity within a cluster
drops as it grows. The second vector uses ``tf`` alone, which is independent of other texts. A match
under either weighting links two texts.

Only shingles that occur in multiple texts are stored; the remaining weights are kept as a sum.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rostrum.llm.arrays import (
    Values,
    encode,
    sizes_to_offsets,
    pack_binary,
    run_start_mask,
    slice_texts_by_bytes,
    unpack_binary,
)
from rostrum.llm.hashing import GOLDEN_GAMMA, PolynomialHash, mix64
from rostrum.llm.words import Shingles, count_shingles, split_words
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_TOLERANCE = 1e-12
_SHINGLE_BATCH_SIZE = 256
# A vector id is its text id followed by this many low bits identifying the weighting scheme.
WEIGHTING_BITS = 1


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. Texts are near-duplicates if their weighted Jaccard similarity, by
    TF-IDF or by term frequency alone, is at least ``threshold``.

    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s ** rows) ** bands``:
    by default 0.9996 at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )

    @property
    def least_similarity(self) -> float:
        """The minimum computed similarity that counts as a match."""
        return self.threshold - _TOLERANCE


def _shingles(texts: Values, shingle_size: int) -> Shingles:
    hasher, batches = PolynomialHash(), []
    for batch_slice in slice_texts_by_bytes(texts):
        words = split_words(texts[batch_slice])
        shingles = count_shingles(
            words.hashes(hasher), words.counts, shingle_size, hasher
        )
        batches.append(shingles._replace(text=shingles.text + batch_slice.start))
    return Shingles(*map(np.concatenate, zip(*batches)))


def count_shard_doc_frequencies(
    shard: int, texts: Values, settings: MinHashSettings, n_ranges: int
):
    """Count each shingle's document frequency in ``texts``, returning one row per hash range."""
    hashes, counts = np.unique(
        _shingles(texts, settings.shingle_words).hashes, return_counts=True
    )
    hash_range = ((hashes >> 32) * np.uint64(n_ranges) >> 32).astype(np.int64)
    offsets = np.r_[np.flatnonzero(run_start_mask(hash_range)), len(hashes)]
    return pa.record_batch(
        {
            "hash_range": hash_range[offsets[:-1]],
            "shard": np.full(len(offsets) - 1, shard),
            "hashes": pack_binary(hashes, offsets),
            "counts": pack_binary(counts.astype(np.uint16), offsets),
        }
    )


def answer_tallies(tallies: pa.Table) -> pa.Table:
    """Sum a hash range's document frequencies. Return totals above 1 for each shard's shingles."""
    hashes, offsets = unpack_binary(tallies["hashes"], np.uint64)
    order = np.argsort(hashes)
    shingle_ids = np.cumsum(run_start_mask(hashes[order])) - 1
    totals = np.empty(len(hashes), np.int64)
    totals[order] = np.bincount(
        shingle_ids, unpack_binary(tallies["counts"], np.uint16)[0][order]
    )[shingle_ids]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    columns = {
        "hashes": pack_binary(hashes[shared_idx], offsets),
        "counts": pack_binary(totals[shared_idx], offsets),
    }
    return pa.table({"shard": tallies["shard"]} | columns).filter(np.diff(offsets) > 0)


def sketch_shard(
    texts: pa.Table, shared_counts: pa.Table, settings: MinHashSettings, n_texts: int
) -> pa.Table:
    """Build the TF-IDF and TF vectors that can reach the threshold, with their LSH band keys."""
    shingles = _, hashes, term_freq = _shingles(texts["text"], settings.shingle_words)
    shared_hashes = unpack_binary(shared_counts["hashes"], np.uint64)[0]
    shared_idx = pc.index_in(hashes, pa.array(shared_hashes)).fill_null(-1).to_numpy()
    doc_freq = np.r_[unpack_binary(shared_counts["counts"], np.int64)[0], 1]
    idf = (1 + np.log((1 + n_texts) / (1 + doc_freq)))[shared_idx]
    nodes = texts["node"].to_numpy()
    return pa.concat_tables(
        _sketch_vectors(nodes, shingles, shared_idx >= 0, weights, weighting, settings)
        for weighting, weights in enumerate([term_freq * idf, term_freq.astype(float)])
    )


def _sketch_vectors(
    nodes: np.ndarray,
    shingles: Shingles,
    is_shared: np.ndarray,
    weights: np.ndarray,
    weighting: int,
    settings: MinHashSettings,
) -> pa.Table:
    """Build the vectors for one weighting scheme. Band keys never collide across schemes.

    The fraction of a text's weight in shared shingles is an upper bound on its similarity to any
    other text, so texts where it is below the threshold are pruned.
    """
    text_idx, hashes, _ = shingles
    total_weight = np.bincount(text_idx, weights, len(nodes)).astype(float)
    shared_weight = np.bincount(text_idx, weights * is_shared, len(nodes)).astype(float)
    is_candidate = (total_weight > 0) & (
        shared_weight >= settings.least_similarity * total_weight
    )

    offsets = np.searchsorted(text_idx, np.arange(len(nodes) + 1))
    spans = [
        slice(offsets[row], offsets[row + 1]) for row in np.flatnonzero(is_candidate)
    ]
    keys = [band_keys(hashes[span], weights[span], settings) for span in spans]
    keys = [bands << WEIGHTING_BITS | weighting for bands in keys]
    output_mask = is_candidate[text_idx] & is_shared
    sizes = np.bincount(text_idx[output_mask], minlength=len(nodes))[is_candidate]
    return pa.table(
        {
            "node": nodes[is_candidate] << WEIGHTING_BITS | weighting,
            "total": total_weight[is_candidate],
            "unshared": (total_weight - shared_weight)[is_candidate],
            "size": sizes,
            "hashes": pack_binary(hashes[output_mask], sizes_to_offsets(sizes)),
            "weights": pack_binary(weights[output_mask], sizes_to_offsets(sizes)),
            "bands": pa.array(keys, pa.list_(pa.int64())),
        }
    )


def weighted_samples(
    hashes: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw 64-bit hashed samples using improved consistent weighted sampling (Ioffe, 2010).

    The collision probability of a sample equals the weighted Jaccard similarity of two vectors.
    Each shingle's random variables are derived from its hash, so no lookup table is needed.
    """
    sample_idx = np.arange(n_samples)
    seeds = (sample_idx + 1).astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
    min_log_a = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits1 = mix64(hashes[batch_slice, None] + seeds)
        bits2 = mix64(bits1)
        r = -np.log(_uniform(bits1, 0) * _uniform(bits1, 1))
        c = -np.log(_uniform(bits2, 0) * _uniform(bits2, 1))
        beta = _uniform(bits1, 2)
        t = np.floor(np.log(weights[batch_slice, None]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0), sample_idx
        is_new_min = log_a[min_idx] < min_log_a
        min_log_a[is_new_min] = log_a[min_idx][is_new_min]
        samples[is_new_min] = (
            bits1[min_idx] + t[min_idx].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return mix64(samples)


def _uniform(bits: np.ndarray, field: int) -> np.ndarray:
    """Map one of three 21-bit fields to a float in the open interval (0, 1)."""
    field_value = (bits >> 21 * field).astype(np.int32) & (2**21 - 1)
    return (field_value.astype(np.float32) + 0.5) / 2**21


def band_keys(
    hashes: np.ndarray, weights: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Compute one LSH key per band of a vector's MinHash signature."""
    signature = weighted_samples(hashes, weights, settings.bands * settings.rows)
    return signature.reshape(settings.bands, settings.rows).sum(axis=1).view(np.int64)


class _SparseVectors:
    """Sparse vectors with dictionary-encoded shingles, for one-to-many comparisons."""

    def __init__(self, table: pa.Table):
        hashes, self._offsets = unpack_binary(table["hashes"], np.uint64)
        self._shingles, unique_hashes = encode(hashes)
        self._weights = unpack_binary(table["weights"], np.float64)[0]
        self._totals = table["total"].to_numpy()
        self._dense = np.zeros(len(unique_hashes))

    def similarity(self, one: int, n_others: int) -> np.ndarray:
        """Return vector ``one``'s weighted Jaccard similarity to each of the first ``n_others``."""
        probe_span = slice(*self._offsets[one : one + 2])
        others_span = slice(self._offsets[n_others])
        self._dense[self._shingles[probe_span]] = self._weights[probe_span]
        min_weights = np.minimum(
            self._dense[self._shingles[others_span]], self._weights[others_span]
        )
        self._dense[self._shingles[probe_span]] = 0
        intersection = np.add.reduceat(min_weights, self._offsets[:n_others])
        return intersection / (
            self._totals[one] + self._totals[:n_others] - intersection
        )


def pair_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    """Compute the row-wise weighted Jaccard similarity of two vector columns."""

    def unpack_vectors(column: pa.Array):
        hashes, offsets = unpack_binary(column.field("hashes"), np.uint64)
        weights = unpack_binary(column.field("weights"), np.float64)[0]
        parts = (np.split(values, offsets[1:-1]) for values in (hashes, weights))
        return zip(*parts, column.field("total").to_numpy())

    def weighted_jaccard(left, right) -> float:
        idx = np.minimum(np.searchsorted(right[0], left[0]), len(right[0]) - 1)
        intersection = np.minimum(left[1], right[1][idx])[
            right[0][idx] == left[0]
        ].sum()
        return intersection / (left[2] + right[2] - intersection)

    return pa.array(
        map(weighted_jaccard, unpack_vectors(one), unpack_vectors(other)), pa.float64()
    )


def find_tile_edges(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Compare a tile's probe rows with its other rows, and return the edges of a spanning forest
    of the similar pairs."""
    tile = tile.sort_by("is_probe")
    vectors = _SparseVectors(tile)
    nodes = tile["node"].to_numpy()
    n_members = tile.num_rows - int(np.sum(tile["is_probe"].to_numpy()))
    component_ids, edges = encode(nodes)[0], []
    for probe in range(n_members, tile.num_rows):
        matches = np.flatnonzero(
            vectors.similarity(probe, n_members) >= settings.least_similarity
        )
        matches = matches[component_ids[matches] != component_ids[probe]]
        if len(matches):
            matched_components, first_idx = np.unique(
                component_ids[matches], return_index=True
            )
            edges += [(nodes[probe], other) for other in nodes[matches[first_idx]]]
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                probe
            ]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])

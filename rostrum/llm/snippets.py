"""Executor-side Arrow functions for substring deduplication.

A window is a substring of the minimum duplicate length. Its anchor is the start of its minimizer
(the n-gram with the lowest hash), so equal windows have equal anchors at equal offsets. A snippet
is the text of consecutive windows with the same anchor, and its fingerprint is the minimizer's hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rostrum.llm.arrays import (
    encode,
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    run_start_mask,
    rebatch_by_text_bytes,
    unpack_binary,
)
from rostrum.llm.documents import DOC_KEY
from rostrum.llm.hashing import PolynomialHash
from rostrum.llm.suffix_sort import sort_suffixes
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

_POSITION_MASK = np.uint64(2**32 - 1)


class _Snippets(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def _extract_snippets(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    gram: int,
    hasher: PolynomialHash,
) -> _Snippets:
    """Extract snippets as positions in ``data``. Each text must have at least ``window`` bytes."""
    gram_hashes = hasher.between(
        hasher.prefixes(data), slice(len(data) - gram + 1), slice(gram, None)
    )
    minimizers = gram_hashes & ~_POSITION_MASK
    minimizers |= np.arange(len(gram_hashes), dtype=np.uint64)
    covered, grams_per_window = 1, window - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_boundary = np.r_[run_start_mask(minimizers), True]
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] + window <= offsets[row + 1]
    start = bounds[:-1][in_bounds]
    end = bounds[1:][in_bounds] + window - 1
    anchor = (minimizers[start] & _POSITION_MASK).astype(np.int64)
    return _Snippets(
        row[in_bounds], start, end, anchor, gram_hashes[anchor].view(np.int64)
    )


def list_fingerprints(batches: Batches, window: int, gram: int) -> Batches:
    """Yield each text's snippet fingerprints, run-length encoded with the count in ``n``."""
    hasher = PolynomialHash()
    for block in rebatch_by_text_bytes(batches):
        snippets = _extract_snippets(
            *unpack_binary(block["text"]), window, gram, hasher
        )
        run_starts = np.flatnonzero(run_start_mask(snippets.row, snippets.fingerprint))
        yield pa.record_batch(
            {
                "text_hash": block["text_hash"].take(snippets.row[run_starts]),
                "fingerprint": snippets.fingerprint[run_starts],
                "n": np.diff(run_starts, append=len(snippets.row)),
            }
        )


def extract_snippets(batches: Batches, window: int, gram: int) -> Batches:
    """Yield snippets whose fingerprint is in ``repeated``, flagging the hot keys in ``crowded``.

    Duplicates of an earlier snippet in the same block are emitted as spans with null text, to
    avoid shuffling their bytes.
    """
    hasher = PolynomialHash()
    max_length = 2 * window - gram
    for block in rebatch_by_text_bytes(batches):
        data, offsets = unpack_binary(block["text"])
        snippets = _extract_snippets(data, offsets, window, gram, hasher)
        is_candidate = np.asarray(
            pc.is_in(snippets.fingerprint, block["repeated"].flatten())
        )
        row, start, end, anchor, fingerprint = (
            column[is_candidate] for column in snippets
        )
        padded = sliding_window_view(
            np.r_[data, np.zeros(max_length, np.uint8)], max_length
        )
        in_bounds = np.arange(max_length) < (end - start)[:, None]
        doc_offset = (block["start"].to_numpy() - offsets[:-1])[row]
        candidates = pa.record_batch(
            {
                **{name: block[name].take(row) for name in DOC_KEY},
                "start": start + doc_offset,
                "end": end + doc_offset,
                "anchor": anchor - start,
                "fingerprint": fingerprint,
                "crowded": pc.is_in(fingerprint, block["crowded"].flatten()),
                "text": pack_binary(
                    padded[start][in_bounds], sizes_to_offsets(end - start)
                ),
            }
        )
        is_duplicate = _has_earlier_occurrence(
            encode(candidates["text"])[0], _ranks(candidates)
        )
        yield candidates.filter(~is_duplicate)

        duplicates = candidates.filter(is_duplicate)
        first_indices, ends = merge_spans(
            row[is_duplicate], *(duplicates[c].to_numpy() for c in ("start", "end"))
        )
        spans = dict(
            zip(candidates.schema.names, duplicates.take(first_indices).columns)
        )
        yield pa.record_batch(
            spans | {"end": ends, "text": pa.nulls(len(first_indices), pa.binary())}
        )


def _ranks(snippets: pa.RecordBatch) -> np.ndarray:
    """Dense-rank snippets by anchor position in the corpus. Snippets of duplicate rows tie."""
    sort_keys = [snippets[name].to_numpy() for name in DOC_KEY]
    sort_keys.append(snippets["start"].to_numpy() + snippets["anchor"].to_numpy())
    order = np.lexsort(sort_keys[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(column[order] for column in sort_keys)))
    return ranks


def _has_earlier_occurrence(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_ranks = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def find_repeats(batches: Batches, window: int) -> Batches:
    """Yield spans covered by windows that also occur earlier. Input must be sorted by fingerprint.

    Builds two suffix arrays: one for the text starting at each anchor, and one for the reversed
    text before it. Two windows that start ``lead`` bytes before their anchors are equal if they
    share a prefix of ``window - lead`` bytes in the first array and ``lead`` bytes in the second.
    """
    hasher = PolynomialHash()
    for snippets in _rebatch_by_fingerprint(batches):
        data, offsets = unpack_binary(snippets["text"])
        bytes_before = snippets["anchor"].to_numpy()
        ranks = _ranks(snippets)
        anchors = offsets[:-1] + bytes_before
        bytes_after = offsets[1:] - anchors
        forward = sort_suffixes(data, anchors, offsets[1:], hasher)
        backward = sort_suffixes(
            data[::-1], len(data) - anchors, len(data) - offsets[:-1], hasher
        )

        # A snippet's windows overlap, so its first and last duplicates delimit a single span.
        min_lead = np.full(len(ranks), window)
        max_lead = np.full(len(ranks), -1)
        for lead in range(bytes_before.max() + 1):
            eligible = np.flatnonzero(
                (bytes_before >= lead) & (bytes_after >= window - lead)
            )
            window_keys = (
                forward.classes(window - lead)[eligible] * len(ranks)
                + backward.classes(lead)[eligible]
            )
            duplicates = eligible[
                _has_earlier_occurrence(encode(window_keys)[0], ranks[eligible])
            ]
            min_lead[duplicates], max_lead[duplicates] = (
                np.minimum(min_lead[duplicates], lead),
                lead,
            )
        doc_anchors = snippets["start"].to_numpy() + bytes_before
        spans = {
            "start": doc_anchors - max_lead,
            "end": doc_anchors - min_lead + window,
        }
        yield pa.record_batch(
            {name: snippets[name] for name in DOC_KEY} | spans
        ).filter(max_lead >= 0)


def _rebatch_by_fingerprint(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no fingerprint group is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        fingerprints = rows["fingerprint"].to_numpy()
        last_group_start = int(np.searchsorted(fingerprints, fingerprints[-1]))
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def cut_out(batches: Batches) -> Batches:
    """Remove each document's spans, yielding the merged spans and the remaining bytes."""
    for block in rebatch_by_text_bytes(batches, 4 << 20):
        data, offsets = unpack_binary(block["text"])
        row = parent_indices(block["spans"].value_lengths().fill_null(0).to_numpy())
        start, end = (field.to_numpy() for field in block["spans"].flatten().flatten())
        first_indices, end = merge_spans(row, start, end)
        row = row[first_indices]
        start = start[first_indices]

        bounds = np.r_[0, (np.c_[start, end] + offsets[row, None]).ravel(), len(data)]
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": pack_binary(
                    data[keep_mask],
                    offsets - sizes_to_offsets(end - start)[span_offsets],
                ),
            }
        )

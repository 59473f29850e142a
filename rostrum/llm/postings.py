"""Build and intersect the posting lists of individual positional index segments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from rostrum.llm.arrays import (
    slice_by_size,
    encode,
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    rebatch_by_text_bytes,
    unpack_binary,
)
from rostrum.llm.shards import PARTITION_SHIFT_BITS
from rostrum.llm.words import split_words
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

# Sentinel term that stores document start positions. Words are never empty, so it cannot collide.
DOCUMENT_STARTS = ""

_POSITION_BITS = 32
_CANDIDATE_BATCH_SIZE = 1 << 19


def write_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each segment, yield one row per document and one row per term with its positions."""

    def make_batch(**columns) -> pa.RecordBatch:
        n_rows = len(columns["n_words"])
        columns["segment"] = np.full(n_rows, segment_id)
        return pa.record_batch(
            [columns.get(f.name, pa.nulls(n_rows)) for f in schema], schema=schema
        )

    first_segment_id = TaskContext.get().partitionId() << PARTITION_SHIFT_BITS
    for segment_id, batch in enumerate(
        rebatch_by_text_bytes(batches, segment_bytes), first_segment_id
    ):
        words = split_words(batch["text"])
        doc_starts = sizes_to_offsets(words.counts)[:-1]
        id_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield make_batch(first_word=doc_starts, n_words=words.counts, **id_columns)
        yield make_batch(
            term=[DOCUMENT_STARTS],
            n_words=[0],
            positions=[doc_starts.astype("u4").tobytes()],
        )

        term_ids, terms = encode(pack_binary(words.letters, words.offsets))
        positions = np.sort(
            term_ids << _POSITION_BITS | np.arange(len(term_ids))
        ).astype(np.uint32)
        term_counts = np.bincount(term_ids)
        yield make_batch(
            term=terms,
            n_words=term_counts,
            positions=pack_binary(positions, sizes_to_offsets(term_counts)),
        )


class _PostingLists:
    """Posting lists stored as one sorted array of ``(term, position)`` keys."""

    def __init__(self, postings: pa.Table):
        self.terms = postings["term"].combine_chunks()
        positions, self.offsets = unpack_binary(postings["positions"], np.uint32)
        self.positions = positions.astype(np.int64)
        self.sizes = np.diff(self.offsets)
        keys = parent_indices(self.sizes) << _POSITION_BITS | self.positions
        self._keys = np.r_[
            -(1 << _POSITION_BITS), keys, len(self.sizes) << _POSITION_BITS
        ]

    def of(self, term: str) -> np.ndarray:
        """Return the positions at which ``term`` occurs."""
        term_id = self.terms.index(term).as_py()
        return self.positions[self.offsets[term_id] : self.offsets[term_id + 1]]

    def nearest(
        self, term_ids: np.ndarray, position: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's nearest occurrence, searching forward (1) or backward (-1).

        The search includes ``position``. If nothing is found, the result is far outside the segment.
        """
        base_keys = term_ids << _POSITION_BITS
        sentinel = 1 << _POSITION_BITS - 1
        if direction > 0:
            indices = np.searchsorted(self._keys, base_keys + position)
        else:
            indices = np.searchsorted(self._keys, base_keys + position, "right") - 1
        return np.clip(self._keys[indices] - base_keys, -sentinel, sentinel)


def match_windows(postings: pa.Table, windows: pa.Table, slop: int) -> pa.Table:
    """Return the merged spans in a segment's documents that match each item's windows."""
    window_index = start = end = doc_start = np.empty(0, np.int64)
    if windows.num_rows:
        posting_lists = _PostingLists(postings)
        window_index, start, end, doc_start = np.hstack(
            [
                np.empty((4, 0), np.int64),
                *_find_occurrences(posting_lists, windows["words"], slop),
            ]
        )
        item_codes = encode(windows["item_id"])[0][window_index]
        first_indices, end = merge_spans(
            item_codes << _POSITION_BITS | doc_start, start, end
        )
        window_index, start, doc_start = (
            window_index[first_indices],
            start[first_indices],
            doc_start[first_indices],
        )
    spans = {
        "first_word": doc_start,
        "start": start - doc_start,
        "end": end - doc_start,
    }
    return pa.table(
        {name: windows[name].take(window_index) for name in ("segment", "item_id")}
        | spans
    )


def _find_occurrences(
    posting_lists: _PostingLists, words: pa.ChunkedArray, slop: int
) -> Iterator[np.ndarray]:
    """Yield batches of matches as arrays with four rows: window index, start, end, document start."""
    lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
    flat_term_ids = (
        pc.index_in(pc.list_flatten(words), posting_lists.terms)
        .fill_null(-1)
        .to_numpy()
    )
    # Pad short windows by repeating their last word, so all take the same number of steps.
    word_offsets = np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
    term_ids = flat_term_ids.astype(np.int64)[
        sizes_to_offsets(lengths)[:-1, None] + word_offsets
    ]
    word_offsets = np.take_along_axis(
        word_offsets, np.argsort(posting_lists.sizes[term_ids], axis=1), axis=1
    )
    terms_by_freq = np.take_along_axis(term_ids, word_offsets, axis=1)
    n_anchors = np.where(
        (term_ids >= 0).all(axis=1), posting_lists.sizes[terms_by_freq[:, 0]], 0
    )
    doc_starts = posting_lists.of(DOCUMENT_STARTS)

    for batch_slice in slice_by_size(n_anchors, _CANDIDATE_BATCH_SIZE):
        window_index = parent_indices(n_anchors[batch_slice]) + batch_slice.start
        anchor = posting_lists.positions[
            concat_ranges(
                posting_lists.offsets[terms_by_freq[batch_slice, 0]],
                n_anchors[batch_slice],
            )
        ]
        for step in range(1, word_offsets.shape[1]):
            expected = (
                anchor
                + word_offsets[window_index, step]
                - word_offsets[window_index, 0]
            )
            matches = (
                posting_lists.nearest(
                    terms_by_freq[window_index, step], expected - slop, 1
                )
                <= expected + slop
            )
            window_index = window_index[matches]
            anchor = anchor[matches]
        start = anchor - word_offsets[window_index, 0]
        last = start + lengths[window_index] - 1
        if slop:
            start, last = _find_shortest_spans(
                posting_lists,
                term_ids[window_index],
                lengths[window_index],
                word_offsets[window_index, 0],
                anchor,
            )
        doc_number = np.searchsorted(doc_starts, start, "right")
        in_same_doc = (start >= 0) & (
            doc_number == np.searchsorted(doc_starts, last, "right")
        )
        is_valid = in_same_doc & (last - start < lengths[window_index] + slop)
        matches = np.stack([window_index, start, last + 1, doc_starts[doc_number - 1]])[
            :, is_valid
        ]
        first_indices, end = merge_spans(
            matches[0] << _POSITION_BITS | matches[3], matches[1], matches[2]
        )
        yield np.stack(
            [
                matches[0, first_indices],
                matches[1, first_indices],
                end,
                matches[3, first_indices],
            ]
        )


def _find_shortest_spans(
    posting_lists: _PostingLists,
    term_ids: np.ndarray,
    lengths: np.ndarray,
    anchor_offset: np.ndarray,
    anchor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last positions of a minimal in-order match near each anchor."""

    def scan_terms(
        position: np.ndarray, start_offset: np.ndarray | int, direction: int
    ) -> np.ndarray:
        for step in range(term_ids.shape[1])[::direction]:
            should_advance = (direction * (step - start_offset) > 0) & (step < lengths)
            next_position = posting_lists.nearest(
                term_ids[:, step], position + direction, direction
            )
            position = np.where(should_advance, next_position, position)
        return position

    start = scan_terms(scan_terms(anchor, anchor_offset, 1), lengths - 1, -1)
    return start, scan_terms(start, 0, 1)

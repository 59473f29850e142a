"""NumPy views of Arrow columns for vectorized text processing within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rostrum.session import register_module_by_value

register_module_by_value(__name__)

# Processing text in blocks of this size keeps temporary arrays in the CPU cache.
BLOCK_BYTES = 1 << 18

Values = pa.Array | pa.ChunkedArray


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: Values, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_texts_by_bytes(batch["text"], limit)
        )


def unpack_binary(values: Values, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened data of a string or binary column and the row offsets into it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat data and row offsets. Inverse of ``unpack_binary``."""
    byte_offsets = pa.array(offsets * items.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's range, given the sizes of contiguous ranges."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each range."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def encode(values: Values | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the dictionary."""
    values = (
        values.combine_chunks()
        if isinstance(values, pa.ChunkedArray)
        else pa.array(values)
    )
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values, split at ``offsets``."""
    continues = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues[1:-1])
    continues[offsets] = False
    return (
        np.flatnonzero(mask > continues[:-1]),
        np.flatnonzero(mask > continues[1:]) + 1,
    )


def merge_spans(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group.

    For each merged span, returns the index of its first input span and its end position.
    """
    if not len(start):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.lexsort((start, group))
    group_offset = np.cumsum(run_start_mask(group[order])) * (int(end.max()) + 1)
    max_end = np.maximum.accumulate(end[order] + group_offset)
    run_starts = np.flatnonzero(
        np.r_[True, (start[order] + group_offset)[1:] > max_end[:-1]]
    )
    return order[run_starts], np.maximum.reduceat(end[order], run_starts)

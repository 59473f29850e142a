"""Vectorised word tokenisation and shingling for batches of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rostrum.llm.arrays import (
    Values,
    find_marked_runs,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)
from rostrum.llm.hashing import PolynomialHash, mix64
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOWERED = bytes(0 if byte in _SEPARATORS else byte for byte in range(256)).lower()


def extract_words(text: Column | str) -> Column:
    """Tokenise a text column into a Spark array of words."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


class Words(NamedTuple):
    """Concatenated word bytes, the offset of each word, and the word count per text."""

    letters: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    def hashes(self, hasher: PolynomialHash) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        prefixes = hasher.prefixes(self.letters)
        return mix64(hasher.between(prefixes, self.offsets[:-1], self.offsets[1:]))


def split_words(texts: Values) -> Words:
    """Tokenise ``texts`` into words. Null texts produce no words."""
    data, offsets = unpack_binary(texts)
    raw = data.tobytes()
    starts, ends = find_marked_runs(
        np.frombuffer(raw.translate(_LOWERED), np.uint8) != 0, offsets
    )
    word_bytes = np.frombuffer(raw.translate(_LOWERED, _SEPARATORS), np.uint8)
    return Words(
        word_bytes,
        sizes_to_offsets(ends - starts),
        np.diff(np.searchsorted(starts, offsets)),
    )


class Shingles(NamedTuple):
    """The distinct shingles of each text, ordered by text and hash, with their frequencies."""

    text: np.ndarray
    hashes: np.ndarray
    frequency: np.ndarray


def count_shingles(
    word_hashes: np.ndarray,
    word_counts: np.ndarray,
    shingle_size: int,
    hasher: PolynomialHash,
) -> Shingles:
    """Count shingles of ``shingle_size`` words. A shorter, non-empty text yields one shingle."""
    text_starts = sizes_to_offsets(word_counts)[:-1]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(text_starts, shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
    hashes = hasher.between(hasher.prefixes(word_hashes), starts, ends)
    for text_hashes in np.split(hashes, sizes_to_offsets(shingle_counts)[1:-1]):
        text_hashes.sort()
    text_idx = parent_indices(shingle_counts)
    run_starts = np.flatnonzero(run_start_mask(text_idx, hashes))
    return Shingles(
        text_idx[run_starts],
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )

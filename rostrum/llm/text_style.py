"""Text style features that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa

from rostrum.llm.arrays import (
    Values,
    parent_indices,
    slice_texts_by_bytes,
    unpack_binary,
)
from rostrum.llm.hashing import PolynomialHash
from rostrum.llm.words import count_shingles, split_words
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()-",
    "markup": "<>[]{}=/\\_`",
    "separators": "|",
    "symbols": "#$%&*+@^~",
}
STYLE_FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "word_bytes",
    "log_word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "commonest_triple",
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def measure_style(texts: pa.Array) -> pa.Array:
    """Compute ``STYLE_FEATURES`` over each full text.

    Features are ratios from 0 to 1 or logarithms. Empty text yields all zeros.
    """
    hasher = PolynomialHash()
    features = np.vstack(
        [
            _compute_style_features(texts[rows], hasher)
            for rows in slice_texts_by_bytes(texts)
        ]
    )
    offsets = np.arange(len(features) + 1, dtype=np.int32) * len(STYLE_FEATURES)
    return pa.ListArray.from_arrays(offsets, features.astype(np.float32).ravel())


def _compute_style_features(texts: Values, hasher: PolynomialHash) -> np.ndarray:
    data, offsets = unpack_binary(texts)
    histogram = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    columns = [
        histogram[:, list(characters.encode())].sum(axis=1) / n_bytes
        for characters in _CHARACTER_CLASSES.values()
    ]

    words = split_words(texts)
    text_idx = parent_indices(words.counts)
    lengths = np.diff(words.offsets)
    hashes = words.hashes(hasher)
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(row_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(texts)) / n_words

    mean_length = mean_per_word(text_idx, lengths)
    columns += [
        np.log1p(words.counts),
        mean_length * words.counts / n_bytes,
        np.log1p(mean_length),
        mean_per_word(text_idx, lengths <= _SHORT_WORD_BYTES),
        mean_per_word(text_idx, lengths >= _LONG_WORD_BYTES),
        mean_per_word(
            text_idx[1:], (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
        ),
    ]
    for size in (1, 3):
        shingles = count_shingles(hashes, words.counts, size, hasher)
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, shingles.text, shingles.frequency - 1)
        columns += [
            mean_per_word(shingles.text, shingles.frequency - 1),
            max_repeats / n_words,
        ]
    return np.column_stack(columns)

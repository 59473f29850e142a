"""Executor-side word counting and frequent-word scoring for language identification."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rostrum.llm.arrays import (
    Values,
    encode,
    find_marked_runs,
    sizes_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
    unpack_binary,
)
from rostrum.llm.hashing import PolynomialHash
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

# Each distinct word is looked up only once per block.
_BLOCK_BYTES = 4 << 20


class _EncodedWords(NamedTuple):
    """Dictionary-encoded texts: word codes, word counts per text and the string for each code."""

    codes: np.ndarray
    counts: np.ndarray
    spellings: pa.Array

    def tally(self, vocab_mask: np.ndarray) -> pa.Array:
        """Return a list of ``word, n`` counts per text for the words selected by ``vocab_mask``."""
        token_mask = vocab_mask[self.codes]
        stride = len(vocab_mask) + 1
        pair_keys = (
            parent_indices(self.counts)[token_mask] * stride + self.codes[token_mask]
        )
        pair_keys, pair_counts = np.unique(pair_keys, return_counts=True)
        text_indices, word_codes = np.divmod(pair_keys, stride)
        offsets = np.searchsorted(text_indices, np.arange(len(self.counts) + 1)).astype(
            np.int32
        )
        word_counts = pa.StructArray.from_arrays(
            [self.spellings.take(word_codes), pair_counts], ["word", "n"]
        )
        return pa.ListArray.from_arrays(offsets, word_counts)


def _tokenize(texts: Values) -> _EncodedWords:
    """Split into lowercase words: runs of letters and combining marks with at least one letter."""
    words, counts = [], []
    for row_slice in slice_texts_by_bytes(texts):
        text = unpack_binary(texts[row_slice])[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        offsets = sizes_to_offsets(pc.utf8_length(texts[row_slice]).to_numpy())
        case_map = np.bincount(code_points, minlength=1).astype(np.int32)
        unique_points = np.flatnonzero(case_map)
        case_map[unique_points] = [_fold_case(chr(point)) for point in unique_points]
        code_points = case_map[code_points]
        starts, ends = find_marked_runs(code_points != 0, offsets)
        has_letter = np.logical_or.reduceat(code_points > 0, starts)
        words.append(
            pack_binary(
                np.abs(code_points[code_points != 0]), sizes_to_offsets(ends - starts)
            ).filter(has_letter)
        )
        counts.append(np.diff(np.searchsorted(starts[has_letter], offsets)))
    codes, vocabulary = encode(pa.chunked_array(words))
    chars, offsets = unpack_binary(vocabulary, np.uint32)
    joined_words = np.insert(chars, offsets[1:], ord(" ")).tobytes().decode("utf-32-le")
    return _EncodedWords(
        codes,
        np.concatenate(counts),
        pc.split_pattern([joined_words], " ").flatten()[:-1],
    )


def _fold_case(character: str) -> int:
    """Return a letter's lowercase code point, a combining mark's negated code point, or else 0."""
    category = unicodedata.category(character)[0]
    return (
        ord(character.lower()[0])
        if category == "L"
        else -ord(character) if category == "M" else 0
    )


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language word counts for each block of ``lang, text`` rows."""
    for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        language_indices, languages = encode(block["lang"])
        for language_idx, language in enumerate(languages):
            codes, _, words = _tokenize(
                block["text"].filter(language_indices == language_idx)
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(words)),
                    "word": words,
                    "n": np.bincount(codes),
                }
            )


def hash_words(words: pa.Array) -> pa.Array:
    """Hash words to the 64-bit lookup keys used by ``Lexicon``."""
    hasher, (word_bytes, offsets) = PolynomialHash(), unpack_binary(words)
    hashes = hasher.between(hasher.prefixes(word_bytes), offsets[:-1], offsets[1:])
    return pa.array(hashes.view(np.int64))


class Lexicon(NamedTuple):
    """A lookup table of (word hash, language index, saving) entries, sorted by word hash."""

    n_languages: int
    words: np.ndarray
    language: np.ndarray
    savings: np.ndarray

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``n_words``, per-language scores for words in the lexicon
        (``evidence``) and counts of the remaining words (``unlisted``)."""
        for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            words = _tokenize(block["text"])
            hashes = hash_words(words.spellings).to_numpy()
            match_starts = np.searchsorted(self.words, hashes)
            match_counts = np.searchsorted(self.words, hashes, "right") - match_starts
            evidence = self._evidence(
                words,
                parent_indices(match_counts),
                concat_ranges(match_starts, match_counts),
            )
            yield (
                block.drop_columns("text")
                .append_column("n_words", pa.array(words.counts))
                .append_column("evidence", evidence)
                .append_column("unlisted", words.tally(match_counts == 0))
            )

    def _evidence(
        self, words: _EncodedWords, codes: np.ndarray, entry_indices: np.ndarray
    ) -> pa.Array:
        """Sum savings by text and language, given word ``codes`` and matching ``entry_indices``."""
        offsets = sizes_to_offsets(words.counts)
        totals = np.zeros((len(words.counts), self.n_languages), np.int64)
        for language_idx in range(self.n_languages):
            language_mask = self.language[entry_indices] == language_idx
            word_savings = np.zeros(len(words.spellings), np.int64)
            word_savings[codes[language_mask]] = self.savings[
                entry_indices[language_mask]
            ]
            totals[:, language_idx] = np.diff(
                sizes_to_offsets(word_savings[words.codes])[offsets]
            )
        return pa.array(list(totals), pa.list_(pa.int64()))

"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rostrum.llm.arrays import (
    Values,
    encode,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    slice_texts_by_bytes,
    unpack_binary,
)
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN = np.dtype("<u4")

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
# All other bytes map to code points starting at U+0100.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONGEST_PLAIN_CHUNK = 200
_FIRST_THREE_BYTE_LEAD = 0xE0


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Batch encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Plain byte-level BPE never merges a visible character with the whitespace after it. For such
    tokenizers, texts are split at those boundaries and each distinct chunk is encoded once. Short
    chunks in common alphabets take a fast path through ``tiktoken``, which applies the same merges.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._ranks = _byte_ranks(config)
        if self._ranks:
            self._merger = tiktoken.Encoding(
                "bytes",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int64)
            self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))
            self._needs_care = np.arange(256) >= _FIRST_THREE_BYTE_LEAD
            self._needs_care[
                [token["content"].encode()[0] for token in config["added_tokens"]]
            ] = 1

    def encode(self, texts: Values) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._ranks:
            ids, counts = self._encode_each(texts)
            return ids, sizes_to_offsets(counts)
        data, offsets = unpack_binary(texts)
        is_visible = data - np.uint8(0x21) < 0x7F - 0x21
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        codes, chunks = encode(pack_binary(data, bounds))
        ids, starts, counts = self._encode_chunks(chunks)
        counts = counts[codes]
        text_offsets = sizes_to_offsets(counts)[np.searchsorted(bounds, offsets)]
        return ids[concat_ranges(starts[codes], counts)], text_offsets

    def _encode_each(self, texts: Values) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for rows in slice_texts_by_bytes(texts):
            strings = texts[rows].cast(pa.string()).fill_null("").to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, TOKEN) for encoding in encoded]
        return np.concatenate([np.empty(0, TOKEN), *ids]), np.array(
            list(map(len, ids)), np.int64
        )

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, plus each chunk's start offset and token count.

        Chunks that start with whitespace and end with a visible character never merge when
        concatenated, so they are encoded in a single call.
        """
        data, offsets = unpack_binary(chunks)
        first = data[offsets[:-1]]
        last = data[offsets[1:] - 1]
        sizes = np.diff(offsets)
        fast_mask = (
            ((first == ord(" ")) | (first == ord("\n"))) & (last > 0x20) & (last < 0x7F)
        )
        fast_mask &= ~np.logical_or.reduceat(self._needs_care[data], offsets[:-1])
        fast_mask &= sizes <= _LONGEST_PLAIN_CHUNK
        joined = data[np.repeat(fast_mask, sizes)].tobytes().decode()
        fast_ids = self._merger.encode_to_numpy(joined, disallowed_special=())
        fast_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[fast_ids]),
            sizes_to_offsets(sizes[fast_mask]),
        )
        fallback_ids, fallback_counts = self._encode_each(chunks.filter(~fast_mask))

        starts, counts = np.empty((2, len(chunks)), np.int64)
        starts[fast_mask], counts[fast_mask] = fast_offsets[:-1], np.diff(fast_offsets)
        starts[~fast_mask] = len(fast_ids) + sizes_to_offsets(fallback_counts)[:-1]
        counts[~fast_mask] = fallback_counts
        return np.concatenate([fast_ids, fallback_ids]), starts, counts


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order.

    Returns an empty dict for any other tokenizer.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    ):
        return {}
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*_VISIBLE_BYTES, *codepoint_to_byte]), *merged]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(ids[256:]):
        return {}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): id_
        for token, id_ in zip(tokens, ids)
    }

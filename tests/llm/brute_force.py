"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def benchmark_hits(texts, items, ngram_size=10):
    """Yield each text's word count, matched word positions and matching benchmark item ids."""
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index.setdefault(
                tuple(tokens[start : start + ngram_size]), set()
            ).add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for text in texts:
        tokens = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(tokens), matched_positions, matched_ids - {None}


def proximity_hits(text: str, phrase: str, slop: int) -> set[int]:
    """Return the word positions in the minimal spans that contain the phrase's words in order."""
    tokens, phrase_tokens = words(text), words(phrase)

    def contains_phrase(start, end):
        remaining = iter(tokens[start:end])
        return all(word in remaining for word in phrase_tokens)

    return {
        position
        for start in range(len(tokens))
        for end in range(
            start + 1, min(start + len(phrase_tokens) + slop, len(tokens)) + 1
        )
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
        for position in range(start, end)
    }


def remove_duplicate_substrings(texts, min_length=100):
    """Yield the removed duplicate spans and the remaining bytes for each text, in order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        spans = [run.span() for run in re.finditer(b"\x01+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_diff = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if first_diff is None:
        return True
    return any(
        within_edit_distance(
            left[first_diff + i :], right[first_diff + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def remove_near_duplicate_lines(texts, max_edits=1):
    """Yield each text in order, without non-blank lines within ``max_edits`` of an earlier line."""
    seen_by_length = {}
    for text in texts:
        output_lines = []
        for line in (text or "").split("\n"):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                other for length in lengths for other in seen_by_length.get(length, ())
            )
            if not line.strip() or not any(
                within_edit_distance(line, other, max_edits) for other in candidates
            ):
                output_lines.append(line)
            if line.strip():
                seen_by_length.setdefault(len(line), set()).add(line)
        yield None if text is None else "\n".join(output_lines)


def near_duplicate_classes(texts_by_id: dict, shingle_size=5, threshold=0.8) -> dict:
    """Map each id to its near-duplicate cluster, comparing all pairs of distinct texts by weighted
    Jaccard similarity. A pair matches under either TF-IDF or raw term frequency weights.
    """
    id_by_text = {}
    for doc_id, text in sorted(texts_by_id.items()):
        id_by_text.setdefault(text or "", doc_id)
    term_freqs = {}
    for text, doc_id in id_by_text.items():
        tokens = words(text)
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        term_freqs[doc_id] = Counter(
            b" ".join(tokens[start : start + shingle_size]) for start in starts
        )
    doc_freq = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    tfidf = {
        doc_id: {
            s: n * (1 + math.log((1 + len(id_by_text)) / (1 + doc_freq[s])))
            for s, n in counts.items()
        }
        for doc_id, counts in term_freqs.items()
    }
    weightings = [
        (w, {doc_id: sum(w[doc_id].values()) for doc_id in w})
        for w in (tfidf, term_freqs)
    ]
    shared_shingles = {
        doc_id: {s for s in vector if doc_freq[s] > 1}
        for doc_id, vector in tfidf.items()
    }
    labels = {doc_id: doc_id for doc_id in tfidf}
    for a, b in combinations(tfidf, 2):
        for weights, totals in weightings:
            overlap = sum(
                min(weights[a][s], weights[b][s])
                for s in shared_shingles[a] & shared_shingles[b]
            )
            if (
                overlap
                and overlap / (totals[a] + totals[b] - overlap) >= threshold - 1e-12
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return {
        doc_id: labels[id_by_text[text or ""]] for doc_id, text in texts_by_id.items()
    }


def best_fit_decreasing(lengths, capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    bins_by_free_space = Counter()
    for length in sorted(lengths, reverse=True):
        space = next(
            (space for space in range(length, capacity) if bins_by_free_space[space]),
            capacity,
        )
        bins_by_free_space[space] -= space < capacity
        bins_by_free_space[space - length] += 1
    return sum(bins_by_free_space.values())


def backoff_languages(
    labelled: list[tuple[str, str]], texts: list[str]
) -> list[tuple[str, float]]:
    """Predict a language and score for each lower-case text from one training text per language."""

    def extract_features(word: str, size: int) -> list[str]:
        padded = f" {word} " if size > 1 else word
        return (
            [padded[i : i + size] for i in range(len(padded) - size + 1)]
            if size
            else [word]
        )

    languages, samples = zip(*sorted(labelled))
    counts = {
        size: [
            Counter(f for w in text.split() for f in extract_features(w, size))
            for text in samples
        ]
        for size in (0, 4, 3, 2, 1)
    }

    def get_log_frequencies(word: str) -> list[float]:
        for size, tables in counts.items():
            known = [
                f
                for f in extract_features(word, size)
                if any(f in table for table in tables)
            ]
            if known:
                totals = [table.total() for table in tables]
                return [
                    sum(math.log(table[f] / total or 0.5 / max(totals)) for f in known)
                    / len(known)
                    for table, total in zip(tables, totals)
                ]
        return [0.0] * len(languages)

    predictions = []
    for tokens in map(str.split, texts):
        scores = [
            sum(log_freqs) / math.sqrt(len(tokens))
            for log_freqs in zip(*map(get_log_frequencies, tokens))
        ]
        softmax_denominator = sum(math.exp(score - max(scores)) for score in scores)
        predictions.append(
            (languages[scores.index(max(scores))], 1 / softmax_denominator)
        )
    return predictions

"""Brute-force reference implementations of the corpus operators, computed on dictionaries of texts keyed by id."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def sliding_windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def nearest(vectors: dict, queries, k: int) -> dict:
    """Return the ids and distances of the k nearest neighbours of each query id, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = {}
    for query in queries:
        distances = np.sqrt(
            ((matrix - np.array(vectors[query], float)) ** 2).sum(axis=1)
        )
        order = [
            index
            for index in np.lexsort((ids, distances))[: k + 1]
            if ids[index] != query
        ][:k]
        neighbours[query] = list(zip(ids[order].tolist(), distances[order].tolist()))
    return neighbours


def without_repeats(texts: dict, length: int) -> dict:
    """Return each document's size, removed byte count, removed spans and remaining bytes after substring deduplication."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removed = sliding_windows(data, length), bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + length] = b"\1" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removed)]
        result[doc_id] = (
            len(data),
            sum(removed),
            spans,
            bytes(byte for byte, is_removed in zip(data, removed) if not is_removed),
        )
    return result


def maximal_repeats(texts: dict, min_length: int) -> dict:
    """Map each maximal repeat to the document ids and offsets of all its occurrences."""
    occurrences = defaultdict(set)
    data = {doc_id: text.encode() for doc_id, text in texts.items()}
    for doc_id, doc_bytes in data.items():
        for start, end in combinations(range(len(doc_bytes) + 1), 2):
            if end - start >= min_length:
                occurrences[doc_bytes[start:end]].add((doc_id, start))

    def is_diverse(positions: set, shift: int) -> bool:
        adjacent = [(doc_id, start + shift) for doc_id, start in positions]
        return (
            len(
                {
                    (
                        data[doc_id][offset]
                        if 0 <= offset < len(data[doc_id])
                        else (doc_id,)
                    )
                    for doc_id, offset in adjacent
                }
            )
            > 1
        )

    return {
        text: positions
        for text, positions in occurrences.items()
        if is_diverse(positions, -1) and is_diverse(positions, len(text))
    }


def language_model_scores(training_texts: list, texts: dict, smoothing: float) -> dict:
    """Return each document's token count, in-vocabulary count, and unigram and unquantised trigram log probabilities."""
    ngram_counts = Counter()
    context_counts = Counter()

    def extract_trigrams(text: str | None) -> list:
        return sliding_windows(("start", "", *words(text), ""), 3)

    for trigram in (
        trigram for text in training_texts for trigram in extract_trigrams(text)
    ):
        for skip in range(3):
            ngram_counts[trigram[skip:]] += 1
            context_counts[trigram[skip:-1]] += 1
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (
                context_counts[()] + 0.1 * (vocab_size + 1)
            )
        prior = smoothing * max(context_counts[ngram[:-1]], 1) ** 0.75
        return (ngram_counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    return {
        doc_id: (
            len(trigrams),
            sum(ngram_counts[trigram[2:]] > 0 for trigram in trigrams),
            sum(math.log10(probability(trigram[2:])) for trigram in trigrams),
            sum(math.log10(probability(trigram)) for trigram in trigrams),
        )
        for doc_id, trigrams in zip(texts, map(extract_trigrams, texts.values()))
    }


def identifier_spans(text: str | None) -> list:
    """Return the kind, start and end of each PII identifier, ordered by kind and then start."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def shingle_set(text: str | None, width: int) -> frozenset:
    tokens = tuple(words(text))
    return frozenset(sliding_windows(tokens, min(width, len(tokens))) if tokens else ())


def jaccard_pairs(sets: dict, threshold: float) -> dict:
    """Return the intersection and union sizes for each pair of ids that meets the Jaccard threshold."""
    min_similarity = Fraction(str(threshold))
    pairs = {}
    for a, b in combinations(sorted(sets), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= min_similarity * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            pairs[a, b] = (overlap, len(sets[a] | sets[b]))
    return pairs


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def contamination(texts: dict, items: list, length: int) -> dict:
    """Return each document's word count, 1-based positions of matched words and matching benchmark item ids."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tuple(words(text, pattern))
        for ngram in (
            sliding_windows(tokens, min(length, len(tokens))) if tokens else ()
        ):
            item_ids_by_ngram[ngram].update([] if item_id is None else [str(item_id)])
    result = {}
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        tokens = tuple(words(text, pattern))
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(sliding_windows(tokens, size), 1):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (len(tokens), sorted(matched_positions), sorted(matched_ids))
    return result

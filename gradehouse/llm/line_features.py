"""Text quality features for each line and its adjacent lines: symbol, uppercase and repetition ratios."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradehouse.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    segment_ids,
    is_run_start,
)
from gradehouse.llm.words import split_words

_SENTENCE_PUNCTUATION = ".,;:'\"()?-"
# Bytes outside the listed classes are lowercase letters or parts of non-ASCII characters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _SENTENCE_PUNCTUATION,
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION))),
)
_CHARACTER_TO_CLASS = {
    character: index
    for index, members in enumerate(_CHARACTER_CLASSES)
    for character in members
}
_BYTE_TO_CLASS = np.array(
    [
        _CHARACTER_TO_CLASS.get(chr(byte), len(_CHARACTER_CLASSES))
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3


class LineFeatures(NamedTuple):
    """Per-line features for a batch of texts, each line's fraction of its text's length, and line counts per text."""

    features: np.ndarray
    shares: np.ndarray
    counts: np.ndarray


def _compute_base_features(lines: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(lines)
    sizes = np.diff(offsets)
    num_classes = len(_CHARACTER_CLASSES) + 1
    bins = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bins += _BYTE_TO_CLASS[data]
    byte_ratios = (
        np.bincount(bins, minlength=len(sizes) * num_classes).reshape(-1, num_classes)
        / np.maximum(sizes, 1)[:, None]
    )

    words, word_counts = split_words(lines)
    line_ids = segment_ids(word_counts)
    keys = line_ids << 32 | words.dictionary_encode().indices.to_numpy()
    masks = (
        ~is_run_start(keys),
        ~is_run_start(np.sort(keys)),
        pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES,
    )
    word_ratios = [
        np.bincount(line_ids[mask], minlength=len(sizes)) / np.maximum(word_counts, 1)
        for mask in masks
    ]
    ends_sentence = pc.ends_with(pc.ascii_rtrim_whitespace(lines), ".").to_numpy(
        zero_copy_only=False
    )
    length_features = np.log1p(word_counts) / 4, 1 / (1 + word_counts)
    return np.column_stack(
        [
            byte_ratios,
            np.sqrt(byte_ratios),
            *word_ratios,
            *length_features,
            ends_sentence,
        ]
    )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute features per line. A null or empty text counts as one empty line.

    Each feature vector holds the line's base features (including a bias term), the same features weighted by the
    line's fraction of the text, and the base features of the previous and next lines (zero at text boundaries).
    """
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.list_flatten(line_lists)
    counts = pc.list_value_length(line_lists).to_numpy()
    offsets = lengths_to_offsets(counts)
    sizes = pc.binary_length(lines).to_numpy() + 1.0
    weights = sizes / np.repeat(np.add.reduceat(sizes, offsets[:-1]), counts)
    base = np.column_stack([_compute_base_features(lines), np.ones(len(lines))]).astype(
        np.float32
    )
    lag = np.roll(base, 1, axis=0)
    lead = np.roll(base, -1, axis=0)
    lag[offsets[:-1]] = lead[offsets[1:] - 1] = 0
    return LineFeatures(
        np.hstack([base, base * weights[:, None].astype(np.float32), lag, lead]),
        weights,
        counts,
    )

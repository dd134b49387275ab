"""Token-combination prefix signatures for a Jaccard join (based on Wang et al., 2016).

Tokens are sorted by ascending frequency and assigned to classes. A token in the rarest class is a signature by itself.
Tokens in class k are hash-partitioned into groups, and every k-combination within a group forms a signature, which is
far more selective than a single frequent token. A token is *covering* if it completes a combination. Until two sets
share a signature, each covering token in one implies a token missing from the other. A set's prefix is therefore
extended until its coverage is one more than the number of tokens a match may be missing, which guarantees that similar
sets share a signature.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from gradehouse.llm.arrays import (
    segment_ids,
    segment_positions,
    splitmix64,
    is_run_start,
)

# Minimum corpus frequencies (powers of two) at which tokens are combined into pairs and triples, respectively.
CLASS_FREQUENCIES = (32, 1024)

_COMBINATIONS_PER_TOKEN = 32


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Return floor(log2) of each token frequency, so a token that occurs in only one set has level 0."""
    return np.frexp(counts)[1] - 1


def _groups_per_token(threshold: Fraction, num_combined_classes: int) -> float:
    """Return the ratio of groups to set size.

    Using about one group per covering token keeps the number of combinations linear in the set size. The ratio is
    capped because groups also hold non-covering tokens, and the overlap of similar sets must exceed their count.
    """
    return min(
        1 - float(threshold),
        float(threshold) / (math.comb(num_combined_classes + 1, 2) + 1),
    )


def _limit_frequency_classes(
    class_frequencies: Sequence[int], threshold: Fraction
) -> Sequence[int]:
    """Merge the highest classes into the preceding one when a low threshold would yield too many combinations."""
    for num_classes in range(len(class_frequencies), 0, -1):
        group_size = math.ceil(
            2
            * (1 - threshold)
            / threshold
            / (_groups_per_token(threshold, num_classes) or 1)
        )
        if math.comb(group_size + num_classes, num_classes) <= _COMBINATIONS_PER_TOKEN:
            return class_frequencies[:num_classes]
    return ()


def _band_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    band: int,
    threshold: Fraction,
    class_levels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures and the coverage preceding each, for pairs whose smaller set size is in [band, 2 * band)."""
    numerator, denominator = threshold.as_integer_ratio()
    max_missing = len(tokens) * (denominator - numerator) // denominator
    num_groups = max(int(band * _groups_per_token(threshold, len(class_levels))), 1)
    max_non_covering = num_groups * math.comb(len(class_levels) + 1, 2)
    tokens = tokens[: max_missing + max_non_covering + 1]
    levels = levels[: max_missing + max_non_covering + 1]
    # Very small sets can be similar without completing any combination, so they use single-token signatures.
    extra_tokens = np.searchsorted(class_levels, levels, side="right") * (
        max_non_covering * denominator < band * numerator
    )

    group_ids = extra_tokens * num_groups + (tokens % num_groups).view(np.int64)
    order = np.argsort(group_ids, kind="stable")
    positions = np.arange(len(tokens))
    group_start = np.maximum.accumulate(positions * is_run_start(group_ids[order]))
    is_covering = np.empty(len(tokens), bool)
    is_covering[order] = positions - group_start >= extra_tokens[order]
    coverage = np.cumsum(is_covering) - is_covering

    # Extend each combination backwards through its group from its last token. Tokens unique to one set can't match.
    cursors = np.flatnonzero(
        (is_covering & (coverage <= max_missing) & (levels > 0))[order]
    )
    tokens = tokens[order]
    hashes = splitmix64(tokens[cursors] + band)
    remaining = extra_tokens[order][cursors]
    coverage = coverage[order][cursors]
    while True:
        yield hashes[remaining == 0], coverage[remaining == 0]
        extension_counts = (cursors - group_start[cursors]) * (remaining > 0)
        if not extension_counts.any():
            return
        parents = segment_ids(extension_counts)
        cursors = group_start[cursors[parents]] + segment_positions(extension_counts)
        hashes = splitmix64(hashes[parents] + tokens[cursors])
        remaining = remaining[parents] - 1
        coverage = coverage[parents]


def prefix_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    class_frequencies: Sequence[int] = CLASS_FREQUENCIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix signatures and an overlap upper bound for each.

    `tokens` is a non-empty sorted set of token hashes, and `levels` holds their frequency levels. If a signature is
    the first that two sets share, its bound is the maximum number of tokens they can have in common.
    """
    frequency_order = np.argsort(levels, kind="stable")
    tokens, levels, size = tokens[frequency_order], levels[frequency_order], len(tokens)
    class_levels = frequency_levels(
        np.array(_limit_frequency_classes(class_frequencies, threshold))
    )
    bands = range(math.ceil(threshold * size).bit_length() - 1, size.bit_length())
    parts = [
        part
        for band in bands
        for part in _band_signatures(tokens, levels, 1 << band, threshold, class_levels)
    ]
    signatures, coverage = map(np.concatenate, zip(*parts))
    return signatures.view(np.int64), size - coverage

"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Each task processes the suffix array partition whose suffixes start with the same seed. A stack-based scan over the
longest common prefix (LCP) lengths of adjacent suffixes builds the LCP interval tree. Each interval is a right-maximal
string: it can't be extended to the right in all of its occurrences. It is a maximal repeat if it is also left-diverse,
meaning those occurrences are not all preceded by the same byte.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Sentinel used when a string has no preceding byte, or when that byte differs between occurrences.
LEFT_DIVERSE = -1


class Excerpt(NamedTuple):
    """A text that starts with the seed, with its occurrence count, earliest document and preceding byte."""

    text: bytes
    occurrences: int
    first_doc: int
    left: int


class LcpInterval:
    """All suffixes that share the first `length` bytes of `suffix`."""

    __slots__ = (
        "suffix",
        "length",
        "occurrences",
        "first_doc",
        "left",
        "parent",
        "repeat",
        "earlier",
    )

    def __init__(self, suffix: bytes, length: int, first_doc: int, left: int):
        self.suffix = suffix
        self.length = length
        self.first_doc = first_doc
        self.left = left
        self.occurrences = 0
        self.parent: LcpInterval | None = None
        self.repeat: LcpInterval | None = (
            None  # Nearest maximal repeat among this interval and its ancestors
        )
        self.earlier: LcpInterval | None = (
            None  # Nearest ancestor that occurs in an earlier document
        )

    def absorb(self, occurrences: int, first_doc: int, left: int) -> None:
        self.occurrences += occurrences
        if first_doc < self.first_doc:
            self.first_doc = first_doc
        if left != self.left:
            self.left = LEFT_DIVERSE


def common_prefix_length(smaller: bytes, greater: bytes) -> int:
    if greater.startswith(smaller):
        return len(smaller)
    length = min(len(smaller), len(greater))
    difference = int.from_bytes(smaller[:length], "big") ^ int.from_bytes(
        greater[:length], "big"
    )
    return length - (difference.bit_length() + 7) // 8


def _iter_lcp_intervals(suffix_array: Sequence[LcpInterval]) -> Iterator[LcpInterval]:
    """Build the LCP interval tree from distinct sorted suffixes, yielding the intervals in post-order."""
    stack: list[LcpInterval] = []
    for leaf, next_leaf in zip(suffix_array, [*suffix_array[1:], None]):
        lcp = common_prefix_length(leaf.suffix, next_leaf.suffix) if next_leaf else 0
        stack.append(leaf)
        while stack and stack[-1].length > lcp:
            interval = stack.pop()
            if lcp > (stack[-1].length if stack else 0):
                stack.append(
                    LcpInterval(interval.suffix, lcp, interval.first_doc, interval.left)
                )
            if stack:
                interval.parent = stack[-1]
                interval.parent.absorb(
                    interval.occurrences, interval.first_doc, interval.left
                )
            yield interval


def find_longest_repeats(
    excerpts: Sequence[Excerpt], seed: bytes
) -> list[list[tuple[int, LcpInterval]]]:
    """Return the seed offsets in each excerpt, each paired with the longest maximal repeat that starts there.

    The shorter maximal repeats at an offset are that interval's ancestors.
    """
    leaves: dict[bytes, LcpInterval] = {}
    hits_by_excerpt: list[list[tuple[int, LcpInterval]]] = []
    for text, occurrences, first_doc, first_left in excerpts:
        hits_by_excerpt.append([])
        offset = 0
        while offset >= 0:
            suffix, left = text[offset:], text[offset - 1] if offset else first_left
            leaf = leaves.get(suffix)
            if leaf is None:
                leaf = leaves[suffix] = LcpInterval(
                    suffix, len(suffix), first_doc, left
                )
            leaf.absorb(occurrences, first_doc, left)
            hits_by_excerpt[-1].append((offset, leaf))
            offset = text.find(seed, offset + 1)

    for interval in reversed(
        list(_iter_lcp_intervals([leaves[suffix] for suffix in sorted(leaves)]))
    ):
        if parent := interval.parent:
            interval.repeat = parent.repeat
            interval.earlier = (
                parent if parent.first_doc < interval.first_doc else parent.earlier
            )
        if interval.left == LEFT_DIVERSE and interval.occurrences > 1:
            interval.repeat = interval
    return [
        [(offset, leaf.repeat) for offset, leaf in hits if leaf.repeat]
        for hits in hits_by_excerpt
    ]


def iter_maximal_repeats(
    longest_repeats: Sequence[tuple[int, LcpInterval]],
) -> Iterator[tuple[int, LcpInterval]]:
    """Yield (offset, repeat) for every maximal repeat that starts with the seed in one excerpt."""
    for offset, repeat in longest_repeats:
        while repeat:
            yield offset, repeat
            repeat = repeat.parent


def covered_spans(
    excerpt: Excerpt, longest_repeats: Sequence[tuple[int, LcpInterval]]
) -> Iterator[tuple[int, int, int]]:
    """Return merged (start, end, first_doc) spans covering all of the excerpt's text that occurs in earlier documents.

    Two repeats per offset suffice: the longest and, for the excerpt's own first document, the longest that also
    occurs in an earlier document.
    """
    spans_by_doc: dict[int, list[list[int]]] = defaultdict(list)
    for offset, repeat in longest_repeats:
        needs_earlier = repeat.earlier and repeat.first_doc == excerpt.first_doc
        for interval in (repeat, repeat.earlier) if needs_earlier else (repeat,):
            merged, end = spans_by_doc[interval.first_doc], offset + interval.length
            if merged and merged[-1][1] >= offset:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([offset, end])
    return (
        (start, end, first_doc)
        for first_doc, merged in spans_by_doc.items()
        for start, end in merged
    )

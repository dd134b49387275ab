"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Each level's nodes are sorted by parent and word. `pointers` gives each parent's range of children. `ids` holds their
word ids, each offset by the last value before its range, so the whole level is one increasing sequence. A child is
looked up by a successor search for its word id plus that base offset.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gradehouse.llm.arrays import KeyGroups, bit_width, is_run_start
from gradehouse.llm.elias_fano import EliasFano
from gradehouse.llm.mapped_files import memory_map_arrays, write_arrays

MISSING = -1

# Small enough for a batch's working arrays to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 12_000


class Prefixes(NamedTuple):
    """The distinct prefixes of one length in trie order, and the n-grams grouped by prefix."""

    parents: np.ndarray
    words: np.ndarray
    ngrams: KeyGroups


def distinct_prefixes(ngrams: Sequence[np.ndarray]) -> Iterator[Prefixes]:
    """Yield the distinct prefixes of each length, starting at 1. `ngrams` holds one array of word ids per position."""
    groups = None
    for words in ngrams:
        bits = bit_width(words)
        groups = KeyGroups(
            (groups.numbers() << bits if groups else 0) | words.astype(np.int64)
        )
        yield Prefixes(groups.keys >> bits, groups.keys & ((1 << bits) - 1), groups)


class Level(NamedTuple):
    """The trie nodes at one depth."""

    pointers: EliasFano
    ids: EliasFano

    @classmethod
    def of(cls, prefixes: Prefixes) -> "Level":
        """Build a level from `prefixes`. Every node in the previous level must have at least one child."""
        is_first = is_run_start(prefixes.parents)
        deltas = np.where(
            is_first, prefixes.words + 1, np.diff(prefixes.words, prepend=0)
        )
        pointers = np.concatenate([[0], np.flatnonzero(is_first)[1:], [len(deltas)]])
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.concatenate([[0], np.cumsum(deltas)])),
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or MISSING if there is none or the parent is MISSING."""
        nodes = np.full(len(parents), MISSING)
        valid_idx = np.flatnonzero(parents != MISSING)
        is_first = is_run_start(parents[valid_idx])
        unique_parents = parents[valid_idx[is_first]]
        parent_idx = np.cumsum(is_first) - 1
        starts = self.pointers.at(unique_parents)
        # A range ends where the next one starts, so consecutive parents need no extra pointer lookup.
        ends = np.roll(starts, -1)
        needs_lookup = np.roll(unique_parents, -1) != unique_parents + 1
        ends[needs_lookup] = self.pointers.at(unique_parents[needs_lookup] + 1)
        bases = self.ids.at(starts)
        positions, is_equal = self.ids.successor(
            bases[parent_idx] + words[valid_idx] + 1
        )
        nodes[valid_idx] = np.where(
            is_equal & (positions <= ends[parent_idx]), positions - 1, MISSING
        )
        return nodes


class NgramTrie(NamedTuple):
    """The trie levels and named value arrays, each holding one value per node of a particular level."""

    levels: list[Level]
    values: dict[str, np.ndarray]

    def find(
        self, query_prefixes: Iterable[Prefixes]
    ) -> Iterator[tuple[np.ndarray, KeyGroups]]:
        """Yield, level by level, the node of each distinct prefix (or MISSING) and the n-grams grouped by prefix."""
        nodes = np.zeros(1, np.int64)
        for level, prefixes in zip(self.levels, query_prefixes):
            split_indices = range(
                _SEARCH_BATCH_SIZE, len(prefixes.words), _SEARCH_BATCH_SIZE
            )
            parents = np.split(nodes[prefixes.parents], split_indices)
            words = np.split(prefixes.words, split_indices)
            nodes = np.concatenate(list(map(level.children, parents, words)))
            yield nodes, prefixes.ngrams

    def write(self, uri: str) -> None:
        arrays = {
            f"{depth}.{sequence}.{field}": array
            for depth, level in enumerate(self.levels)
            for sequence, encoded in level._asdict().items()
            for field, array in encoded._asdict().items()
        }
        write_arrays(uri, arrays | self.values)

    @classmethod
    def mapped(cls, uri: str) -> "NgramTrie":
        """Load a trie backed by the memory-mapped arrays in a file."""
        arrays = {
            name: array.to_numpy() for name, array in memory_map_arrays(uri).items()
        }

        def pop_sequence(depth: int, sequence: str) -> EliasFano:
            return EliasFano(
                *(
                    arrays.pop(f"{depth}.{sequence}.{field}")
                    for field in EliasFano._fields
                )
            )

        depths = range(sum(name.endswith(".ids.shape") for name in arrays))
        return cls(
            [
                Level(pop_sequence(depth, "pointers"), pop_sequence(depth, "ids"))
                for depth in depths
            ],
            arrays,
        )

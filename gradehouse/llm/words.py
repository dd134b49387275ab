"""Tokenise batches of texts into words and dictionary-encode each batch."""

import string
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from gradehouse.llm.arrays import to_binary_array, flatten_to_bytes
from gradehouse.llm.blocks import Parts

WORD_PARTS = ("codes", "words")

_WORD_BATCH_SIZE = 8192


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and lowercase A-Z. Return all words and the word count of each text."""
    data, offsets = flatten_to_bytes(texts)
    whitespace_positions = np.flatnonzero((data == 0x20) | (data - 0x09 <= 0x0D - 0x09))
    word_bytes = np.frombuffer(
        data.tobytes().lower().translate(None, string.whitespace.encode()), np.uint8
    )
    offsets = offsets - np.searchsorted(whitespace_positions, offsets)
    is_boundary = np.zeros(len(word_bytes) + 1, bool)
    is_boundary[whitespace_positions - np.arange(len(whitespace_positions))] = (
        is_boundary[offsets]
    ) = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(word_bytes, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def dictionary_encode(words: Sequence[pa.Array], lengths: np.ndarray) -> Parts:
    """Encode words as the block parts `codes` (word counts per text, dictionary indices) and `words` (the dictionary).

    The input may have several chunks. The dictionary is sorted by descending frequency so the codes compress well.
    """
    words = pa.chunked_array(words)
    encoded = (
        words.dictionary_encode().combine_chunks()
        if len(words)
        else words.chunk(0).dictionary_encode()
    )
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return {"codes": [lengths, ranks[codes]], "words": [encoded.dictionary.take(order)]}


def word_parts(batch: pa.RecordBatch) -> Parts:
    """Tokenise a batch of documents and return its dictionary-encoded block parts."""
    words, lengths = split_words(batch["text"])
    return dictionary_encode([words], lengths)


def iter_word_batches(words: pa.Array) -> Iterator[list[bytes]]:
    """Yield the words in one or more small batches, since Python objects use far more memory than Arrow arrays."""
    for start in range(0, len(words) or 1, _WORD_BATCH_SIZE):
        yield words.slice(start, _WORD_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        ).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(iter_word_batches(words))),
        np.uint64,
        len(words),
    )

"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A chunk is a word with its leading whitespace markers. If no piece in the model spans a word and the next marker, a
text's token ids are the concatenated ids of its chunks. Each distinct chunk in the corpus is therefore encoded once,
by the task that owns its hash bucket, and the ids are joined back to the texts by position.
"""

import os
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gradehouse.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets
from gradehouse.llm.batches import with_computed_columns, slice_by_size
from gradehouse.llm.blocks import (
    PACK_SCHEMA,
    Block,
    Parts,
    compute_bucket_responses,
    bucket_count,
    partition_into_buckets,
    map_blocks,
    write_blocks,
    join_responses,
)
from gradehouse.llm.words import (
    WORD_PARTS,
    dictionary_encode,
    iter_word_batches,
    hash_words,
)

BLOCK_BYTES = 16 << 20

_WORD_BOUNDARY_MARKER = "▁"
_BLOCKS_PER_BUCKET = 2
# A large block shares its dictionary across many texts, but is processed in slices to keep temporary arrays small.
_SLICE_BYTES = 1 << 20
_SLICE_CHUNKS = 1 << 17
# Protobuf messages merge when concatenated. These bytes disable the normaliser's add_dummy_prefix and
# remove_extra_whitespaces, which were already applied to the full text before it was split into chunks.
_PRESERVE_MARKERS_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def load_model(name: str, folder: str | None = None) -> bytes:
    """Read the model file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _require_separable_words(processor: SentencePieceProcessor) -> None:
    cross_word_pattern = re.compile(
        f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}"
    )
    for piece in processor.id_to_piece(list(range(len(processor)))):
        if cross_word_pattern.search(piece):
            raise ValueError(
                f"the piece {piece!r} crosses white space, so words can't be segmented on their own"
            )


def _split_into_chunks(normalised_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalised texts into chunks, returning all chunks and the chunk count per text."""
    data, offsets = flatten_to_bytes(normalised_texts)
    first, second, third = _WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets] = True
    is_boundary[marker_offsets + 3] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.diff(
        np.searchsorted(chunk_offsets, offsets)
    )


def _encode_chunks(
    encoder: SentencePieceProcessor, chunks: list[bytes], id_dtype: np.dtype
) -> pa.Array:
    """Encode each chunk into token ids, packed as the bytes of an `id_dtype` array."""
    ids = encoder.encode(chunks, num_threads=1)
    flat_ids = np.fromiter(chain.from_iterable(ids), id_dtype)
    return to_binary_array(
        flat_ids.view(np.uint8),
        lengths_to_offsets(list(map(len, ids))) * flat_ids.itemsize,
    )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    ends = np.cumsum(ids.value_lengths().fill_null(0))
    rows = np.split(ids.flatten().to_numpy(), ends[:-1])
    return pa.array(
        [processor.decode(row).encode() if len(row) else b"" for row in rows],
        pa.string(),
    )


def encode(
    docs: DataFrame,
    model: bytes,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenise each input row, returning its `doc_id` and token `ids` without BOS or EOS tokens.

    With `round_trip`, the ids are also decoded into `decoded` in the same pass. Null or empty text yields no tokens;
    null document ids and duplicate rows are preserved. Raises ValueError if the model's pieces can span whitespace.
    """
    processor = SentencePieceProcessor(model_proto=model)
    _require_separable_words(processor)
    id_dtype = np.min_scalar_type(len(processor))

    def split_batch(batch: pa.RecordBatch) -> Parts:
        normalise = SentencePieceProcessor(model_proto=model).normalize
        texts = batch["text"].cast(pa.large_binary())
        normalised_slices = (
            pa.array(
                [normalise(text or b"") for text in texts[row_slice].to_pylist()],
                pa.large_binary(),
            )
            for row_slice in slice_by_size(
                pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES
            )
        )
        chunks, chunk_counts = zip(*map(_split_into_chunks, normalised_slices))
        return dictionary_encode(chunks, np.concatenate(chunk_counts))

    blocks = write_blocks(
        docs.select("doc_id", "text"), split_batch, WORD_PARTS, block_bytes=block_bytes
    )
    num_buckets = bucket_count(blocks, _BLOCKS_PER_BUCKET * block_bytes)

    def build_requests(block: Block) -> list[list]:
        [chunks] = block["words"]
        return partition_into_buckets(block, hash_words(chunks) % num_buckets, chunks)

    def encode_bucket(bucket: int, chunks: pa.Array) -> list[pa.Array]:
        encoder = SentencePieceProcessor(model_proto=model + _PRESERVE_MARKERS_SPEC)
        distinct = chunks.dictionary_encode()
        lookup = pa.concat_arrays(
            [
                _encode_chunks(encoder, batch, id_dtype)
                for batch in iter_word_batches(distinct.dictionary)
            ]
        )
        return [lookup.take(distinct.indices)]

    def concat_chunk_ids(chunk_counts: np.ndarray, chunk_ids: pa.Array) -> pa.Array:
        ids_by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(chunk_counts), chunk_ids.cast(pa.binary())
        )
        data, offsets = flatten_to_bytes(pc.binary_join(ids_by_text, b""))
        return pa.ListArray.from_arrays(
            offsets // id_dtype.itemsize, data.view(id_dtype).astype(np.int32)
        )

    def build_output_columns(
        block: Block, chunk_ids: pa.Array
    ) -> list[pa.Array | pa.ChunkedArray]:
        chunk_counts, codes = block["codes"]
        offsets = lengths_to_offsets(chunk_counts)
        id_batches = [
            concat_chunk_ids(
                chunk_counts[row_slice],
                chunk_ids.take(
                    codes[offsets[row_slice.start] : offsets[row_slice.stop]]
                ),
            )
            for row_slice in slice_by_size(chunk_counts, _SLICE_CHUNKS)
        ]
        columns = [block.doc_ids, pa.chunked_array(id_batches)]
        if round_trip:
            decoder = SentencePieceProcessor(model_proto=model)
            columns.append(
                pa.chunked_array([_decode_ids(decoder, ids) for ids in id_batches])
            )
        return columns

    responses = compute_bucket_responses(
        map_blocks(blocks.drop("codes"), build_requests, PACK_SCHEMA), encode_bucket
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return join_responses(blocks.drop("words"), responses, build_output_columns, schema)


def decode(
    encoded: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids` into `text`, retaining the `keep` columns. Null or empty ids yield an empty string."""

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [_decode_ids(SentencePieceProcessor(model_proto=model), ids)]

    return with_computed_columns(
        encoded, decode_batch, "text string", keep, source="ids"
    )

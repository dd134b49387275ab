"""Tests for the array helpers and the joins between document blocks and corpus-wide tables."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradehouse.llm.arrays import KeyGroups, lengths_to_offsets
from gradehouse.llm.batches import (
    TRANSFER_BYTES,
    rebatch_by_size,
    slice_by_size,
    rebatch_for_transfer,
)
from gradehouse.llm.blocks import Block, write_blocks
from gradehouse.llm.frames import materialise
from gradehouse.llm.packing import pack, unpack
from gradehouse.llm.vocabulary import build_vocabulary, with_word_ids
from gradehouse.llm.words import WORD_PARTS, split_words, word_parts
from gradehouse.storage.scratch import transient_folder
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_documents, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_key_groups_count_and_sum_by_keys_of_any_width(keys):
    groups = KeyGroups(np.array(keys, np.int64))
    assert list(zip(groups.keys, groups.sizes)) == sorted(Counter(keys).items())
    assert groups.spread(groups.keys).tolist() == keys
    sums = [
        sum(index for index, row_key in enumerate(keys) if row_key == key)
        for key in groups.keys
    ]
    assert groups.reduced(np.add, np.arange(len(keys))).tolist() == sums


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**31), 2**31 - 1)), st.lists(st.binary()))
def test_pack_unpack_round_trip(numbers, strings):
    columns = unpack(
        pack(
            [
                np.array(numbers, np.int32),
                pa.array([b"cut off", *strings], pa.binary())[1:],
            ]
        )
    )
    assert [column.tolist() for column in columns] == [numbers, strings]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("aZ \n\x0c\x1cÉ")))
def test_splits_words_on_ascii_whitespace(texts):
    words, counts = split_words(pa.array(texts, pa.string()))
    expected = [brute_force.words(text) for text in texts]
    assert counts.tolist() == list(map(len, expected))
    assert words.to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]


def test_rebatch_by_size_merges_and_splits_at_row_boundaries():
    texts = ["ab", None, "c" * 50, "de", "f", "ghi", "j"]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())})
        for part in (texts[:1], [], texts[1:])
    ]
    assert [batch["text"].to_pylist() for batch in rebatch_by_size(batches, 5)] == [
        texts[:3],
        texts[3:6],
        texts[6:],
    ]


def test_vocabulary_join_attaches_corpus_count_to_every_word(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 40) + " hot" * 20 for _ in range(30)),
    ]
    docs = create_documents(spark, enumerate(texts)).select("doc_id", "text")
    blocks = write_blocks(docs, word_parts, WORD_PARTS, block_bytes=1000)
    joined = with_word_ids(
        blocks, build_vocabulary(blocks, str(tmp_path), shards=5)
    ).toArrow()

    counts = Counter(word for text in texts for word in brute_force.words(text))
    actual = {}
    for block in (Block(joined.slice(index, 1)) for index in range(len(joined))):
        (lengths, codes), (_, totals) = block["codes"], block["entries"]
        actual |= zip(
            block.doc_ids.to_pylist(),
            map(list, np.split(totals[codes], lengths_to_offsets(lengths)[1:])),
        )
    assert len(joined) > 5
    assert actual == {
        doc_id: [counts[word] for word in brute_force.words(text)]
        for doc_id, text in enumerate(texts)
    }


def test_transient_table_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with transient_folder(spark, "trial") as folder:
        assert materialise(spark.range(3), folder).count() == 3
        assert Path(folder.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not folder.exists()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_every_row_once_and_respect_size_limit(sizes, max_size):
    chunks = [
        sizes[row_slice]
        for row_slice in slice_by_size(np.array(sizes, np.int64), max_size)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) < max_size for chunk in chunks)


def test_rebatch_for_transfer_limits_batch_size():
    table = pa.table({"number": np.arange(TRANSFER_BYTES)})
    assert rebatch_for_transfer(table) == table
    assert (
        max(batch.nbytes for batch in rebatch_for_transfer(table).to_batches())
        <= TRANSFER_BYTES
    )

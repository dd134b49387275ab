"""Tests for winnowing-based contamination detection against a brute-force lookup of every n-gram."""

import random

import pytest

from gradehouse.llm.decontamination import (
    BROADCAST_THRESHOLD_BYTES,
    detect_contamination,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support import assert_same_rows, create_df, values

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_detects_every_occurrence_of_every_benchmark_ngram(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_small_vocab_text(num_words):
        return "".join(
            rng.choice(["a", "B", "É", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    passages = [generate_text(rng, size) for size in (12, 13, 14, 40)] + [
        generate_small_vocab_text(size) for size in (5, 7, 8, 11, 300)
    ]
    edge_case_items = [passages[1], "ha " * 20, "lonely", "two words", None, "?!"]
    items = [
        *enumerate(passages + edge_case_items, 5),
        (5, passages[0]),
        (None, "no id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_small_vocab_text(rng.randint(1, 400)) for _ in range(40)),
        *(
            f"{generate_text(rng, rng.randint(0, 2))} {passage[start:].upper()}"
            for passage in passages
            for start in (0, 9)
        ),
        *(
            f"{generate_text(rng, num_words)} {passages[1]}"
            for num_words in (247, 248, 20_000)
        ),
        "ha " * 12,
        "ha " * 500,
        "no ID, Lonely two words",
    ]
    rows = [*enumerate(texts), (None, passages[2]), (len(texts) - 1, texts[-1])]
    actual = detect_contamination(
        create_documents(spark, rows),
        create_df(spark, ITEMS_SCHEMA, *items),
        broadcast_bytes=broadcast_bytes,
    )

    expected = brute_force.contamination(dict(rows), items, 13)
    assert_same_rows(
        actual.collect(),
        [
            (
                doc_id,
                num_words,
                len(positions),
                positions,
                item_ids,
                bool(positions) and 20 * len(positions) >= num_words,
            )
            for doc_id, _ in rows
            for num_words, positions, item_ids in [expected[doc_id]]
        ],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert values(
        detect_contamination(
            create_documents(spark, [(1, "a b")]), create_df(spark, ITEMS_SCHEMA)
        )
    ) == [(1, 2, 0, [], [], False)]
    assert detect_contamination(
        create_documents(spark, []), create_df(spark, ITEMS_SCHEMA, (1, "a b"))
    ).isEmpty()

"""Test maximal repeats and substring deduplication against brute-force results."""

import hashlib
import random

import pytest

from gradehouse.llm.repeats import RepeatIndex
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_by_key, values


def remove_repeats(spark, rows, **options):
    return RepeatIndex(create_documents(spark, rows), **options).without_repeats()


@pytest.mark.parametrize(
    "options", [{}, {"max_length": 20}], ids=["long_pieces", "short_pieces"]
)
def test_lists_all_occurrences_of_every_maximal_repeat(spark, options):
    rng = random.Random(1)
    fragments = ["".join(rng.choices("abc", k=size)) for size in (3, 7, 12, 16, 25)]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(25)]
    texts = dict(
        enumerate([*texts, texts[0], "ab" * 30, "ab" * 20 + "c", "z" * 17, "é" * 9])
    )
    index = RepeatIndex(
        create_documents(spark, texts.items()),
        min_length=16,
        block_bytes=400,
        **options,
    )
    assert values(index.maximal_repeats()) == sorted(
        (
            hashlib.sha256(repeat).hexdigest(),
            len(occurrences),
            min(occurrences)[0],
            doc_id,
            start,
            start + len(repeat),
        )
        for repeat, occurrences in brute_force.maximal_repeats(texts, 16).items()
        for doc_id, start in occurrences
    )


def test_long_duplicate_is_one_repeat_and_nested_repeat_keeps_all_occurrences(spark):
    long_text = "".join(random.Random(5).choices("abcdefgh", k=20_000))
    passage = long_text[8000:8300]
    index = RepeatIndex(
        create_documents(
            spark, enumerate([long_text, long_text, f"<{passage}>", f"({passage})"])
        )
    )
    repeats = {
        long_text: [(0, 0), (1, 0)],
        passage: [(0, 8000), (1, 8000), (2, 1), (3, 1)],
    }
    assert values(index.maximal_repeats()) == sorted(
        (
            hashlib.sha256(repeat.encode()).hexdigest(),
            len(occurrences),
            0,
            doc_id,
            start,
            start + len(repeat),
        )
        for repeat, occurrences in repeats.items()
        for doc_id, start in occurrences
    )
    assert values(index.without_repeats(), "doc_id", "n_removed") == [
        (0, 0),
        (1, 20_000),
        (2, 300),
        (3, 300),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"max_length": 70, "block_bytes": 20_000}],
    ids=["whole", "in_pieces"],
)
def test_removes_exactly_the_bytes_repeated_from_earlier_documents(spark, options):
    rng = random.Random(2)
    base_text = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 15_000, "cc")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 20,
        *(replace_random_words(rng, base_text, rng.randint(1, 9)) for _ in range(40)),
        *(
            f"{generate_text(rng, 30)} {passage[rng.randrange(60) :]}{generate_text(rng, 9)}"
            for _ in range(60)
        ),
        *(f"<{i}{passage[:size]}{i}>" for i, size in enumerate((49, 50, 51))),
        *("spam " * count for count in (9, 10, 11, 400, 3000)),
        long_text,
        replace_random_words(rng, long_text, 3),
    ]
    rng.shuffle(texts)
    # The two halves of a string are adjacent within a block but belong to different documents.
    texts = dict(enumerate(["q" * 30, "r" * 30, "q" * 30 + "r" * 30, *texts], -3))
    actual = collect_by_key(
        remove_repeats(spark, texts.items(), **options),
        "doc_id",
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )
    assert actual == brute_force.without_repeats(texts, 50)


def test_duplicate_rows_count_as_one_document_and_null_ids_never_match(spark):
    first_text, second_text = (
        generate_text(random.Random(seed), 30) for seed in (3, 4)
    )
    rows = [
        (1, first_text),
        (1, first_text),
        (2, first_text),
        (None, second_text),
        (3, second_text),
    ]
    actual = values(remove_repeats(spark, rows), "doc_id", "n_removed")
    assert actual == [(None, 0), (1, 0), (1, 0), (2, len(first_text)), (3, 0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["empty", "without_windows"]
)
def test_removes_nothing_from_corpus_without_repeats(spark, rows):
    assert values(remove_repeats(spark, rows), "n_removed") == [0] * len(rows)


def test_rejects_too_small_min_length(spark):
    with pytest.raises(ValueError, match="min_length"):
        RepeatIndex(create_documents(spark, []), min_length=4)

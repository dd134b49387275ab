"""Tests for SentencePiece encoding of deduplicated chunks against the library's encoding of whole texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from gradehouse.llm.pieces import decode, encode, load_model
from gradehouse.llm.queries import PIECE_MODEL
from tests.llm.support import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support import assert_same_rows, create_df, values


@pytest.fixture(scope="module")
def model():
    return load_model(PIECE_MODEL)


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, model):
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "{",
        ";",
        "é",
        "漢",
        "😀",
        "\0",
        "�",
        "</s>",
        "7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(600)),
        generate_text(rng, 30_000, "bb"),
        "x" * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    actual = decode(
        encode(create_documents(spark, rows), model, block_bytes=4000),
        model,
        keep=["doc_id", "ids"],
    )
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        actual.collect(),
        [(doc_id, ids, processor.decode(ids)) for doc_id, ids in encoded],
    )


def test_multi_slice_block_round_trip(spark, model):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        " ".join(f"{rng.getrandbits(16):x}" for _ in range(num_words))
        for num_words in [0, 150_000, 0, *[700] * 400, 0]
    ]
    actual = encode(
        create_documents(spark, list(enumerate(texts))).coalesce(1),
        model,
        round_trip=True,
    )
    assert values(actual) == [
        (doc_id, processor.encode(text), text) for doc_id, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_proto=model)
    special_ids = [1, 0, 230, 264, 2]
    df = create_df(
        spark, "doc_id long, ids array<int>", (1, special_ids), (2, None), (3, [])
    )
    assert values(decode(df, model)) == [
        (1, processor.decode(special_ids)),
        (2, ""),
        (3, ""),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["empty", "without_text"]
)
def test_corpus_without_text_produces_no_token_ids(spark, model, rows):
    assert values(encode(create_documents(spark, rows), model), "ids") == [[]] * len(
        rows
    )


def test_rejects_model_with_pieces_spanning_whitespace(spark, model):
    piece = "of▁the".encode()
    invalid_model = model + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    with pytest.raises(ValueError, match="of▁the"):
        encode(create_documents(spark, []), invalid_model)

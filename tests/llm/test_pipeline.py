"""Tests for the corpus pipeline stages on synthetic documents with known outcomes."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from gradehouse.llm.frames import materialise
from gradehouse.llm.pieces import load_model
from gradehouse.llm.queries import PIECE_MODEL
from tests.llm.support import (
    CLASHING_COLUMNS,
    create_documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_by_key, create_df, values


def write_tables(spark, folder, rows, *items):
    docs = create_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "item_id long, text string", *enumerate(items)).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    question = generate_text(rng, 30)
    clean_texts = {
        doc_id: generate_text(
            rng, 80 if doc_id else 20_000, "bb" if doc_id % 2 else "aa"
        )
        for doc_id in range(60)
    }
    rows = [
        *(
            (doc_id, f"the stone\n{text}", "bb" if doc_id % 2 else "aa", "site")
            for doc_id, text in clean_texts.items()
        ),
        *[
            (100, None, "aa", "site"),
            (101, "", None, None),
            (102, "123 456", "aa", "site"),
        ],
        (150, "the stone\n\nthe stone", "aa", "site"),
        *[
            (200, clean_texts[2], "aa", "mirror"),
            (201, replace_random_words(rng, clean_texts[4], 1), None, None),
        ],
        (300, f"{generate_text(rng, 50)} {question}", "aa", "site"),
    ]
    docs = write_tables(spark, tmp_path, [*rows, rows[6]], question)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialise(stage(spark, docs, str(tmp_path)))
        assert filtered_docs.dtypes == docs.dtypes
        docs, dropped_ids[name] = filtered_docs, set(values(docs, "doc_id")) - set(
            values(filtered_docs, "doc_id")
        )

    assert dropped_ids == {
        "language_id": {100, 101, 102},
        "line_dedup": {150},
        "jaccard_join": {200, 201},
        "decontamination": {300},
    }
    assert collect_by_key(docs, "doc_id", "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in clean_texts.items()
    }
    assert set(values(docs, *CLASHING_COLUMNS)) == {("own",) * len(CLASHING_COLUMNS)}
    processor = SentencePieceProcessor(model_proto=load_model(PIECE_MODEL))
    encoded = collect_by_key(
        corpus_pipeline.encode_pieces(spark, docs, str(tmp_path)), "doc_id", "ids"
    )
    assert encoded == {
        doc_id: processor.encode(text) for doc_id, text in clean_texts.items()
    }


def test_near_duplicate_removal_preserves_distinct_documents_with_null_ids(spark):
    rows = [
        (None, "one text"),
        (None, "another text"),
        (1, "a third"),
        (1, "a third"),
        (2, "a third"),
        (2, "a third"),
    ]
    deduplicated_docs = corpus_pipeline.drop_near_duplicates(
        spark, create_documents(spark, rows), ""
    )
    assert values(deduplicated_docs, "doc_id", "text") == [
        (None, "another text"),
        (None, "one text"),
        (1, "a third"),
    ]


def test_decontamination_preserves_clean_rows_with_duplicate_or_null_ids(
    spark, tmp_path
):
    question = generate_text(random.Random(2), 30)
    clean_rows = [
        (None, "one text"),
        (1, "another text"),
        (1, "another text"),
        (2, None),
        (3, ""),
    ]
    docs = write_tables(
        spark,
        tmp_path,
        [*clean_rows, (None, question), (1, question), (1, question)],
        question,
    )
    docs = docs.selectExpr("'own' AS doc", "*")
    decontaminated_docs = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert decontaminated_docs.dtypes == docs.dtypes
    assert values(decontaminated_docs, "doc_id", "text") == clean_rows


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, "unlabelled")]], ids=["empty", "unlabelled"]
)
def test_unlabelled_table_passes_through(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        doc_id for doc_id, _ in rows
    ]

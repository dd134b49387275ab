"""Test the corpus queries on the sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from gradehouse.llm import queries
from gradehouse.llm.language_model import SMOOTHING
from gradehouse.llm.pieces import load_model
from gradehouse.sql_definitions import build_statement
from tests.llm import brute_force
from tests.llm.support import PYTHON_OPERATOR_PATTERN
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    executed_plans,
    sample_folder,
    values,
)


@pytest.fixture
def tables():
    return sample_folder("sf0.001")


def column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture
def texts(tables):
    return column_by_id(tables, "documents", "text")


def digest(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "is_native"),
    [
        (queries.texts_without_boilerplate, True),
        (queries.benchmark_overlap, True),
        (queries.near_duplicate_groups, False),
    ],
)
def test_query_matches_sql_definition(spark, tables, query, is_native):
    with executed_plans(spark) as plans:
        assert_matches_sql(
            query(spark, tables), tables, build_statement(query.__name__)
        )
    assert any(map(PYTHON_OPERATOR_PATTERN.search, plans)) != is_native


def test_personal_data_spans_match_reference_regexes(spark, tables, texts):
    with executed_plans(spark) as plans:
        actual = queries.personal_data_spans(spark, tables).collect()
    assert len(actual) == len(texts) and not any(
        map(PYTHON_OPERATOR_PATTERN.search, plans)
    )
    for doc_id, *counts, base_digest, spans in actual:
        base_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.identifier_spans(texts[doc_id])
        )
        assert counts == [
            base_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert base_digest == digest(base_spans) and spans.startswith(base_spans)


def test_embedding_neighbours_meet_recall_target(spark, tables):
    vectors = column_by_id(tables, "embeddings", "embedding")
    ground_truth = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = values(queries.embedding_neighbours(spark, tables), "query_id", "vec_id")
    assert len(actual) == 10 * len(ground_truth)
    assert sum(
        neighbour_id in dict(ground_truth[query_id])
        for query_id, neighbour_id in actual
    ) >= 0.9 * len(actual)


def test_repeated_bytes_match_brute_force(spark, tables, texts):
    assert values(queries.repeated_bytes(spark, tables)) == [
        (doc_id, n_bytes, n_removed, len(spans), digest(deduplicated))
        for doc_id, (
            n_bytes,
            n_removed,
            spans,
            deduplicated,
        ) in brute_force.without_repeats(texts, 50).items()
    ]


def test_language_model_is_fitted_on_training_folds_only(spark, tables, texts):
    train_texts = [text for doc_id, text in texts.items() if assign_fold(doc_id, 10)]
    total_tokens = sum(len(brute_force.words(text)) + 1 for text in train_texts)
    expected = [
        (doc_id, assign_fold(doc_id, 10) == 0, tokens, known, total_tokens, unigram)
        for doc_id, (tokens, known, unigram, _) in brute_force.language_model_scores(
            train_texts, texts, SMOOTHING
        ).items()
    ]
    assert_same_rows(
        queries.language_model_scores(spark, tables).drop("score").collect(), expected
    )


def test_piece_digests_match_sentencepiece(spark, tables, texts):
    tokenizer = SentencePieceProcessor(model_proto=load_model(queries.PIECE_MODEL))
    assert values(queries.piece_digests(spark, tables)) == [
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(tokenizer.decode(token_ids)),
        )
        for doc_id, token_ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]


@pytest.mark.parametrize(
    ("query", "prediction", "labels", "folds", "held_out_fold"),
    [
        (queries.document_languages, "lang_pred", ("documents", "lang"), 4, 2),
        (queries.quality_scores, "predicted", ("labels", "quality"), 5, 0),
    ],
)
def test_held_out_predictions_meet_accuracy_target(
    spark, query, prediction, labels, folds, held_out_fold
):
    tables = sample_folder("sf0.01")
    actual = collect_by_key(query(spark, tables), "doc_id", "held_out", prediction)
    assert all(
        held_out == (assign_fold(doc_id, folds) == held_out_fold)
        for doc_id, (held_out, _) in actual.items()
    )
    correct = [
        actual[doc_id][1] == label
        for doc_id, label in column_by_id(tables, *labels).items()
        if actual[doc_id][0]
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0

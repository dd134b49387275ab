"""Tests for line deduplication based on the fraction of a host's pages that contain each line."""

from gradehouse.llm.boilerplate import drop_boilerplate
from tests.llm.support import CLASHING_COLUMNS, EDGE_CASE_TEXTS, create_documents
from tests.support import collect_by_key, values


def run_drop_boilerplate(spark, pages, **options):
    docs = create_documents(
        spark, [(doc_id, text, None, host) for doc_id, text, host in pages]
    )
    return drop_boilerplate(docs, "source", **options)


def test_drops_line_only_when_per_host_frequency_exceeds_max_ratio(spark):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    pages = [
        (1, "menu\none\n\nhalf", "a"),
        (2, " menu\r\ntwo\n\nhalf\nmenu", "a"),
        (3, "menu", "a"),
        (4, f"four\nfour\nfour\n\n{long_text}\nmenu", "a"),
        (5, "menu\nfive", "b"),
        (6, "menu\nsix", None),
        (7, "menu\nseven", None),
        (8, None, None),
    ]
    assert collect_by_key(
        run_drop_boilerplate(spark, pages, max_ratio=0.5, min_pages=2),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ) == {
        1: ("one\n\nhalf", 4, 1),
        2: ("two\n\nhalf", 5, 2),
        3: ("", 1, 1),
        4: (f"four\nfour\nfour\n\n{long_text}", 30_005, 1),
        5: ("menu\nfive", 2, 0),
        6: ("six", 2, 1),
        7: ("seven", 2, 1),
        8: (None, 0, 0),
    }


def test_preserves_edge_case_texts_duplicate_ids_and_extra_columns(spark):
    edge_case_pages = [
        (doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_id_pages = [
        (None, "menu\na", "x"),
        (None, "b\nmenu", "x"),
        (50, "menu\nc", "x"),
        (50, "menu\nc", "x"),
    ]
    result = run_drop_boilerplate(spark, edge_case_pages + duplicate_id_pages)
    assert values(result, "doc_id", "text") == [
        (None, "a"),
        (None, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "c"),
        (50, "c"),
    ]
    passthrough_columns = [name for name in CLASHING_COLUMNS if name != "n_lines"]
    assert set(values(result, *passthrough_columns)) == {
        ("own",) * len(passthrough_columns)
    }


def test_empty_input_returns_no_rows(spark):
    assert run_drop_boilerplate(spark, []).isEmpty()

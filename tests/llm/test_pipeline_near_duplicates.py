"""Tests for the pipeline's near-duplicate removal stage on heavily overlapping texts."""

import random

from corpus_pipeline import drop_near_duplicates
from tests.llm import brute_force
from tests.llm.support import create_documents, generate_templated_texts
from tests.support import values


def test_keeps_one_templated_text_per_near_duplicate_group(spark):
    templated_texts = generate_templated_texts(random.Random(5), 400)
    sets = {
        doc_id: brute_force.shingle_set(text, 5)
        for doc_id, text in enumerate(templated_texts)
    }
    groups = brute_force.components(sets, brute_force.jaccard_pairs(sets, 0.8))
    deduplicated_docs = drop_near_duplicates(
        spark, create_documents(spark, enumerate(templated_texts)), ""
    )
    assert values(deduplicated_docs, "doc_id") == sorted(set(groups.values()))

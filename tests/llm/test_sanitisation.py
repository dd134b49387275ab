"""Test redaction of identifiers and the terms that disclose them. All addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

from gradehouse.llm.sanitisation import MAX_DISCLOSURE, SMOOTHING, sanitise
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_documents, generate_text
from tests.support import values

CARD_NUMBER = "4111 1111-1111 1111"


def disclosing_terms(texts):
    """Map each text to the spans of terms that disclose one of its identifiers (reference implementation)."""
    spans = {text: brute_force.identifier_spans(text) for text in texts}
    entities = {
        text: {text[start:end].lower() for _, start, end in spans[text]}
        for text in texts
    }
    terms = {text: set(re.findall(r"[^\W_]+", text.lower())) for text in texts}
    pairs = {
        text: {(entity, term) for entity in entities[text] for term in terms[text]}
        for text in texts
    }
    entity_counts, term_counts, pair_counts = (
        Counter(item for text in texts for item in items_by_text[text])
        for items_by_text in (entities, terms, pairs)
    )

    def discloses_entity(entity, term):
        prior = entity_counts[entity] / len(texts)
        posterior = (pair_counts[entity, term] + SMOOTHING * prior) / (
            term_counts[term] + SMOOTHING
        )
        return math.log(posterior / prior) > MAX_DISCLOSURE * -math.log(prior)

    return {
        text: [
            match.span()
            for match in re.finditer(r"[^\W_]+", text)
            if any(
                discloses_entity(entity, match[0].lower()) for entity in entities[text]
            )
        ]
        for text in texts
    }


def changed_texts(spark, texts, **options):
    """Map each original text to its sanitised version, omitting unchanged texts."""
    sanitised_rows = sanitise(
        create_documents(spark, enumerate(texts)), **options
    ).collect()
    return {
        texts[row.doc_id]: row.text
        for row in sanitised_rows
        if row.text != texts[row.doc_id]
    }


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "25",
        "256",
        "007",
        "1.2.3",
        "+49 30 1234",
        *"@.- +(1x😀\n",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "1.2.3.4 " * 3000]
    expected = {
        doc_id: sorted(brute_force.identifier_spans(text))
        for doc_id, text in enumerate(texts)
    }
    # The reference regexes would take quadratic time or overflow the stack on these inputs.
    pathological_texts = ["7" * 300_000 + ".1 @", "a@b" + ".c" * 100_000]
    expected |= {
        len(texts): [],
        len(texts) + 1: [("email", 0, len(pathological_texts[1]))],
    }

    actual = sanitise(
        create_documents(spark, enumerate(texts + pathological_texts))
    ).collect()
    spans_by_id = {
        row.doc_id: sorted((span.kind, span.start, span.end) for span in row.spans)
        for row in actual
    }
    assert {
        doc_id: [span for span in spans if span[0] != "term"]
        for doc_id, spans in spans_by_id.items()
    } == expected
    assert all(
        row.text == ((texts + pathological_texts)[row.doc_id] or "")
        for row in actual
        if not row.spans
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, f"{generate_text(rng, 12)} the ward {doc_id} at example org cardigan")
        for doc_id in range(200)
    ]
    rows += [
        (200 + visit, f"😀 Zzyzx the cardiology {visit} ward: k9@example.org")
        for visit in range(4)
    ]
    rows += [(210, "the cardiology ward"), *[(211, "copied quux 10.0.0.1")] * 5]
    rows += [(None, f"+1 {CARD_NUMBER}@a.b, +49 30 123456")]
    actual = sanitise(create_documents(spark, rows)).collect()

    texts = dict(rows)
    expected = disclosing_terms([text for _, text in rows])
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            (span.start, span.end) for span in row.spans if span.kind == "term"
        ] == expected[texts[row.doc_id]]
    assert {
        row.doc_id: row.text for row in actual if row.text != texts[row.doc_id]
    } == {
        **{200 + visit: f"😀  the car* {visit} ward: [EMAIL]" for visit in range(4)},
        211: "  [IP]",
        None: "+1  - [EMAIL], [PHONE]",
    }


def test_protects_entities_that_appear_in_few_distinct_texts(spark):
    # The names and addresses are synthetic.
    single_text = "ask Ansgard at a@x.test"
    duplicated_text = "ask Cyrilda at c@x.test"
    variants = ["ask Brunhel at b@x.test", "call Brunhel at b@x.test"]
    assert changed_texts(
        spark,
        [
            single_text,
            *variants,
            *[duplicated_text] * 2000,
            *["ask or call at noon"] * 500,
        ],
    ) == {
        **dict.fromkeys([single_text, variants[0], duplicated_text], "ask  at [EMAIL]"),
        variants[1]: "call  at [EMAIL]",
    }


def test_smoothing_discounts_single_cooccurrence_more_than_repeated_ones(spark):
    # Synthetic data: "heron" and "stork" each co-occur with their IP address in half of their documents.
    texts = [
        "heron 10.0.0.1",
        "heron",
        *["stork 10.0.0.2", "stork"] * 3,
        *["sky"] * 7992,
    ]
    assert changed_texts(spark, texts) == {
        "heron 10.0.0.1": "heron [IP]",
        "stork 10.0.0.2": " [IP]",
    }
    assert changed_texts(spark, texts, smoothing=0)["heron 10.0.0.1"] == " [IP]"


def test_term_overlapping_identifier_does_not_leak_it(spark):
    # The card numbers are synthetic. The last text makes "x41*" and "555*" non-disclosing generalisations.
    texts = [
        "pay x4111111111111111 now",
        "pay 5555555555554444x now",
        *["pay x41y 555y now"] * 200,
    ]
    assert changed_texts(spark, texts) == dict.fromkeys(texts[:2], "pay [CARD] now")


def test_empty_input_returns_no_rows(spark):
    assert values(sanitise(create_documents(spark, []))) == []

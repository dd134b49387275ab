"""Information-theoretic sanitisation (based on Sánchez and Batet, 2016), using only DataFrame functions.

Masking an identifier isn't enough if it can be inferred from the surrounding words. Over N documents, an entity c has
information content IC(c) = -log P(c) bits, where P(c) = n(c) / N. A term t reveals PMI(c, t) = log(P(c | t) / P(c)) of
those bits. The term's disclosure risk is the ratio PMI / IC: near 1 if it only occurs with the entity, and 0 if the
two are independent.

A rare term may co-occur with an entity by chance, so P(c | t) is smoothed to (n(c, t) + s P(c)) / (n(t) + s), as if the
term appeared in s more documents independently of the entity. The effect of smoothing shrinks as term frequency grows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    format_string,
    lead,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from gradehouse.llm.frames import (
    document_key,
    prevent_inlining,
    materialise,
    text_or_empty,
)
from gradehouse.llm.personal_data import (
    DETECTORS,
    Detector,
    find_identifiers,
    explode_match_spans,
    extract_matches_with_gaps,
)
from gradehouse.operators.joins import broadcast_if_few_rows

MAX_DISCLOSURE = 0.9
SMOOTHING = 0.5
TERM_KIND = "term"

_TERM = r"[\p{L}\p{M}\p{N}]+"

Generaliser = Callable[[Column], Column]


def leading_characters(term: Column) -> Column:
    """Generalise a term to its first three characters plus `*`, as for postcodes. Return null if it is no longer."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


def _extract_term_forms(texts: DataFrame, generalise: Generaliser) -> DataFrame:
    """Explode each text into one row per distinct `form`: a lowercased term or its generalisation."""
    terms = transform(array_distinct(regexp_extract_all("text", lit(_TERM), 0)), lower)
    generalised_terms = array_compact(transform("terms", generalise))
    return (
        texts.withColumn("terms", prevent_inlining(terms))
        .withColumn("form", explode(array_union("terms", generalised_terms)))
        .drop("text", "terms")
    )


def _protected_entities(identifiers: DataFrame) -> DataFrame:
    """Return one row per entity and text (`content`), with `copies` and the entity's document frequency `entity_docs`.

    Identifiers that occur in exactly the same texts are disclosed by the same terms, so they share one `entity`. This
    avoids a cross product of identifiers and terms for texts such as long address lists.
    """
    identifier = xxhash64("kind", lower("value")).alias("identifier")
    # Duplicate texts have identical spans, so the count at any one offset of the identifier is the number of copies.
    offset_counts = identifiers.groupBy("doc.content", identifier, "start").agg(
        F.sum("copies").alias("copies")
    )
    mentions = materialise(offset_counts.drop("start").distinct())
    entity = bit_xor("content").alias("entity")
    entity_docs = F.sum("copies").alias("entity_docs")
    entities = materialise(mentions.groupBy("identifier").agg(entity, entity_docs))
    return materialise(
        mentions.join(broadcast_if_few_rows(entities), "identifier")
        .drop("identifier")
        .distinct()
    )


def _find_disclosing_forms(
    texts: DataFrame,
    pii_texts: DataFrame,
    entities: DataFrame,
    generalise: Generaliser,
    max_disclosure: float,
    smoothing: float,
) -> DataFrame:
    """Return (`content`, `form`) pairs whose disclosure risk for an entity in that text exceeds `max_disclosure`."""
    prior = col("entity_docs") / float(texts.count())

    def exceeds_max_disclosure(cooccurrence_count: Column) -> Column:
        posterior = (cooccurrence_count + smoothing * prior) / (
            col("form_docs") + smoothing
        )
        return log(posterior / prior) > max_disclosure * log(1 / prior)

    candidate_forms = broadcast_if_few_rows(
        materialise(
            _extract_term_forms(pii_texts.select("text"), generalise).distinct()
        )
    )
    frequencies = (
        _extract_term_forms(texts.select("text"), generalise)
        .groupBy("form")
        .agg(count("*").alias("form_docs"))
    )
    frequencies = materialise(frequencies.join(candidate_forms, "form", "left_semi"))
    # The co-occurrence count can't exceed either document frequency, which prunes common words before counting pairs.
    cooccurrences = materialise(
        _extract_term_forms(pii_texts, generalise)
        .join(broadcast_if_few_rows(frequencies), "form")
        .join(entities, "content")
        .filter(exceeds_max_disclosure(least("entity_docs", "form_docs")))
    )
    disclosing_pairs = materialise(
        cooccurrences.groupBy("entity", "entity_docs", "form", "form_docs")
        .agg(F.sum("copies").alias("together"))
        .filter(exceeds_max_disclosure(col("together")))
    )
    return materialise(
        cooccurrences.join(
            broadcast_if_few_rows(disclosing_pairs), ["entity", "form"], "left_semi"
        ).select("content", "form")
    )


def _find_term_spans(
    pii_texts: DataFrame, disclosing_forms: DataFrame, generalise: Generaliser
) -> DataFrame:
    """Return the span and replacement of every disclosing term in each text (`content`)."""
    disclosing_forms = broadcast_if_few_rows(disclosing_forms)
    affected_texts = pii_texts.join(disclosing_forms, "content", "left_semi")
    terms = explode_match_spans(
        affected_texts.withColumns(
            {"kind": lit(TERM_KIND), "matches": extract_matches_with_gaps(_TERM)}
        ),
        "content",
    )
    terms = terms.select(
        "content", "kind", "start", "end", lower("value").alias("form")
    )
    spans = terms.join(disclosing_forms, ["content", "form"], "left_semi")
    spans = materialise(spans.withColumn("form", generalise(col("form"))))
    generalised = spans.join(disclosing_forms, ["content", "form"], "left_anti").fillna(
        "", "form"
    )
    suppressed = spans.join(
        disclosing_forms, ["content", "form"], "left_semi"
    ).withColumn("form", lit(""))
    return materialise(
        generalised.unionByName(suppressed).withColumnRenamed("form", "replacement")
    )


def _apply_edits() -> Column:
    """Apply the sorted `edits` to `text`. A span that starts inside an identifier emits no replacement."""

    def render_edit(edit: Column) -> Column:
        prefix = substring(
            "text",
            (edit["covered"] + 1).cast("int"),
            (edit["start"] - edit["covered"]).cast("int"),
        )
        return when(
            edit["start"] >= edit["masked"], concat(prefix, edit["replacement"])
        )

    suffix = substr("text", (coalesce(array_max("edits.end"), lit(0)) + 1).cast("int"))
    return concat(array_join(transform("edits", render_edit), ""), suffix)


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    smoothing: float = SMOOTHING,
    generalise: Generaliser = leading_characters,
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """Mask the identifiers in each text, along with co-occurring terms that could disclose them.

    Every identifier found by `detectors` is a protected entity, however rare. A term in the same document is sanitised
    if its disclosure risk, estimated with a pseudocount of `smoothing` documents, exceeds `max_disclosure`. The term is
    replaced by `generalise(term)`, or removed if that is null or also exceeds the threshold, or if the term overlaps an
    identifier. Counts include all rows, even duplicates. Documents without identifiers are unchanged.

    Returns one row per input row: `doc_id`, the sanitised `text` (empty for null) and its `spans` in text order,
    each with `kind`, `start`, `end` (code point offsets in the original, end exclusive) and `replacement`.
    """
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    identifiers = materialise(find_identifiers(texts, detectors))
    entities = broadcast_if_few_rows(_protected_entities(identifiers))
    pii_texts = materialise(
        texts.select("doc.content", "text")
        .join(entities, "content", "left_semi")
        .distinct()
    )
    disclosing_forms = _find_disclosing_forms(
        texts, pii_texts, entities, generalise, max_disclosure, smoothing
    )

    term_spans = broadcast_if_few_rows(
        _find_term_spans(pii_texts, disclosing_forms, generalise)
    )
    term_edits = (
        identifiers.select("doc")
        .distinct()
        .select("doc", "doc.content")
        .join(term_spans, "content")
    )
    identifier_edits = identifiers.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    doc_window = Window.partitionBy("doc").orderBy("start", desc("end"), "kind")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_term = col("kind") == TERM_KIND
    # Terms never overlap each other. Generalising a term that overlaps an identifier could leak part of the identifier.
    overlaps_identifier = is_term & (lead("start").over(doc_window) < col("end"))
    edit_struct = struct("start", "covered", "masked", "end", "kind", "replacement")
    edits = (
        identifier_edits.drop("value", "copies")
        .unionByName(term_edits.drop("content"))
        .withColumn("covered", coalesce(F.max("end").over(preceding_window), lit(0)))
        .withColumn(
            "masked",
            coalesce(F.max(when(~is_term, col("end"))).over(preceding_window), lit(0)),
        )
        .withColumn(
            "replacement", when(overlaps_identifier, "").otherwise(col("replacement"))
        )
        .groupBy("doc")
        .agg(sort_array(collect_list(edit_struct)).alias("edits"))
    )
    return (
        texts.join(edits, "doc", "left")
        .withColumn("edits", coalesce("edits", array()))
        .select(
            "doc.doc_id",
            _apply_edits().alias("text"),
            transform("edits", lambda edit: edit.dropFields("covered", "masked")).alias(
                "spans"
            ),
        )
    )

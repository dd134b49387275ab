"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only DataFrame functions.

In each run of `span` words, the k-gram with the minimum hash is selected as a fingerprint. Two texts that share
`span` words select the same k-gram there, so joining on fingerprints finds every shared span. Each candidate is then
extended to the full benchmark window and compared word by word, so hash collisions don't affect the result.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gradehouse.llm.frames import (
    document_key,
    prevent_inlining,
    materialise,
    text_or_empty,
    unique_column_name,
)
from gradehouse.operators.joins import broadcast_if_few_rows, union_all

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BROADCAST_THRESHOLD_BYTES = 32 << 20

# Digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Pack a k-gram's position into the low bits of its hash, so a single min returns both and breaks ties leftmost.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_ROW_OVERHEAD_BYTES = 64


def _extract_words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return prevent_inlining(
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    ).alias("words")


def _starts(array_col: str, length: Column | int) -> Column:
    """Return the 1-based start positions of all slices of `length` elements, or null if the array is too short."""
    last_start = F.size(array_col) - length + 1
    return when(last_start >= 1, sequence(lit(1), last_start))


def _explode_fingerprints(df: DataFrame, span: int) -> DataFrame:
    """Explode to one row per k-gram of `words` selected by winnowing, adding its `fingerprint` and `place`."""
    k = span // 2 + 1
    grams_per_span = span - k + 1

    def hash_kgram(position: Column) -> Column:
        return (
            shiftleft(xxhash64(F.slice("words", position, k)), _POSITION_BITS)
            + position
        )

    min_hashes = transform(
        _starts("grams", grams_per_span),
        lambda i: array_min(F.slice("grams", i, grams_per_span)),
    )
    return (
        df.withColumn(
            "grams", prevent_inlining(transform(_starts("words", k), hash_kgram))
        )
        .withColumn("least", explode(array_distinct(min_hashes)))
        .select(
            *df.columns,
            shiftright("least", _POSITION_BITS).alias("fingerprint"),
            col("least").bitwiseAND(_POSITION_MASK).cast("int").alias("place"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark item's distinct windows, with the `span` used to winnow them.

    Short items round their length down to a power of two, so that a few spans cover all item lengths.
    """
    length = least(F.size("words"), lit(window_words))
    power_of_two = F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    return (
        benchmark.select(col("item_id").cast("string"), _extract_words())
        .filter(F.size("words") > 0)
        .withColumn("start", explode(_starts("words", length)))
        .select(
            "item_id",
            array_join(F.slice("words", col("start"), length), " ").alias("window"),
            length.alias("length"),
            when(length == window_words, length).otherwise(power_of_two).alias("span"),
        )
        .distinct()
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, span: int, broadcast: bool
) -> DataFrame:
    """Find every occurrence in the documents of the benchmark windows with the given `span`."""
    distinct_windows = (
        windows.filter(col("span") == span).select("window", "length").distinct()
    )
    window_fingerprints = _explode_fingerprints(
        distinct_windows.withColumn(
            "words", prevent_inlining(F.slice(split("window", " "), 1, span))
        ),
        span,
    )
    window_fingerprints = window_fingerprints.select(
        "fingerprint", "window", "length", (col("place") - 1).alias("lead")
    )

    # A window is shorter than two spans and starts less than one span before its fingerprint.
    context_start = greatest(col("place") - span, lit(1))
    context = F.slice("words", context_start, 3 * span).alias("context")
    tokenised = docs.select(
        prevent_inlining(document_key()).alias("doc"), "text"
    ).select("doc", _extract_words())
    doc_fingerprints = _explode_fingerprints(tokenised, span).select(
        "doc", "fingerprint", "place", context
    )

    start = col("place") - col("lead")
    hit = struct(start.alias("first"), (start + col("length") - 1).alias("last"))
    candidate = when(
        start >= 1,
        array_join(F.slice("context", start - context_start + 1, col("length")), " "),
    )
    return (
        doc_fingerprints.join(
            F.broadcast(window_fingerprints) if broadcast else window_fingerprints,
            "fingerprint",
        )
        .filter(candidate == col("window"))
        .select("doc", "window", hit.alias("hit"))
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    contaminated_percent: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Compute the result of `detect_contamination`, with the document key `doc` instead of `doc_id`."""
    windows = materialise(_build_benchmark_windows(benchmark, window_words))
    bytes_by_span = dict(
        windows.groupBy("span")
        .agg(F.sum(octet_length("window") + _ROW_OVERHEAD_BYTES))
        .collect()
    )
    bytes_by_span = bytes_by_span or {window_words: 0}
    matches = union_all(
        _find_window_matches(docs, windows, span, size <= broadcast_bytes)
        for span, size in bytes_by_span.items()
    )
    hits_by_window = materialise(
        matches.groupBy("doc", "window").agg(collect_set("hit").alias("hits"))
    )
    hit_positions = flatten(
        transform("hits", lambda hit: sequence(hit["first"], hit["last"]))
    )
    positions_by_doc = hits_by_window.select(
        "doc", explode(hit_positions).alias("place")
    ).groupBy("doc")
    items_by_doc = hits_by_window.join(windows, "window").groupBy("doc")

    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    n_words = col("n_words")
    n_hit = F.size("hit_words").cast("long")
    return (
        docs.select(document_key().alias("doc"), word_count.alias("n_words"))
        .join(
            positions_by_doc.agg(collect_set("place").alias("hit_words")), "doc", "left"
        )
        .join(items_by_doc.agg(collect_set("item_id").alias("item_ids")), "doc", "left")
        .withColumns(
            {
                name: sort_array(coalesce(name, array()))
                for name in ("hit_words", "item_ids")
            }
        )
        .select(
            "doc",
            "n_words",
            n_hit.alias("n_hit"),
            "hit_words",
            "item_ids",
            ((n_hit > 0) & (100 * n_hit >= contaminated_percent * n_words)).alias(
                "contaminated"
            ),
        )
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item (`item_id`, `text`).

    A window is `window_words` consecutive words, or the entire item if it is shorter. Matching ignores case for A-Z
    only. The windows are broadcast if their estimated size is at most `broadcast_bytes`, and shuffled otherwise.

    Returns one row per input row: `doc_id`, `n_words`, `n_hit`, the sorted `hit_words` (1-based positions), the
    matched `item_ids` (sorted strings), and `contaminated`, which is true if at least `contaminated_percent` of the
    words match. Null and empty texts have no words and match nothing. Duplicate items count once; an item with a null
    id contributes hits but is omitted from `item_ids`. Duplicate documents each get the same result.
    """
    overlaps = _compute_overlaps(
        docs, benchmark, window_words, contaminated_percent, broadcast_bytes
    )
    return overlaps.select("doc.doc_id", "*").drop("doc")


def without_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Filter out the rows that `detect_contamination` flags, preserving all columns.

    Each row is evaluated on its own text, so a clean row is kept even if its id is null or shared with a contaminated
    row. Null and empty texts are clean, and duplicate rows are either all kept or all dropped.
    """
    join_key = unique_column_name(docs, "doc")
    overlaps = _compute_overlaps(
        docs, benchmark, window_words, contaminated_percent, broadcast_bytes
    )
    contaminated = materialise(
        overlaps.filter("contaminated").select(col("doc").alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(broadcast_if_few_rows(contaminated), join_key, "left_anti")
        .drop(join_key)
    )

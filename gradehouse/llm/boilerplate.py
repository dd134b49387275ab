"""Line deduplication by per-host frequency, using only DataFrame functions.

A line is boilerplate on a host if it appears in too large a fraction of that host's pages. Only line hashes are
counted, with map-side partial aggregation, and texts are shuffled by document, so large hosts do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gradehouse.llm.frames import (
    document_key,
    prevent_inlining,
    materialise,
    unique_column_name,
)

MAX_RATIO = 0.01
MIN_PAGES = 3


def _split_lines() -> Column:
    return split("text", "\n")


def _line_key(line: Column) -> Column:
    """Hash the trimmed line, returning null if it is blank."""
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _host_join_key(host: str) -> Column:
    """Wrap the host in a struct to make a null-safe join key."""
    return struct(col(host).alias("host")).alias("site")


def find_boilerplate_lines(
    docs_df: DataFrame,
    host: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return one row per host and boilerplate line: `site`, `line_key`, the count of `pages` with it and their `ratio`."""
    page_counts_df = docs_df.groupBy(_host_join_key(host)).agg(
        count("*").alias("site_pages")
    )
    return (
        docs_df.select(
            _host_join_key(host),
            explode(array_distinct(transform(_split_lines(), _line_key))).alias(
                "line_key"
            ),
        )
        .dropna(subset="line_key")
        .groupBy("site", "line_key")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
        .join(page_counts_df, "site")
        .select(
            "site",
            "line_key",
            "pages",
            (col("pages") / col("site_pages")).alias("ratio"),
        )
        .filter(col("ratio") > max_ratio)
    )


def drop_boilerplate(
    docs_df: DataFrame,
    host: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear in more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, or small hosts would lose all their text. Lines are split on
    line feeds and trimmed for comparison; blank lines are always kept. Every row counts as a page, including duplicates,
    and null hosts form one group. Null text stays null and has zero lines; text that is all boilerplate becomes empty.

    Returns all rows and columns with `text` cleaned, plus `n_lines` and `n_dropped`, which overwrite any existing
    columns with those names.
    """
    key_col, dropped_col, lines_col = (
        unique_column_name(docs_df, name) for name in ("page", "dropped", "lines")
    )
    dropped_positions_df = (
        docs_df.select(
            prevent_inlining(document_key(host)).alias(key_col),
            _host_join_key(host),
            "text",
        )
        .select(
            key_col,
            "site",
            posexplode(transform(_split_lines(), _line_key)).alias("place", "line_key"),
        )
        .join(
            materialise(find_boilerplate_lines(docs_df, host, max_ratio, min_pages)),
            ["site", "line_key"],
            "left_semi",
        )
        .groupBy(key_col)
        .agg(collect_set("place").alias(dropped_col))
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_col
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: get(lines_col, position)), "\n"
    )
    return (
        docs_df.withColumn(key_col, document_key(host))
        .join(dropped_positions_df, key_col, "left")
        .withColumn(lines_col, prevent_inlining(_split_lines()))
        .withColumns(
            {
                "text": coalesce(cleaned_text, "text"),
                "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
                "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
            }
        )
        .drop(key_col, dropped_col, lines_col)
    )

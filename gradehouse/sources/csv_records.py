"""Split CSV files of any size into records in parallel, with support for multiline fields.

A record ends at a carriage return or line feed outside quotes, and empty records are skipped.
Spark won't split a multiline CSV file, since a task that starts mid-file can't know whether it is inside quotes.
This module parses every block for both start states, then chains a file's blocks to resolve the actual state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    substring,
    when,
)

from gradehouse.operators.joins import materialise_join_side
from gradehouse.storage.scratch import materialise

# A longer record indicates an unclosed quote that has consumed the following lines.
MAX_RECORD_BYTES = 16 << 20

# Matches a line that ends inside quotes when read from the start of a record. Quotes open only at the start of a field.
_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'

_LINE = r"[^\r\n]*[\r\n]+"

_BLOCK_KEYS = ["file_name", "block"]
_QUOTE_STATES = ("from_outside", "from_inside")


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over the window.

    `from_outside` and `from_inside` are 1 if a transition starting in that state ends inside quotes. If the two
    are equal, the transition resets the state regardless of earlier rows; otherwise it preserves or flips it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flips = col("flips")
    last_reset = last(
        when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    ).over(running_window)
    return transitions.withColumn(
        "flips", count_if(from_outside > from_inside).over(running_window)
    ).withColumns(
        {
            "from_outside": (coalesce(last_reset, lit(0)) + flips) % 2,
            "from_inside": (coalesce(last_reset, lit(1)) + flips) % 2,
        }
    )


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    """Return the running sum of `value`, excluding the current row."""
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _track_line_states(text_df: DataFrame) -> DataFrame:
    """Split text into lines, keeping line breaks, and track the quote state for both possible block start states.

    Each line gets its state before and after, and the number of records in its block that end before it.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("serial")
    text = col("text")
    lines = text_df.select(
        *_BLOCK_KEYS, explode(regexp_extract_all("value", lit(_LINE), 0)).alias("text")
    )
    transition_cols = {
        "serial": monotonically_increasing_id(),
        "from_outside": (text.contains('"') & text.rlike(_ENDS_IN_QUOTES)).cast("int"),
        "from_inside": (
            ~text.contains('"') | concat(lit('"'), text).rlike(_ENDS_IN_QUOTES)
        ).cast("int"),
    }
    line_states = _accumulate_quote_states(
        lines.withColumns(transition_cols), block_window
    )
    return line_states.withColumns(
        {
            f"records_{state}": _sum_preceding(_ends_record(col(state)), block_window)
            for state in _QUOTE_STATES
        }
        | {
            f"entered_{state}": lag(state, default=initial).over(block_window)
            for initial, state in enumerate(_QUOTE_STATES)
        }
    )


def _ends_record(state: Column) -> Column:
    return ((state == 0) & ~substring("text", 1, 1).isin("\r", "\n")).cast("int")


def _select_by_start_state(prefix: str) -> Column:
    """Select `<prefix>from_inside` or `<prefix>from_outside` according to the block's resolved start state."""
    return when(col("starts_inside"), col(f"{prefix}from_inside")).otherwise(
        col(f"{prefix}from_outside")
    )


def _resolve_block_starts(lines: DataFrame) -> DataFrame:
    """Determine whether each block `starts_inside` quotes and how many records in its file end before it."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    block_transitions = lines.groupBy(*_BLOCK_KEYS).agg(
        *[max_by(state, "serial").alias(state) for state in _QUOTE_STATES],
        *[
            F.sum(_ends_record(col(state))).alias(f"records_{state}")
            for state in _QUOTE_STATES
        ],
    )
    return (
        _accumulate_quote_states(block_transitions, file_window)
        .withColumn(
            "starts_inside", lag("from_outside", default=0).over(file_window) == 1
        )
        .select(
            *_BLOCK_KEYS,
            "starts_inside",
            _sum_preceding(_select_by_start_state("records_"), file_window).alias(
                "records_before"
            ),
        )
    )


def assemble_records(text_df: DataFrame) -> DataFrame:
    """Return the `text` of each record, with its `file_name` and its 0-based `record_no` within that file.

    `text_df` must come directly from `scan_text`, with the line separator re-appended to each `value`. Raises
    ValueError on an unclosed quote.
    """
    line_states = materialise(_track_line_states(text_df), "csv-lines")
    lines = line_states.join(
        materialise_join_side(_resolve_block_starts(line_states), "csv-blocks"),
        _BLOCK_KEYS,
    ).select(
        *_BLOCK_KEYS,
        "serial",
        "text",
        (col("records_before") + _select_by_start_state("records_")).alias("record_no"),
        _select_by_start_state("entered_").alias("before"),
        _select_by_start_state("").alias("after"),
    )
    multiline_groups = lines.filter("before = 1 OR after = 1").groupBy(
        "file_name", "record_no"
    )
    has_unclosed_quote = (F.min("after") == 1) | (
        F.sum(octet_length("text")) > MAX_RECORD_BYTES
    )
    if (
        malformed_record := multiline_groups.agg(has_unclosed_quote.alias("is_runaway"))
        .filter("is_runaway")
        .first()
    ):
        raise ValueError(
            f"{malformed_record.file_name}: a quote in record {malformed_record.record_no} is not closed"
        )

    multiline_text = array_join(
        sort_array(collect_list(struct("block", "serial", "text")))["text"], ""
    )
    single_line_records = lines.filter(
        (col("before") == 0) & (_ends_record(col("after")) == 1)
    )
    records = single_line_records.select("file_name", "record_no", "text").union(
        multiline_groups.agg(multiline_text)
    )
    return records.withColumn("text", rtrim("text", lit("\r\n")))

"""Select feed files by name and scan only the selected files."""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, url_decode

from gradehouse.storage.files import Location


def select_file_set(
    file_names: Collection[str], prefix: str, aliases: Iterable[str], extension: str
) -> list[str]:
    """Return the file names for the first file set alias with any matches, allowing an optional `_<suffix>`."""
    for alias in aliases:
        pattern = re.compile(
            f"{re.escape(prefix + alias)}(_.*)?{re.escape(extension)}", re.DOTALL
        )
        if matches := list(filter(pattern.fullmatch, file_names)):
            return matches
    return []


def scan_text(
    folder: Location, file_names: Iterable[str], **options: str | bool
) -> DataFrame:
    """Read the given files as text, returning `file_name`, `block` (the input split's start offset) and `value`."""
    escaped_paths = [
        (folder / re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)).path for name in file_names
    ]
    # Spark URL-encodes file names but leaves '+' as is, so escape it to avoid decoding it as a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    text_df = folder.spark.read.text(escaped_paths, **options)
    return text_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        "value",
    )

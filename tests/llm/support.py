"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "12 34",
    "\t\x0b\x0c\r x\x00y",
    "É É ǅ İ K",
    "😀" * 30,
    "▁a  b ▁",
    "<s>",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block",
    "copies",
    "doc",
    "dropped",
    "ids",
    "lang_pred",
    "lines",
    "n_lines",
    "page",
    "place",
    "point",
    "quality",
    "rank",
    "rest",
    "row",
    "score",
    "site",
    "size",
    "vector",
    "words",
)

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow|RDD")

_SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "wh", "ed", "st", "ou"],
    "bb": ["sch", "ein", "ü", "keit", "pf", "ge", "ß", "zu"],
    "cc": ["жи", "ны", "ко", "ст", "ра", "ль", "во", "де"],
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def generate_templated_texts(rng: random.Random, count: int) -> list[str]:
    """Build texts from a few shared passages, each with a near-duplicate. Most pairs overlap, but below the threshold."""
    passages = [generate_text(rng, 30) for _ in range(11)]
    texts = [" ".join(rng.sample(passages, 5)) for _ in range(count)]
    return [*texts, *(f"{text} regards" for text in texts)]


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with at most two partitions."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("own")))


def create_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples and add `CLASHING_COLUMNS`."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", "lang", "source")),
        ]
    )
    return with_clashing_columns(table(spark, schema, rows))

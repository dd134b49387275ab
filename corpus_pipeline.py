"""Convert raw documents to token ids for training: language filtering, deduplication, decontamination, tokenisation.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All but the last
preserve their input columns. Documents are identified by `doc_id`; empty tables pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, length, lit, struct

from gradehouse.llm.boilerplate import drop_boilerplate
from gradehouse.llm.decontamination import without_contaminated
from gradehouse.llm.frames import materialise
from gradehouse.llm.jaccard_join import JaccardJoin
from gradehouse.llm.language_id import UNDETERMINED, identify_language, train_identifier
from gradehouse.llm.queries import piece_round_trip, read_table
from gradehouse.operators.joins import broadcast_if_few_rows

MIN_LANGUAGE_SCORE = 0.5


def _nest_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the columns an operator needs and nest the rest in a `rest` struct to avoid name collisions."""
    return docs.select(
        "text", *required_cols, struct("*").withField("text", lit("")).alias("rest")
    )


def _unnest_extra_columns(df: DataFrame) -> DataFrame:
    return df.select(col("rest").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose predicted language scores below `MIN_LANGUAGE_SCORE`.

    The identifier is trained on the labelled documents. If there are none, the input is returned unchanged.
    """
    identifier = train_identifier(docs)
    if not identifier.languages:
        return docs
    predictions = identify_language(
        _nest_extra_columns(docs), identifier, keep=["text", "rest"]
    )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unnest_extra_columns(predictions.filter(is_known_language))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and recompute `n_chars`.

    Documents left with only whitespace are dropped. Unchanged documents are kept, even if null or empty.
    """
    cleaned_docs = drop_boilerplate(
        _nest_extra_columns(docs, "doc_id", "source"), host="source"
    )
    filtered_docs = cleaned_docs.filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    return _unnest_extra_columns(filtered_docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles, keeping the lowest id in each cluster.

    Rows with the same id are reduced to one, and only those rows' texts are sorted to do so. A document with no
    words forms its own cluster, and one with a null id is always kept.
    """
    is_duplicate = bool_or(col("doc_id") != col("component_id")).alias("is_later")
    id_stats = (
        JaccardJoin(docs)
        .groups()
        .groupBy("doc_id")
        .agg(is_duplicate, count("*").alias("n_rows"))
    )
    dup_ids = materialise(id_stats.filter("is_later OR n_rows > 1"))
    dup_rows = docs.join(
        broadcast_if_few_rows(dup_ids.filter("NOT is_later")), "doc_id", "left_semi"
    )
    return docs.join(broadcast_if_few_rows(dup_ids), "doc_id", "left_anti").union(
        dup_rows.dropDuplicates(["doc_id"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text. Each row is evaluated independently."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with digests of the ids and the decoded text."""
    return piece_round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs

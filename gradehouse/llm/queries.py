"""Queries that run each corpus operator on a folder of tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from gradehouse.llm.boilerplate import drop_boilerplate
from gradehouse.llm.decontamination import detect_contamination
from gradehouse.llm.jaccard_join import JaccardJoin
from gradehouse.llm.language_id import identify_language, train_identifier
from gradehouse.llm.language_model import score_texts, train_and_score
from gradehouse.llm.neighbours import find_nearest_neighbours
from gradehouse.llm.personal_data import DETECTORS
from gradehouse.llm.pieces import encode, load_model
from gradehouse.llm.quality import score_quality, train_quality_model
from gradehouse.llm.repeats import RepeatIndex
from gradehouse.llm.sanitisation import TERM_KIND, sanitise

PIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    return find_nearest_neighbours(
        read_table(spark, folder, "embeddings"), col("vec_id") % 100 == 0, k=10
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_language(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing substrings of 50 or more bytes that occur in an earlier document."""
    return (
        RepeatIndex(read_table(spark, folder, "documents"), min_length=50)
        .without_repeats()
        .select(
            "doc_id",
            "n_bytes",
            "n_removed",
            size("spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's unigram and trigram log probabilities with a model trained on a 90% split."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 10)
    model, training_scores = train_and_score(docs.filter(~held_out))
    return training_scores.union(score_texts(docs.filter(held_out), model)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from each document."""
    cleaned = drop_boilerplate(read_table(spark, folder, "documents"), host="source")
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of identifiers and disclosing terms in each document, formatted as `kind:start:end`."""
    kinds = [detector.kind for detector in DETECTORS]

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(size(format_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(concat_ws(",", *map(format_spans, kinds)), 256).alias("base_sha256"),
        concat_ws(",", *map(format_spans, [*kinds, TERM_KIND])).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on an 80% split of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    ).groups()


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """Return each document's token `ids`, their count and digest, and the digest of the decoded text."""
    return encode(docs, load_model(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests from a SentencePiece encode/decode round trip."""
    return piece_round_trip(read_table(spark, folder, "documents")).drop("ids")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matched items."""
    contamination = detect_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )

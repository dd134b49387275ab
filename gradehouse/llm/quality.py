"""Document quality scoring with a linear-chain CRF that labels each line as good or bad.

Labels are only available per document, so each line inherits its document's label during training. The transition
weights are regularised, so lines in the same text can get different labels when their features support it. A
document's score is the length-weighted mean of its lines' probabilities of being good.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from gradehouse.llm.arrays import flatten_to_bytes, lengths_to_offsets
from gradehouse.llm.batches import with_computed_columns
from gradehouse.llm.chain_crf import ChainCrf, SequenceBatch, train_crf
from gradehouse.llm.line_features import extract_line_features

SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 32
BAD, GOOD = 0, 1

_EMISSION_PENALTY = 1e-4
_TRANSITION_PENALTY = 1e-2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
    steps: int = 120,
) -> ChainCrf:
    """Train a CRF on up to `sample_documents` labelled documents, using up to `sample_lines` middle lines of each.

    `labels` has columns `doc_id` and `quality` (1 for good, 0 for bad). Other values are ignored, and a document with
    multiple labels gets the lowest. With no labelled documents, the model scores everything 0.5.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(BAD, GOOD))
        .join(docs, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_documents)
    )

    def featurise_middle_lines(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        lines = extract_line_features(texts)
        counts = np.minimum(lines.counts, sample_lines)
        starts = lengths_to_offsets(lines.counts)[:-1] + (lines.counts - counts) // 2
        return counts, [
            lines.features[start : start + count].tobytes()
            for start, count in zip(starts, counts)
        ]

    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    featurised = with_computed_columns(
        labelled,
        featurise_middle_lines,
        "lines int, features binary",
        ["doc_id", "quality"],
    )
    sample = featurised.orderBy("doc_id", "features").limit(sample_documents).toArrow()
    line_counts = sample["lines"].to_numpy()
    num_features = extract_line_features(pa.array([""])).features.shape[1]
    features = (
        flatten_to_bytes(sample["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, num_features)
        .astype(float)
    )
    line_labels = np.repeat(sample["quality"].to_numpy(), line_counts)
    return train_crf(
        features,
        line_labels,
        line_counts,
        2,
        _EMISSION_PENALTY,
        _TRANSITION_PENALTY,
        steps,
    )


def score_quality(
    docs: DataFrame, model: ChainCrf, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each input row, returning the `keep` columns, a `score` from 0 (bad) to 1 (good) and its `line_scores`.

    Scores depend only on the text, so duplicate rows score the same. Null or empty text is scored as one empty line.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        lines = extract_line_features(texts)
        line_scores = model.marginals(lines.features, SequenceBatch(lines.counts))[
            :, GOOD
        ]
        offsets = lengths_to_offsets(lines.counts)
        doc_scores = np.minimum(
            np.add.reduceat(line_scores * lines.shares, offsets[:-1]), 1.0
        )
        return doc_scores, pa.ListArray.from_arrays(offsets, line_scores)

    return with_computed_columns(
        docs, score_batch, "score double, line_scores array<double>", keep
    )

"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. At inference it classifies every byte, and the probabilities are
mean-pooled per document. Texts are split into overlapping segments and processed in batches, so one long text has
the same per-byte throughput as many short ones and needs no more memory.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from gradehouse.llm.arrays import flatten_to_bytes, segment_ids, segment_positions
from gradehouse.llm.batches import with_computed_columns
from gradehouse.llm.frames import balanced_sample
from gradehouse.llm.gru import PADDING, BidirectionalGru
from gradehouse.llm.optimiser import minimise

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 16_000

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARACTERS = 256
_TRAINING_BYTES = 40
_TRAINING_SEQUENCES = 128
_LEARNING_RATE = 0.04
# Bytes classified per segment. A margin is also read on both sides to warm up the hidden states.
_SEGMENT_BYTES = 384
_MARGIN_BYTES = 12
_SEGMENTS_PER_BATCH = 768


def _gather_padded_bytes(
    data: np.ndarray, indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Gather the bytes at `indices`, of shape (time, sequence), padding positions outside each sequence's text."""
    return np.where(
        (indices >= starts) & (indices < ends),
        data.take(indices, mode="clip"),
        np.intp(PADDING),
    )


class LanguageIdentifier(NamedTuple):
    """A trained network and the language code for each of its class labels."""

    languages: list[str]
    network: BidirectionalGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) matrix of probabilities averaged over each text's bytes; 0 for empty texts."""
        data, offsets = flatten_to_bytes(texts)
        sizes = np.diff(offsets)
        segment_counts = -(-sizes // _SEGMENT_BYTES)
        text_ids = segment_ids(segment_counts)
        starts = offsets[text_ids] + _SEGMENT_BYTES * segment_positions(segment_counts)
        lengths = np.minimum(offsets[text_ids + 1] - starts, _SEGMENT_BYTES)

        prob_sums = np.zeros((len(sizes), len(self.languages)))
        length_order = np.argsort(lengths, kind="stable")
        for batch_start in range(0, len(length_order), _SEGMENTS_PER_BATCH):
            batch = length_order[batch_start : batch_start + _SEGMENTS_PER_BATCH]
            steps = np.arange(-_MARGIN_BYTES, lengths[batch[-1]] + _MARGIN_BYTES)[
                :, None
            ]
            inputs = _gather_padded_bytes(
                data,
                starts[batch] + steps,
                offsets[text_ids[batch]],
                offsets[text_ids[batch] + 1],
            )
            byte_probs = self.network.label_positions(inputs)
            byte_probs *= ((steps >= 0) & (steps < lengths[batch]))[:, None]
            np.add.at(prob_sums, text_ids[batch], byte_probs.sum(axis=0).T)
        return np.minimum(prob_sums / np.maximum(sizes, 1)[:, None], 1.0)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = self.probabilities(texts)
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, probs.max(axis=1), 0.0
        )


def _sample_training_data(labelled_df: DataFrame, sample_documents: int) -> pa.Table:
    """Collect one excerpt from each of at most `sample_documents` documents, balanced across languages."""
    sample_df = balanced_sample(
        labelled_df.select("doc_id", "lang", "text"), "lang", sample_documents
    )
    num_offsets = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0)) + 1
    excerpt = substring(
        "text", pmod(xxhash64("text"), num_offsets).cast("int") + 1, _EXCERPT_CHARACTERS
    )
    return (
        sample_df.filter(col("text").rlike(_LETTER_PATTERN))
        .select("draw", "lang", excerpt.alias("excerpt"))
        .orderBy("draw", "lang", "excerpt")
        .limit(sample_documents)
        .toArrow()
    )


def train_identifier(
    labelled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    hidden_size: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on excerpts from at most `sample_documents` rows with columns `doc_id`, `text` and `lang`.

    `hidden_size` is the hidden state size per direction. Rows with a null language or no letters are ignored;
    if no rows remain, the identifier's language list is empty.
    """
    sample = _sample_training_data(labelled_df, sample_documents)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_to_bytes(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(seed)
    network = BidirectionalGru.initial(hidden_size, len(languages), rng)

    def compute_minibatch_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(labels), size=_TRAINING_SEQUENCES)
        starts, ends = offsets[batch], offsets[batch + 1]
        window_starts = rng.integers(
            starts, np.maximum(ends - _TRAINING_BYTES, starts), endpoint=True
        )
        indices = window_starts + np.arange(_TRAINING_BYTES)[:, None]
        return network.gradients(
            _gather_padded_bytes(data, indices, starts, ends), labels[batch]
        )

    if len(languages) > 1:
        minimise(
            network.parameters(), compute_minibatch_gradients, steps, _LEARNING_RATE
        )
    return LanguageIdentifier(languages.tolist(), network)


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, the predicted language `lang_pred` and its probability `score` for each input row.

    Predictions depend only on the text, so duplicate rows get the same result; ties go to the lowest language code.
    Null texts and texts without letters get `und` with score 0, as do all texts if the identifier has no languages.
    """
    return with_computed_columns(
        docs, identifier.predict, "lang_pred string, score double", keep
    )

"""An interpolated trigram language model over a corpus's full vocabulary, stored in sharded Elias-Fano tries.

    P(w | h) = (c(h w) + s(h) P(w | shorter h)) / (c(h) + s(h))        P(w) = (c(w) + 0.1) / (N + 0.1 (V + 1))

This is Witten-Bell smoothing with the number of a context's continuations estimated by Heaps' law,
s(h) = smoothing * c(h) ** 0.75. The tries store each n-gram's discounted probability c(h w) / (c(h) + s(h)) and each
context's back-off weight, quantised to one byte. No n-grams are pruned.

N-grams are sharded by their first two words to avoid skew from frequent words. The model is never broadcast: each
text block's distinct trigrams are shuffled to their shards, and each task memory-maps only its own shard's trie.
"""

import json
import math
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from gradehouse.llm.arrays import (
    KeyGroups,
    downcast_integers,
    lengths_to_offsets,
    segment_ids,
    splitmix64,
)
from gradehouse.llm.blocks import (
    BLOCK_BYTES,
    PACK_SCHEMA,
    Block,
    compute_bucket_responses,
    bucket_count,
    partition_into_buckets,
    map_blocks,
    reduce_buckets,
    write_blocks,
    join_responses,
)
from gradehouse.llm.frames import materialise, collect_sum
from gradehouse.llm.ngram_trie import (
    MISSING,
    Level,
    NgramTrie,
    Prefixes,
    distinct_prefixes,
)
from gradehouse.llm.vocabulary import (
    BETWEEN_TEXTS,
    END,
    Vocabulary,
    build_vocabulary,
    with_word_ids,
)
from gradehouse.llm.words import WORD_PARTS, word_parts
from gradehouse.storage.files import Location
from gradehouse.storage.scratch import scratch_folder, transient_folder

SMOOTHING = 6.0
UNIGRAM_PSEUDOCOUNT = 0.1

_HEAPS_EXPONENT = 0.75
_METADATA_FILE = "model.json"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)
_BLOCKS_PER_VOCABULARY_SHARD = 8
_EMPTY_INT_ARRAY = np.zeros(0, np.int64)

# Code k encodes the probability 2 ** (-k / 6), for a quantisation error within 6%. The last code encodes zero.
_CODES_PER_HALVING = 6
_ZERO_PROBABILITY_CODE = 255
_DEQUANTISATION_TABLE = np.append(
    2.0 ** (-np.arange(_ZERO_PROBABILITY_CODE) / _CODES_PER_HALVING), 0.0
)


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    neg_log2_probs = np.log(probabilities, dtype=np.float32) / -math.log(2)
    return np.clip(
        np.rint(neg_log2_probs * _CODES_PER_HALVING), 0, _ZERO_PROBABILITY_CODE - 1
    ).astype(np.uint8)


class _BlockTrigrams:
    """A block's token stream and its distinct trigrams, ordered by shard.

    Each text is encoded as END, its words, END, with BETWEEN_TEXTS on both sides. This makes END the context of the
    first word, and makes every bigram of a text the prefix of a trigram, which is where its statistics are stored.
    """

    def __init__(self, block: Block, model: "LanguageModel"):
        (self.lengths, codes), (ids, counts) = block["codes"], block["entries"]
        self.ids = downcast_integers(np.concatenate([[BETWEEN_TEXTS, END], ids]))
        self.counts = np.concatenate([[model.texts, model.texts], counts])
        self.gaps = lengths_to_offsets(self.lengths + 3)
        self.stream = np.full(self.gaps[-1] + 1, END)
        self.stream[self.gaps] = BETWEEN_TEXTS
        self.stream[np.arange(len(codes)) + 3 * segment_ids(self.lengths) + 2] = (
            codes + 2
        )

        # Words are indices into `ids`. A trigram key packs its leading bigram's rank in shard order and its last word.
        self._bits = bits = len(self.ids).bit_length()
        bigrams = KeyGroups(self.stream[:-2] << bits | self.stream[1:-1])
        hashes = splitmix64(self.ids).astype(np.uint32)
        self._shards = downcast_integers(
            (hashes[bigrams.keys >> bits] * 31 + hashes[self._last(bigrams.keys)])
            % model.shards
        )
        self._pairs, self._by_shard = bigrams.keys, np.argsort(
            self._shards, kind="stable"
        )
        bigram_ranks = np.empty(len(self._pairs), np.int32)
        bigram_ranks[self._by_shard] = np.arange(len(self._pairs), dtype=np.int32)
        self.groups = KeyGroups(
            bigrams.spread(bigram_ranks).astype(np.int64) << bits | self.stream[2:]
        )

    def _last(self, keys: np.ndarray) -> np.ndarray:
        return keys & ((1 << self._bits) - 1)

    def distinct(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the shard and the three word indices of each distinct trigram in `groups`."""
        bigram_idx = self._by_shard[self.groups.keys >> self._bits]
        prefixes = self._pairs[bigram_idx]
        return self._shards[bigram_idx], [
            prefixes >> self._bits,
            self._last(prefixes),
            self._last(self.groups.keys),
        ]


class LanguageModel(NamedTuple):
    """A trained model. Its `shards` tries are stored in the vocabulary folder; `texts` counts the training texts."""

    vocabulary: Vocabulary
    shards: int
    texts: int
    smoothing: float

    @property
    def tokens(self) -> int:
        """The training token count N: all words plus one end token per text."""
        return self.vocabulary.occurrences + self.texts

    def _shard_uri(self, shard: int) -> str:
        return f"{self.vocabulary.folder}/trie-{shard:06d}.arrow"

    def _prior(self, context_counts: np.ndarray) -> np.ndarray:
        return self.smoothing * np.exp(
            _HEAPS_EXPONENT * np.log(np.maximum(context_counts, 1), dtype=np.float32)
        )

    def write_shard(self, shard: int, *columns: np.ndarray) -> list[Prefixes]:
        """Aggregate a shard's per-block trigram counts, write its trie and return the trigram prefixes."""
        *word_ids, counts, first_word_counts = columns or [_EMPTY_INT_ARRAY] * 5
        unigrams, bigrams, trigrams = distinct_prefixes(word_ids)
        unigram_counts = unigrams.ngrams.firsts(first_word_counts)
        trigram_counts = trigrams.ngrams.reduced(np.add, counts.astype(np.int64))
        bigram_counts = np.bincount(trigrams.parents, trigram_counts)
        bigram_priors = self._prior(bigram_counts)
        values = {
            "bigram_share": _quantise(
                bigram_counts
                / (unigram_counts + self._prior(unigram_counts))[bigrams.parents]
            ),
            "backoff": _quantise(bigram_priors / (bigram_counts + bigram_priors)),
            "trigram_share": _quantise(
                trigram_counts / (bigram_counts + bigram_priors)[trigrams.parents]
            ),
        }
        NgramTrie(
            [Level.of(level) for level in (unigrams, bigrams, trigrams)], values
        ).write(self._shard_uri(shard))
        return [unigrams, bigrams, trigrams]

    def look_up(self, shard: int, prefixes: Iterable[Prefixes]) -> list[np.ndarray]:
        """Return quantised codes per trigram u v w: discounted P(v | u), back-off of u v, discounted P(w | u v)."""
        trie = NgramTrie.mapped(self._shard_uri(shard))
        _, bigrams, trigrams = trie.find(prefixes)

        def get_codes(
            name: str, default: int, nodes: np.ndarray, query_groups: KeyGroups
        ) -> np.ndarray:
            codes = np.full(len(nodes), default, np.uint8)
            codes[nodes != MISSING] = trie.values[name][nodes[nodes != MISSING]]
            return query_groups.spread(codes)

        return [
            get_codes("bigram_share", _ZERO_PROBABILITY_CODE, *bigrams),
            get_codes("backoff", 0, *bigrams),
            get_codes("trigram_share", _ZERO_PROBABILITY_CODE, *trigrams),
        ]

    def score_block(self, block: Block, *codes: np.ndarray) -> list:
        """Interpolate each token's probability from the shard lookup results and sum the scores per text."""
        ngrams = _BlockTrigrams(block, self)
        discounted_bigram, backoff, discounted_trigram = map(
            _DEQUANTISATION_TABLE.take, map(ngrams.groups.spread, codes)
        )
        vocab_size = self.vocabulary.words + (self.texts > 0)
        p_unigram = (ngrams.counts + UNIGRAM_PSEUDOCOUNT) / (
            self.tokens + UNIGRAM_PSEUDOCOUNT * (vocab_size + 1)
        )
        unigram_backoffs = self._prior(ngrams.counts) / (
            ngrams.counts + self._prior(ngrams.counts)
        )

        # Trigram i ends at token i + 2 of the stream, and trigram i + 1 begins with that token's bigram.
        prev_token = ngrams.stream[1:-2]
        token = ngrams.stream[2:-1]
        p_bigram = (
            discounted_bigram[1:] + unigram_backoffs[prev_token] * p_unigram[token]
        )
        p_trigram = discounted_trigram[:-1] + backoff[:-1] * p_bigram
        bounds = np.stack([ngrams.gaps[:-1], ngrams.gaps[1:] - 2], axis=1).ravel()[:-1]
        terms = (
            (ngrams.counts > 0).astype(np.int64)[token],
            np.log10(p_unigram)[token],
            np.log10(p_trigram),
        )
        return [
            block.doc_ids,
            ngrams.lengths + 1,
            *(np.add.reduceat(term, bounds)[::2] for term in terms),
        ]


def _partition_trigrams(
    model: LanguageModel, with_counts: bool, block: Block
) -> list[list]:
    """Partition a block's distinct trigrams by shard, adding trigram and first-word counts if `with_counts` is set."""
    ngrams = _BlockTrigrams(block, model)
    shards, words = ngrams.distinct()
    counts = (
        [
            downcast_integers(ngrams.groups.sizes),
            downcast_integers(ngrams.counts)[words[0]],
        ]
        if with_counts
        else []
    )
    return partition_into_buckets(
        block, shards, *(ngrams.ids[word] for word in words), *counts
    )


def _init_model_with_vocabulary(
    docs: DataFrame, folder: str | None, smoothing: float, block_bytes: int
) -> tuple[LanguageModel, DataFrame]:
    """Build the vocabulary and return a model with no tries written yet, along with the stored training blocks."""
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "language-model")
    if (Location(spark, folder) / _METADATA_FILE).exists():
        raise FileExistsError(f"{folder} already holds a model")
    with transient_folder(spark, "words") as temp_folder:
        word_blocks = write_blocks(
            docs.select("doc_id", "text"),
            word_parts,
            WORD_PARTS,
            temp_folder,
            block_bytes,
        )
        num_shards = bucket_count(word_blocks, block_bytes)
        vocabulary = build_vocabulary(
            word_blocks, folder, num_shards // _BLOCKS_PER_VOCABULARY_SHARD + 1
        )
        model = LanguageModel(
            vocabulary, num_shards, collect_sum(word_blocks, size("doc_ids")), smoothing
        )
        return model, with_word_ids(word_blocks, vocabulary)


def _finalise_model(
    model: LanguageModel, counts_df: DataFrame, shards_df: DataFrame
) -> None:
    """Write the tries for the given shards, then the metadata file that marks the model as complete."""

    def write_trie(shard: int, *columns: np.ndarray) -> list[int]:
        return [len(model.write_shard(shard, *columns))]

    reduce_buckets(counts_df, shards_df, write_trie, "levels int").write.format(
        "noop"
    ).mode("append").save()
    metadata = json.dumps(model._asdict() | {"vocabulary": model.vocabulary._asdict()})
    (
        Location(shards_df.sparkSession, model.vocabulary.folder) / _METADATA_FILE
    ).create_text(metadata)


def train_model(
    docs: DataFrame,
    folder: str | None = None,
    smoothing: float = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Train on every word of every row, including duplicate rows, and write the model to a new `folder`.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended; null texts are treated as
    empty. The folder must be accessible to pyarrow from all executors, and defaults to shared scratch space.
    """
    model, blocks = _init_model_with_vocabulary(docs, folder, smoothing, block_bytes)
    counts_df = map_blocks(
        blocks, partial(_partition_trigrams, model, True), PACK_SCHEMA
    )
    _finalise_model(model, counts_df, docs.sparkSession.range(model.shards))
    return model


def train_and_score(
    docs: DataFrame,
    folder: str | None = None,
    smoothing: float = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[LanguageModel, DataFrame]:
    """Combine `train_model` and `score_texts` on the same rows, shuffling the trigrams to the shards only once."""
    model, blocks = _init_model_with_vocabulary(docs, folder, smoothing, block_bytes)

    def write_and_look_up(shard: int, *columns: np.ndarray) -> list[np.ndarray]:
        return model.look_up(shard, model.write_shard(shard, *columns))

    responses = materialise(
        compute_bucket_responses(
            map_blocks(blocks, partial(_partition_trigrams, model, True), PACK_SCHEMA),
            write_and_look_up,
        )
    )
    _finalise_model(
        model,
        responses.limit(0),
        docs.sparkSession.range(model.shards).subtract(responses.select("bucket")),
    )
    return model, join_responses(blocks, responses, model.score_block, _SCORES_SCHEMA)


def open_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `train_model` wrote to `folder`."""
    metadata = json.loads((Location(spark, folder) / _METADATA_FILE).read_text())
    vocabulary = Vocabulary(**metadata["vocabulary"] | {"folder": folder})
    return LanguageModel(
        vocabulary, metadata["shards"], metadata["texts"], metadata["smoothing"]
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and the log10 probabilities `unigram_score` and `score` for each row.

    A null or empty text is scored as one end token. Out-of-vocabulary words map to a single unknown token, which has
    probability 1 in a model trained on an empty corpus. Null ids and duplicate rows are preserved.
    """
    with transient_folder(docs.sparkSession, "words") as temp_folder:
        word_blocks = write_blocks(
            docs.select("doc_id", "text"),
            word_parts,
            WORD_PARTS,
            temp_folder,
            block_bytes,
        )
        blocks = with_word_ids(word_blocks, model.vocabulary)

    def look_up(shard: int, *trigrams: np.ndarray) -> list[np.ndarray]:
        return model.look_up(shard, distinct_prefixes(trigrams))

    responses = compute_bucket_responses(
        map_blocks(blocks, partial(_partition_trigrams, model, False), PACK_SCHEMA),
        look_up,
    )
    return join_responses(blocks, responses, model.score_block, _SCORES_SCHEMA)

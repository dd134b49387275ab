"""Training corpus vocabulary with word ids and exact counts, stored in memory-mapped shards."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.blocks import (
    PACK_SCHEMA,
    Block,
    compute_bucket_responses,
    block_schema,
    partition_into_buckets,
    map_blocks,
    reduce_buckets,
    join_responses,
)
from gradehouse.llm.frames import materialise_bucketed
from gradehouse.llm.mapped_files import memory_map_arrays, write_arrays
from gradehouse.llm.words import hash_words

BETWEEN_TEXTS, END, UNKNOWN, FIRST_WORD = range(4)

_EMPTY_WORDS = pa.array([], pa.large_binary())
_EMPTY_COUNTS = np.zeros(0, np.int64)


class Vocabulary(NamedTuple):
    """Location of the vocabulary shards, with the number of distinct `words` and their total `occurrences`."""

    folder: str
    shards: int
    words: int = 0
    occurrences: int = 0

    def shard_uri(self, shard: int) -> str:
        return f"{self.folder}/words-{shard:06d}.arrow"

    def look_up(self, shard: int, words: pa.Array) -> list[np.ndarray]:
        """Return each word's id and count, or UNKNOWN and 0 if the word is not in the shard."""
        shard_arrays = memory_map_arrays(self.shard_uri(shard))
        ranks = (
            pc.index_in(words, shard_arrays["words"])
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        ids = np.where(ranks >= 0, FIRST_WORD + ranks * self.shards + shard, UNKNOWN)
        return [ids, np.append(shard_arrays["counts"].to_numpy(), 0)[ranks]]


def build_vocabulary(word_blocks_df: DataFrame, folder: str, shards: int) -> Vocabulary:
    """Count the words in all blocks and write the shards. Within a shard, more frequent words get smaller ids."""
    vocabulary = Vocabulary(folder, shards)

    def count_words(block: Block) -> list[list]:
        [words], (_, codes) = block["words"], block["codes"]
        return partition_into_buckets(
            block,
            hash_words(words) % shards,
            words,
            np.bincount(codes).astype(np.uint32),
        )

    def write_shard(
        shard: int, words: pa.Array = _EMPTY_WORDS, counts: np.ndarray = _EMPTY_COUNTS
    ) -> tuple[int, int]:
        grouped = pa.table({"word": words, "n": counts.astype(np.int64)}).group_by(
            "word", use_threads=False
        )
        ranked = grouped.aggregate([("n", "sum")]).sort_by(
            [("n_sum", "descending"), ("word", "ascending")]
        )
        arrays = {
            "words": ranked["word"].combine_chunks(),
            "counts": ranked["n_sum"].to_numpy(),
        }
        write_arrays(vocabulary.shard_uri(shard), arrays)
        return len(ranked), int(counts.sum())

    shard_ids_df = word_blocks_df.sparkSession.range(shards, numPartitions=1)
    shard_stats_df = reduce_buckets(
        map_blocks(word_blocks_df, count_words, PACK_SCHEMA),
        shard_ids_df,
        write_shard,
        "words long, occurrences long",
    )
    return Vocabulary(
        folder,
        shards,
        *shard_stats_df.agg(F.sum("words"), F.sum("occurrences")).first(),
    )


def with_word_ids(word_blocks_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialise the blocks, replacing the `words` dictionary with `entries`: its word ids and training counts."""

    def build_lookup_requests(block: Block) -> list[list]:
        [words] = block["words"]
        return partition_into_buckets(
            block, hash_words(words) % vocabulary.shards, words
        )

    def replace_words(block: Block, ids: np.ndarray, counts: np.ndarray) -> list[list]:
        return block.rewritten({"codes": block["codes"], "entries": [ids, counts]})

    responses_df = compute_bucket_responses(
        map_blocks(word_blocks_df.drop("codes"), build_lookup_requests, PACK_SCHEMA),
        vocabulary.look_up,
    )
    blocks_df = join_responses(
        word_blocks_df.drop("words"),
        responses_df,
        replace_words,
        block_schema(["codes", "entries"]),
    )
    return materialise_bucketed(blocks_df, "block", 2 * word_blocks_df.count() + 1)

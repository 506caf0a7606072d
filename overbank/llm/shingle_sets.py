"""Build each document's set of word shingles, ordered by ascending document frequency in the corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from overbank.llm.text_blocks import (
    TextBlocks,
    process_shard_requests,
    tokenize_block,
    build_block_responses,
    build_shard_requests,
    flatten_column,
)
from overbank.llm.word_windows import Windows, group_into_lists

_SETS_SCHEMA = """
    doc_id bigint, id bigint, version bigint, size bigint, sum_high bigint, sum_low bigint,
    prefix_length bigint, shingles array<bigint>, frequencies array<int>"""


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's set size, two identifying checksums, and shingles sorted by frequency and fingerprint.

    Shingles unique to one document would sort first and cannot match, so they are dropped and excluded
    from ``prefix_length``. If they fill the prefix, the set has no matches and its shingle list is empty.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100.")
    blocks = TextBlocks.deal(docs)
    shard_count = blocks.shard_count

    def extract_shingles(block: pa.Table) -> Windows:
        return Windows.of(
            tokenize_block(block, lower=True), shingle_words, whole_if_short=True
        )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles = extract_shingles(block)
        shards = shingles.shards(shard_count)
        return build_shard_requests(
            block,
            codes=(shards, shingles.codes),
            counts=(shards, shingles.text_counts()),
        )

    def build_block_sets(block: pa.Table, totals: pa.Table) -> pa.Table:
        shingles = extract_shingles(block)
        is_first = shingles.first_in_text()
        entry = shingles.entry[is_first]
        row = shingles.row[is_first]
        frequency = flatten_column(totals, "counts")[entry]
        fingerprint = shingles.low.view(np.int64)[entry]
        checksums = np.zeros((2, len(block)), np.int64)
        np.add.at(checksums[0], row, shingles.high.view(np.int64)[entry])
        np.add.at(checksums[1], row, fingerprint)

        set_size = np.bincount(row, minlength=len(block))
        singleton_count = np.bincount(row[frequency == 1], minlength=len(block))
        prefix_length = np.clip(
            set_size * (100 - percent) // 100 + 1 - singleton_count, 0, set_size
        )
        shared_indices = np.flatnonzero((frequency > 1) & (prefix_length[row] > 0))
        shared_indices = shared_indices[
            np.lexsort(
                (
                    fingerprint[shared_indices],
                    frequency[shared_indices],
                    row[shared_indices],
                )
            )
        ]
        columns = {
            "doc_id": block["doc_id"],
            "id": pc.struct_field(block["doc_key"], "id"),
            "version": pc.struct_field(block["doc_key"], "version"),
            "size": set_size,
            "sum_high": checksums[0],
            "sum_low": checksums[1],
            "prefix_length": prefix_length,
            "shingles": group_into_lists(
                row[shared_indices], fingerprint[shared_indices], len(block)
            ),
            "frequencies": group_into_lists(
                row[shared_indices], frequency[shared_indices], len(block)
            ),
        }
        return pa.table(columns)

    counts = blocks.ask(count_block_shingles, "codes array<int>, counts array<int>")
    shingle_sets = blocks.resume(
        process_shard_requests(counts, _sum_shingle_counts, "counts array<int>"),
        build_block_sets,
        _SETS_SCHEMA,
    )
    return shingle_sets.withColumn("doc_key", struct("id", "version")).drop(
        "id", "version"
    )


def _sum_shingle_counts(counts: pa.Table) -> pa.Table:
    """Sum a shard's counts by 32-bit code. Hash collisions can change shingle order, but not which sets match."""
    _, code_index = np.unique(flatten_column(counts, "codes"), return_inverse=True)
    totals = np.minimum(
        np.bincount(code_index, flatten_column(counts, "counts")),
        np.iinfo(np.int32).max,
    )
    return build_block_responses(
        counts, "codes", counts=totals.astype(np.int32)[code_index]
    )

"""Remove passages that already appear in an earlier document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from overbank.llm.count_min import merge_and_estimate_counts
from overbank.llm.documents import MAX_DOC_ID
from overbank.llm.text_blocks import (
    BLOCK_BYTES,
    TextBlocks,
    process_shard_requests,
    tokenize_block,
    message_schema,
    build_block_responses,
    build_shard_requests,
    flatten_column,
)
from overbank.llm.word_windows import Windows, group_into_lists, lengths_to_offsets

_SKETCH_FIELDS = "cells array<int>, counts array<tinyint>"
_ESTIMATE_FIELDS = "repeated array<boolean>"
_CANDIDATE_FIELDS = "repeated array<boolean>, codes array<int>, lows array<bigint>, first_ids array<bigint>"
_DUPLICATE_FLAG_FIELDS = "seen_before array<boolean>, repeated array<boolean>"
_RESULT_SCHEMA = """
    doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed_spans array<struct<start: int, end: int>>"""


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window_size`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and always compared exactly as they appear in the input.
    For each row, returns ``doc_id``, the remaining words joined by spaces as ``text``, ``n_words``,
    ``n_removed`` and ``removed_spans``: word ranges from ``start`` to ``end`` (exclusive).

    The first pass builds a sparse count-min sketch of the windows in each block of documents. The
    sketches are merged per shard, so their width scales with the corpus and nothing is broadcast.
    The second pass groups only the windows estimated to be in at least two documents, by 96 bits
    of fingerprint within their shard. The sketch never underestimates, so no duplicate is missed.

    Null and empty texts have no words, and texts shorter than a window keep every word. Long texts
    are not truncated. Duplicates within a document, or between rows that share an id, are kept.
    Rows with a null id sort last. Empty input returns no rows. Other columns are ignored.
    """
    blocks = TextBlocks.deal(docs, block_bytes)
    shard_count = blocks.shard_count

    def build_sketch(block: pa.Table) -> pa.Table:
        windows = Windows.of(tokenize_block(block), window_size)
        shards = windows.shards(shard_count)
        counts = np.minimum(windows.text_counts(), 2).astype(np.int8)
        return build_shard_requests(
            block, cells=(shards, windows.codes), counts=(shards, counts)
        )

    def select_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        windows = Windows.of(tokenize_block(block), window_size)
        shards = windows.shards(shard_count)
        is_candidate = flatten_column(estimates, "repeated")
        return build_shard_requests(
            block,
            repeated=(shards, is_candidate),
            codes=(shards[is_candidate], windows.codes[is_candidate]),
            lows=(shards[is_candidate], windows.low[is_candidate].view(np.int64)),
            first_ids=(
                shards[is_candidate],
                _get_min_doc_ids(block, windows)[is_candidate],
            ),
        )

    def remove_duplicates(block: pa.Table, duplicate_flags: pa.Table) -> pa.Table:
        words = tokenize_block(block)
        windows = Windows.of(words, window_size)
        seen_before = np.zeros(len(windows.high), bool)
        seen_before[flatten_column(duplicate_flags, "repeated")] = flatten_column(
            duplicate_flags, "seen_before"
        )
        seen_in_block = (
            _get_doc_ids(block)[windows.row]
            > _get_min_doc_ids(block, windows)[windows.entry]
        )
        return _remove_windows(
            block,
            words,
            windows.start[seen_before[windows.entry] | seen_in_block],
            window_size,
        )

    estimates = process_shard_requests(
        blocks.ask(build_sketch, _SKETCH_FIELDS), _estimate_duplicates, _ESTIMATE_FIELDS
    )
    candidates = blocks.resume(
        estimates, select_candidates, message_schema(_CANDIDATE_FIELDS)
    )
    return blocks.resume(
        process_shard_requests(candidates, _verify_duplicates, _DUPLICATE_FLAG_FIELDS),
        remove_duplicates,
        _RESULT_SCHEMA,
    )


def _estimate_duplicates(sketches: pa.Table) -> pa.Table:
    estimates = merge_and_estimate_counts(
        flatten_column(sketches, "cells"), flatten_column(sketches, "counts")
    )
    return build_block_responses(sketches, "cells", repeated=estimates >= 2)


def _verify_duplicates(suspects: pa.Table) -> pa.Table:
    """Flag each candidate window that also appears in another block, in a document with a smaller id."""
    codes, lows, first_ids = (
        flatten_column(suspects, name) for name in ("codes", "lows", "first_ids")
    )
    _, low_rank = np.unique(lows, return_inverse=True)
    group_keys, group_index = np.unique(
        low_rank << 32 | codes.view(np.uint32), return_inverse=True
    )
    min_doc_ids = np.full(len(group_keys), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_index, first_ids)
    duplicate_flags = build_block_responses(
        suspects, "codes", seen_before=min_doc_ids[group_index] < first_ids
    )
    return duplicate_flags.append_column("repeated", suspects["repeated"])


def _get_doc_ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


def _get_min_doc_ids(block: pa.Table, windows: Windows) -> np.ndarray:
    """For each window, return the smallest id among the block's documents that contain it."""
    min_doc_ids = np.full(len(windows.high), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, windows.entry, _get_doc_ids(block)[windows.row])
    return min_doc_ids


def _remove_windows(
    block: pa.Table, words: pa.ListArray, starts: np.ndarray, window_size: int
) -> pa.Table:
    offsets = words.offsets.to_numpy()
    word_count = len(words.values)
    coverage_deltas = np.bincount(starts, minlength=word_count + 1) - np.bincount(
        starts + window_size, minlength=word_count + 1
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0
    removed_before = lengths_to_offsets(is_removed)[offsets]
    remaining_words = pa.ListArray.from_arrays(
        (offsets - removed_before).astype(np.int32), words.values.filter(~is_removed)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pc.binary_join(remaining_words, pa.scalar(" ", words.values.type)),
            "n_words": np.diff(offsets).astype(np.int64),
            "n_removed": np.diff(removed_before),
            "removed_spans": _find_marked_spans(is_removed, offsets),
        }
    )


def _find_marked_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each text, return the contiguous word ranges where ``mask`` is true."""
    word_index = np.flatnonzero(mask)
    row = np.searchsorted(offsets, word_index, side="right") - 1
    # Gaps and islands: index minus rank is constant within a run, and adding the row splits runs between texts.
    _, run_starts, lengths = np.unique(
        word_index + row - np.arange(len(word_index)),
        return_index=True,
        return_counts=True,
    )
    start = word_index[run_starts] - offsets[row[run_starts]]
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), (start + lengths).astype(np.int32)], ["start", "end"]
    )
    return group_into_lists(row[run_starts], spans, len(offsets) - 1)

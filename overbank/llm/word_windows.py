"""Executor-side helpers to tokenize a batch of texts and fingerprint their word windows (n-grams)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, group_count: int
) -> pa.ListArray:
    """Group values into ``group_count`` lists. The values must already be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(group_count + 1)).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words on ASCII whitespace. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens.values.filter(is_word)
    )


@dataclass(frozen=True)
class Windows:
    """The distinct word windows in a batch of texts, and all their occurrences.

    Each distinct window is a 128-bit fingerprint in ``high`` and ``low``, sorted by ``high``. Each
    occurrence has a window index (``entry``), a text index (``row``), and the offset of its first
    word in the flattened word array (``start``). Occurrences are sorted by entry, then by start.
    """

    high: np.ndarray
    low: np.ndarray
    entry: np.ndarray
    row: np.ndarray
    start: np.ndarray

    @classmethod
    def of(
        cls, words: pa.ListArray, window_size: int, whole_if_short: bool = False
    ) -> "Windows":
        offsets = words.offsets.to_numpy()
        lengths = np.diff(offsets)
        window_counts = np.maximum(
            lengths - window_size + 1, (lengths > 0) & whole_if_short
        )
        # Zero-pad between texts so that no window crosses into the next text.
        padded_offsets = lengths_to_offsets(lengths + window_size)
        word_hashes = np.zeros((2, padded_offsets[-1] + window_size), np.uint64)
        word_hashes[:, concat_ranges(padded_offsets[:-1], lengths)] = _hash_words(
            words.values
        )
        window_hashes = np.zeros((2, padded_offsets[-1]), np.uint64)
        for shift in range(window_size):
            window_hashes += word_hashes[:, shift : shift + padded_offsets[-1]]
            window_hashes *= _HASH_MULTIPLIER
            window_hashes ^= window_hashes >> np.uint64(32)

        high, low = window_hashes.take(
            concat_ranges(padded_offsets[:-1], window_counts), axis=1
        )
        order = np.argsort(high, kind="stable")
        high, low = high[order], low[order]
        is_new = _flag_value_changes(high) | _flag_value_changes(low)
        row = np.repeat(np.arange(len(lengths), dtype=np.int32), window_counts)
        return cls(
            high[is_new],
            low[is_new],
            np.cumsum(is_new) - 1,
            row[order],
            concat_ranges(offsets[:-1], window_counts)[order],
        )

    @property
    def codes(self) -> np.ndarray:
        """A 32-bit code per window, taken from fingerprint bits that are not used for shard assignment."""
        return self.high.astype(np.int32)

    def shards(self, shard_count: int) -> np.ndarray:
        """Return the shard id of each window. The ids are non-decreasing."""
        return (
            (self.high >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)
        ).astype(np.int32)

    def first_in_text(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each window in each text."""
        return _flag_value_changes(self.entry) | _flag_value_changes(self.row)

    def text_counts(self) -> np.ndarray:
        """Count the texts that contain each window (document frequency)."""
        return np.bincount(self.entry[self.first_in_text()]).astype(np.int32)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .take(encoded.indices.to_numpy(), axis=0)
        .T
    )


def _flag_value_changes(values: np.ndarray) -> np.ndarray:
    has_changed = np.ones(len(values), bool)
    has_changed[1:] = values[1:] != values[:-1]
    return has_changed

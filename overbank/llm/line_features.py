"""Executor-side extraction of structural, language-agnostic features for each line in a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from overbank.llm.word_windows import lengths_to_offsets, split_words

_BYTE_CLASSES = {
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "pause": ",;:",
    "stop": ".?",
    "shout": "!",
    "symbol": "#*$%&|<>=^~{}[]\\_",
}
_CLASS = {name: index for index, name in enumerate(_BYTE_CLASSES, 1)}
_CLASS_OF_CHARACTER = {
    character: _CLASS[name]
    for name, members in _BYTE_CLASSES.items()
    for character in members
}
_CLASS_OF_BYTE = np.array(
    [_CLASS_OF_CHARACTER.get(chr(byte), 0) for byte in range(256)], np.uint8
)
_SHORT_WORD_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FEATURE_COUNT = len(_BYTE_CLASSES) + 12


@dataclass(frozen=True)
class Lines:
    """Non-blank lines, each with its source ``row``, line ``number``, length in ``chars`` and ``features``."""

    row: np.ndarray
    number: np.ndarray
    chars: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        trimmed = pc.ascii_trim_whitespace(line_lists.values)
        non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
        offsets = line_lists.offsets.to_numpy()
        row_ids = np.searchsorted(offsets, non_blank_indices, side="right") - 1
        lines = trimmed.take(non_blank_indices)
        features = np.column_stack(
            _character_features(lines) + _word_features(lines, row_ids)
        ).astype(np.float32)
        return cls(
            row_ids,
            non_blank_indices - offsets[row_ids],
            pc.utf8_length(lines).to_numpy(),
            features,
        )


def get_chain_positions(chain_ids: np.ndarray) -> np.ndarray:
    """Return each item's index within its chain. ``chain_ids`` must be sorted."""
    return np.arange(len(chain_ids)) - np.searchsorted(chain_ids, chain_ids)


def add_neighbour_features(features: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next lines, padding with the line's own at text boundaries."""
    index = np.arange(len(row_ids))
    prev_index = np.maximum(index - 1, np.searchsorted(row_ids, row_ids))
    next_index = np.minimum(
        index + 1, np.searchsorted(row_ids, row_ids, side="right") - 1
    )
    return np.hstack(
        [features, features[prev_index], features[next_index]], dtype=np.float64
    )


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    sizes = pc.binary_length(lines).to_numpy()
    offsets = lengths_to_offsets(sizes)
    classes = _CLASS_OF_BYTE[
        np.frombuffer(lines.buffers()[2] or b"", np.uint8, offsets[-1])
    ]
    ratios = [
        np.add.reduceat(classes == index, offsets[:-1], dtype=np.int32) / sizes
        for index in _CLASS.values()
    ]
    starts_sentence = classes[offsets[:-1]] == _CLASS["upper"]
    ends_sentence = classes[offsets[1:] - 1] == _CLASS["stop"]
    return [*ratios, starts_sentence, ends_sentence]


def _word_features(lines: pa.Array, row_ids: np.ndarray) -> list[np.ndarray]:
    words = split_words(lines)
    starts = words.offsets.to_numpy()[:-1]
    word_counts = np.diff(words.offsets.to_numpy())
    line_ids = np.repeat(np.arange(len(lines)), word_counts)
    word_lengths = pc.binary_length(words.values).to_numpy()
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    positions = np.arange(len(word_ids)) - starts[line_ids]
    lag1_ids, lag2_ids = (
        np.where(positions >= lag, np.roll(word_ids, lag), -1) for lag in (1, 2)
    )
    words_in_text = np.bincount(row_ids, word_counts)[row_ids]

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, dtype=np.int64) / word_counts

    return [
        np.log(word_counts),
        1 / word_counts,
        np.log(mean_per_line(word_lengths)),
        mean_per_line(word_lengths == 1),
        mean_per_line((word_lengths > 1) & (word_lengths <= _SHORT_WORD_BYTES)),
        mean_per_line(word_ids == lag1_ids),
        mean_per_line(_flag_duplicates(line_ids, word_ids)),
        mean_per_line(
            _flag_duplicates(row_ids[line_ids], word_ids, lag1_ids, lag2_ids)
            & (positions >= 2)
        ),
        _flag_duplicates(row_ids, lines.dictionary_encode().indices.to_numpy()),
        1 / np.sqrt(words_in_text),
    ]


def _flag_duplicates(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the items that match an earlier item in all columns."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = (key + column.astype(np.uint64)) * _HASH_MULTIPLIER
        key ^= key >> np.uint64(32)
    # Dictionary codes are assigned in order of first appearance, so a new value's code exceeds all earlier ones.
    codes = pa.array(key).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0

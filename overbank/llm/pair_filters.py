"""Executor-side filtering and verification of candidate pairs among a bounded number of shingle sets.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from overbank.llm.text_blocks import flatten_column
from overbank.llm.word_windows import lengths_to_offsets, concat_ranges

_SUFFIX_PARTS = 4


class Tile:
    """An index over the sets of one or two cells. Stores each set's ``size`` and its shared shingles, rarest first."""

    def __init__(self, sets: pa.Table, percent: int):
        self.percent = percent
        self.size = sets["size"].to_numpy()
        self.cell = sets["cell"].to_numpy()
        self.is_one_cell = sets["low_cell"][0] == sets["high_cell"][0]
        self.history = [
            sets[name].to_numpy()
            for name in ("known", "old_cell", "anchor")
            if name in sets.column_names
        ]
        lengths = pc.list_value_length(sets["shingles"]).to_numpy()
        self.start = lengths_to_offsets(lengths)[:-1]
        self.end = lengths_to_offsets(lengths)[1:]
        self.owner = np.repeat(np.arange(len(sets)), lengths)

        _, first_indices, shingle_ids = np.unique(
            flatten_column(sets, "shingles"), return_index=True, return_inverse=True
        )
        frequency_order = np.argsort(
            flatten_column(sets, "frequencies")[first_indices], kind="stable"
        )
        self.rank = np.argsort(frequency_order)[shingle_ids]
        self.rank_count = len(first_indices)
        self.sorted_keys = self.owner * self.rank_count + self.rank

        self.prefix_length = sets["prefix_length"].to_numpy()
        prefix_indices = concat_ranges(self.start, self.prefix_length)
        self.postings = prefix_indices[
            np.argsort(self.rank[prefix_indices], kind="stable")
        ]
        self.posting_ranks = self.rank[self.postings]

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe set with its matching sets and their overlap sizes. Each pair is evaluated once."""
        for probe in np.flatnonzero(self.cell == self.cell.min()):
            candidates, prefix_overlap, probe_pos, candidate_pos = self._prefix_matches(
                probe
            )
            probe_size = self.size[probe]
            candidate_sizes = self.size[candidates]
            min_overlap = -(
                -self.percent * (probe_size + candidate_sizes) // (100 + self.percent)
            )

            mask = 100 * np.minimum(
                probe_size, candidate_sizes
            ) >= self.percent * np.maximum(probe_size, candidate_sizes)
            mask &= (
                prefix_overlap
                + np.minimum(
                    self.end[probe] - probe_pos, self.end[candidates] - candidate_pos
                )
                >= min_overlap
            )
            upper_bound = prefix_overlap[mask] + self._suffix_bound(
                probe, candidates[mask], probe_pos[mask], candidate_pos[mask]
            )
            mask[mask] = upper_bound >= min_overlap[mask]
            overlap = prefix_overlap[mask] + self._suffix_overlap(
                probe, candidates[mask], candidate_pos[mask]
            )
            is_match = overlap >= min_overlap[mask]
            if is_match.any():
                yield probe, candidates[mask][is_match], overlap[is_match]

    def _prefix_matches(self, probe: int) -> tuple[np.ndarray, ...]:
        """Return the probe's candidates, their prefix overlaps, and both sides' positions after the last match."""
        prefix_indices = self.start[probe] + np.arange(self.prefix_length[probe])
        starts = np.searchsorted(self.posting_ranks, self.rank[prefix_indices])
        counts = (
            np.searchsorted(self.posting_ranks, self.rank[prefix_indices], side="right")
            - starts
        )
        hits = self.postings[concat_ranges(starts, counts)]
        overlap = np.bincount(self.owner[hits], minlength=len(self.size))
        last_hit = np.zeros(len(self.size), np.int64)
        np.maximum.at(last_hit, self.owner[hits], hits)

        candidates = np.flatnonzero(overlap)
        candidates = candidates[
            (
                candidates < probe
                if self.is_one_cell
                else self.cell[candidates] != self.cell[probe]
            )
        ]
        candidates = candidates[~self._is_settled(probe, candidates)]
        return (
            candidates,
            overlap[candidates],
            self._seek(probe, self.rank[last_hit[candidates]]) + 1,
            last_hit[candidates] + 1,
        )

    def _is_settled(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that an earlier pass already compared or assigned to the same cluster."""
        if not self.history:
            return np.zeros(len(candidates), bool)
        cluster, cell, anchor = self.history
        was_compared = (
            (cell[candidates] == cell[probe])
            | (cell[candidates] == anchor[probe])
            | (anchor[candidates] == cell[probe])
        )
        return was_compared | (cluster[candidates] == cluster[probe])

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the suffix overlap: split both suffixes at the same pivots and sum each part's shorter side."""
        length = self.end[probe] - self.start[probe]
        pivots = self.rank[
            self.start[probe] + length * np.arange(1, _SUFFIX_PARTS) // _SUFFIX_PARTS
        ]
        pivots = np.array([0, *pivots, self.rank_count])
        probe_part_sizes = np.diff(
            np.maximum(self._seek(probe, pivots), probe_pos[:, None])
        )
        candidate_part_sizes = np.diff(
            np.maximum(self._seek(candidates[:, None], pivots), candidate_pos[:, None])
        )
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _suffix_overlap(
        self, probe: int, candidates: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        in_probe = np.zeros(self.rank_count, bool)
        in_probe[self.rank[self.start[probe] : self.end[probe]]] = True
        lengths = self.end[candidates] - candidate_pos
        return np.diff(
            lengths_to_offsets(
                in_probe[self.rank[concat_ranges(candidate_pos, lengths)]]
            )[lengths_to_offsets(lengths)]
        )

    def _seek(self, set_indices: int | np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the position of each set's first shingle at or above the given rank."""
        return np.searchsorted(self.sorted_keys, set_indices * self.rank_count + ranks)

"""Executor-side merging of per-partition sketches for one shard of a count-min sketch."""

import numpy as np

_DEPTH = 3
_CELL_BITS = 4
_LINE_BITS = 19


def merge_and_estimate_counts(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse sketches and estimate each entry's total count. Counts are never underestimated.

    The sketch has three rows of 2**23 counters, grouped into lines of 16. Each sparse entry is a 32-bit
    value encoding a line index and one cell offset per row, paired with the count to add to those cells.
    """
    cells = cells.astype(np.uint32)
    counts = counts.astype(np.uint32)
    line_offsets = cells >> (32 - _LINE_BITS) << _CELL_BITS
    estimates = np.full(len(cells), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_DEPTH):
        counter_indices = line_offsets | (
            cells >> (row * _CELL_BITS) & (2**_CELL_BITS - 1)
        )
        counters = np.zeros(2 ** (_LINE_BITS + _CELL_BITS), np.uint32)
        np.add.at(counters, counter_indices, counts)
        np.minimum(estimates, counters[counter_indices], out=estimates)
    return estimates

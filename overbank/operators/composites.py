"""Per-tile mean composites of a layer's scenes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from overbank.functions.numeric import EPSILON
from overbank.functions.tensors import map_rows


def average_scenes(
    tiles: DataFrame,
    group_keys: Sequence[str],
    scale: Callable[..., np.ndarray],
    postprocess: Callable[[np.ndarray], np.ndarray],
    arguments: Sequence[str] = (),
    any_band: bool = False,
) -> DataFrame:
    """Composite tiles by ``group_keys``: apply ``scale``, take the mean, then apply ``postprocess``.

    Each output tile keeps its group's lowest ``scene_id``. Scaled values at or below ``EPSILON`` are
    treated as nodata and excluded from the mean, which is 0 if no values are valid. With ``any_band``,
    a pixel is nodata only if all its bands are. Tiles are streamed into a running sum, so a group
    may have any number of scenes.
    """

    def compute_partial_sums(tile: dict) -> np.ndarray:
        raw = tile["pixels"].reshape(-1, tile["height"] * tile["width"])
        values = scale(raw, *(tile[name].reshape(len(raw), -1) for name in arguments))
        is_valid = values > EPSILON
        if any_band:
            is_valid |= is_valid.any(axis=0)
        return np.vstack([values * is_valid, is_valid], dtype=np.float64)

    def average_groups(sorted_tiles: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(sorted_tiles, itemgetter(*group_keys)):
            first_tile = next(group)
            totals, counts = np.split(
                sum(map(compute_partial_sums, group), compute_partial_sums(first_tile)),
                2,
            )
            mean = (totals / np.maximum(counts, 1)).astype(np.float32)
            yield first_tile | {"pixels": postprocess(mean).astype(np.float32).ravel()}

    sort_keys = [*group_keys, "scene_id"]
    partitioned = (
        tiles.select(*sort_keys, "pixels", *arguments)
        .repartition(*group_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_rows(
        partitioned,
        average_groups,
        f"{tiles.select(*sort_keys).schema.toDDL()}, pixels array<float>",
    )

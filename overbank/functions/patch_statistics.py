"""Per-channel patch statistics, used as features by all patch and graph models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column

from overbank.functions.layers import LAYER_CHANNELS, map_layers

# "std" is the population standard deviation.
STATISTICS = ("mean", "std", "min", "max")

# A feature block is either a single layer or the pixel-wise difference of two layers.
CHANGE_LAYER_PAIRS = {
    "s1_change": ("s1_flood", "s1_pre"),
    "s2_change": ("s2_flood", "s2_pre"),
}
ALL_BLOCKS = (*LAYER_CHANNELS, *CHANGE_LAYER_PAIRS)
RADAR_BLOCKS = ("s1_pre", "s1_flood", "s1_change", "dem")
GRAPH_BLOCKS = (*RADAR_BLOCKS, "s2_pre", "s2_flood", "s2_change")


def count_block_channels(block: str) -> int:
    return LAYER_CHANNELS[_get_block_layers(block)[0]]


def statistic_names(blocks: Sequence[str]) -> list[str]:
    """Return the feature name for each element of ``patch_statistics``, such as ``s1_pre_c0_mean``."""
    return [
        f"{block}_c{channel}_{statistic}"
        for block in blocks
        for statistic in STATISTICS
        for channel in range(count_block_channels(block))
    ]


def patch_statistics(blocks: Sequence[str]) -> Column:
    """Compute one feature array per patch.

    Each block contributes its per-channel means, standard deviations, minima and maxima, in that order.
    Null layers are zero-filled. Only the layers that the blocks need are read.
    """
    layers = list(
        dict.fromkeys(
            ["dem", *(layer for block in blocks for layer in _get_block_layers(block))]
        )
    )

    def compute_statistics(*arrays: np.ndarray) -> np.ndarray:
        tensors = dict(zip(layers, arrays))
        features = []
        for block in blocks:
            base_layer, *layers_to_subtract = _get_block_layers(block)
            values = tensors[base_layer].astype(np.float64)
            for layer in layers_to_subtract:
                values -= tensors[layer]
            features += [getattr(values, statistic)(axis=2) for statistic in STATISTICS]
        return np.hstack(features)

    return map_layers(compute_statistics, layers)


def _get_block_layers(block: str) -> tuple[str, ...]:
    return CHANGE_LAYER_PAIRS.get(block, (block,))

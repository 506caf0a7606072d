"""Layer and channel definitions for patches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_remove, array_size, arrow_udf, lit

from overbank.functions.tensors import to_list_array, to_tensor
from overbank.session import use_small_batches

RADAR_CHANNELS = ("vv", "vh", "vv_minus_vh", "vv_plus_vh")
OPTICAL_BANDS = ("blue", "green", "red", "nir", "swir1", "swir2")
# Each spectral index is the normalized difference of two bands.
SPECTRAL_INDICES = {
    "ndvi": ("nir", "red"),
    "ndwi": ("green", "nir"),
    "mndwi": ("green", "swir1"),
    "ndbi": ("swir1", "nir"),
}
OPTICAL_CHANNELS = (*OPTICAL_BANDS, *SPECTRAL_INDICES)

STAGES = ("pre", "flood", "post")
LAYER_CHANNELS = {
    **{f"s1_{stage}": len(RADAR_CHANNELS) for stage in STAGES},
    **{f"s2_{stage}": len(OPTICAL_CHANNELS) for stage in STAGES},
    "dem": 1,
}
REQUIRED_LAYERS = ("s1_pre", "s1_flood", "dem")
MASK = "flood_mask"

# Side length of a patch in the archive, in pixels.
PATCH_SIZE = 8

_PIXELS_PER_BATCH = 8192


def map_layers(
    func: Callable[..., np.ndarray], layers: Sequence[str], element_type: str = "double"
) -> Column:
    """Apply a NumPy function to the layers' ``[patch, channel, pixel]`` tensors, returning one array per patch.

    Null layers are zero-filled; the first layer must be a required one. Consecutive patches of equal size
    are processed in batches that fit the CPU cache, which is about twice as fast as whole Arrow batches.
    """
    use_small_batches(SparkSession.active())

    @arrow_udf(f"array<{element_type}>")
    def map_layers_udf(*columns: pa.Array) -> pa.Array:
        channels = [LAYER_CHANNELS[layer] for layer in layers]
        pixel_counts = columns[0].value_lengths().to_numpy() // channels[0]
        results = []
        for start, end in _iter_batch_ranges(pixel_counts):
            tensors = (
                to_tensor(col[start:end], count, pixel_counts[start])
                for col, count in zip(columns, channels)
            )
            results.append(to_list_array(func(*tensors)))
        return pa.concat_arrays(results)

    return map_layers_udf(*layers)


def flooded_pixels(mask: Column | str) -> Column:
    return array_size(array_remove(mask, lit(0).cast("tinyint")))


def flood_fraction(mask: Column | str) -> Column:
    return flooded_pixels(mask) / array_size(mask)


def _iter_batch_ranges(pixel_counts: np.ndarray) -> Iterator[tuple[int, int]]:
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(pixel_counts, prepend=-1)), len(pixel_counts)]
    ):
        yield from pairwise(
            [*range(start, end, max(1, _PIXELS_PER_BATCH // pixel_counts[start])), end]
        )

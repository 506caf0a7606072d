"""Formulas that convert sensor bands into model channels. Arrays have shape ``[band, pixel]``."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl

from overbank.functions.layers import OPTICAL_BANDS, SPECTRAL_INDICES
from overbank.functions.numeric import EPSILON, clip_scale

# Backscatter in decibels: the fill value for nodata pixels, and the clipping ranges for VV and VH.
NODATA_FILL_DB = -30.0
BACKSCATTER_RANGES_DB = {"vv": (-30.0, 5.0), "vh": (-35.0, 0.0)}

# A band whose maximum exceeds this limit is stored on a scale of 0 to 10,000 rather than 0 to 1.
UNIT_SCALE_LIMIT = 2.0
REFLECTANCE_SCALE = 10_000.0

MAX_ELEVATION_M = 2700.0

# A pixel is new open water if its scaled backscatter drops by more than the minimum and ends below the threshold.
MIN_BACKSCATTER_DROP = 0.05
WATER_THRESHOLDS = {"vv": 0.55, "vh": 0.52}


def scale_backscatter_column(polarisation: str) -> Column:
    """Apply the same scaling as ``scaled_backscatter`` to a column of a table with one row per pixel."""
    return clip_scale(
        nanvl(polarisation, lit(NODATA_FILL_DB)), *BACKSCATTER_RANGES_DB[polarisation]
    )


def scaled_backscatter(decibels: np.ndarray) -> np.ndarray:
    """Scale VV and VH backscatter to [0, 1], treating NaN as nodata."""
    filled = np.where(np.isnan(decibels), NODATA_FILL_DB, decibels)
    return np.stack(
        [
            _clip_and_scale(values, *bounds)
            for values, bounds in zip(filled, BACKSCATTER_RANGES_DB.values())
        ]
    )


def with_polarisation_mixes(scaled: np.ndarray) -> np.ndarray:
    vv, vh = scaled
    return np.stack([vv, vh, vv - vh, vv + vh])


def scaled_reflectance(bands: np.ndarray, scene_maxima: np.ndarray) -> np.ndarray:
    """Scale reflectance to [0, 1], inferring each band's storage scale from its scene maximum."""
    scale = np.where(scene_maxima > UNIT_SCALE_LIMIT, REFLECTANCE_SCALE, 1.0)
    return _clip_and_scale(bands / scale, 0.0, 1.0)


def with_spectral_indices(bands: np.ndarray) -> np.ndarray:
    """Append the vegetation, water and built-up indices to the six optical bands."""
    by_name = dict(zip(OPTICAL_BANDS, bands.astype(np.float64)))
    return np.vstack(
        [
            bands,
            *(
                normalized_difference(by_name[a], by_name[b])
                for a, b in SPECTRAL_INDICES.values()
            ),
        ]
    )


def normalized_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the normalized difference of two reflectances in [-1, 1], or 0 where both are 0."""
    return (a - b) / (a + b + EPSILON)


def scaled_elevation(
    metres: np.ndarray, highest: float = MAX_ELEVATION_M
) -> np.ndarray:
    return _clip_and_scale(metres, 0.0, highest)


def turned_to_water(after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Flag pixels where VV or VH dropped below the open-water threshold, comparing in the input dtype."""
    after, before = after[:2], before[:2]
    thresholds = np.array(list(WATER_THRESHOLDS.values()), after.dtype)[:, None]
    return np.any(
        (before - after > MIN_BACKSCATTER_DROP) & (after < thresholds), axis=0
    )


def _clip_and_scale(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Clip values to ``[low, high]`` and rescale to [0, 1]. NaN becomes 0."""
    return (
        (np.fmin(np.fmax(values, low, dtype=np.float64), high) - low) / (high - low)
    ).astype(np.float32)

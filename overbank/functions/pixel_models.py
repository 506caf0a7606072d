"""Models that predict per-pixel flood probabilities, returned as one array per patch."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DoubleType

from overbank.functions.layers import OPTICAL_CHANNELS, RADAR_CHANNELS, map_layers

BRANCHES = ("pre", "flood")
INPUT_CHANNELS = (*RADAR_CHANNELS, *OPTICAL_CHANNELS, "elevation")

# Coefficients of the built-in model, in log-odds: an unchanged pixel scores 0.25%, and a drop of
# 0.12 (about 4 dB) in both polarisations scores 50%.
DROP_MODEL_BIAS = -6.0
DROP_MODEL_WEIGHT = 25.0

Predictor = Callable[[np.ndarray, np.ndarray], np.ndarray]


def radar_drop_model(
    bias: float = DROP_MODEL_BIAS, weight: float = DROP_MODEL_WEIGHT
) -> Column:
    """Apply a fixed logistic model to the backscatter drop caused by open water. No training is required."""

    def predict_proba(pre: np.ndarray, flood: np.ndarray) -> np.ndarray:
        backscatter_drops = pre[:, :2].astype(np.float64) - flood[:, :2]
        return 1 / (1 + np.exp(-(bias + weight * backscatter_drops.sum(axis=1))))

    return map_layers(predict_proba, ["s1_pre", "s1_flood"])


def model_or_default(pixel_model: Column | None) -> Column:
    return radar_drop_model() if pixel_model is None else pixel_model


def model_input(branch: str) -> Column:
    """Stack a branch's radar, optical and elevation channels, channels-last. Missing optical data is zero-filled."""
    layers = f"s1_{branch}", f"s2_{branch}", "dem"
    return map_layers(
        lambda *tensors: np.concatenate(tensors, axis=1).transpose(0, 2, 1),
        layers,
        "float",
    )


def two_branch_model(
    load_predictor: Callable[[], Predictor], patch_size: int, batch_size: int = 32
) -> Column:
    """Run batch inference with a pretrained network, loaded once per worker.

    The predictor takes the ``pre`` and ``flood`` tensors, each of shape ``[patch, row, column, 15]``,
    and returns one probability per pixel.
    """

    def make_predict_fn() -> Predictor:
        predict = load_predictor()
        return lambda pre, flood: np.asarray(predict(pre, flood), np.float64).reshape(
            len(pre), -1
        )

    shapes = [[patch_size, patch_size, len(INPUT_CHANNELS)]] * len(BRANCHES)
    return_type = ArrayType(DoubleType())
    predict_udf = predict_batch_udf(
        make_predict_fn,
        return_type=return_type,
        batch_size=batch_size,
        input_tensor_shapes=shapes,
    )
    return predict_udf(*map(model_input, BRANCHES))

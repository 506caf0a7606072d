"""Node classification and regression models on the patch graph.

Features are propagated over the graph once, without learned weights, and a linear head is fitted on
the result (Wu et al., "Simplifying Graph Convolutional Networks", 2019). Unlike a graph neural
network, this trains in parallel and never needs the graph on one machine.

Nodes must have the cell key columns and ``raw_features``. A model is saved as two pipelines,
``scaler`` and ``head``, which hold all fitted parameters and settings. Training data must consist
of complete state-years.
"""

from collections.abc import Callable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, col, concat, lit

from overbank.models.experiment import with_decision
from overbank.models.preparation import add_columns
from overbank.models.saved import Models, load_or_fit
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.features import class_weight, fit_scaler
from overbank.operators.neighbours import CELL_KEYS
from overbank.operators.propagation import with_neighbour_mean, with_propagated_features
from overbank.operators.sequences import SEQUENCE_VALUES
from overbank.operators.splits import TRAIN, Split
from overbank.sources.signatures import compute_signature
from overbank.sources.store import Outputs
from overbank.sources.workspace import stage

# Hundreds of features are correlated, so both heads need a ridge penalty. The Huber loss is divided
# by the residual scale (a few hundredths here), so it needs a correspondingly larger penalty.
LOGISTIC_RIDGE = 0.01
HUBER_RIDGE = 1.0
MAX_ITERATIONS = 100
# Clip z-scores to limit linear extrapolation: a held-out year can lie far outside the few training years.
MAX_Z_SCORE = 5.0
# Expressed as fractions of the sequence length.
HALF_LIVES = (0.1, 0.3, 1.0)


def with_sequence_summary(
    nodes: DataFrame, steps: DataFrame, sequence_length: int
) -> DataFrame:
    """Append exponentially weighted averages of the state-year's sequence to ``raw_features``.

    The averages use three half-lives and equal the final states of a recurrent encoder with fixed
    gates. They default to 0 for state-years without a sequence.
    """
    weights = [
        F.pow(0.5, (sequence_length - 1 - col("step")) / (fraction * sequence_length))
        for fraction in HALF_LIVES
    ]
    averages = [
        F.sum(weight * col(name)) / F.sum(weight)
        for name in SEQUENCE_VALUES
        for weight in weights
    ]
    summaries = steps.groupBy("state", col("year").alias("event_year")).agg(
        array(*averages).alias("summary")
    )
    summary = coalesce("summary", array_repeat(lit(0.0), len(averages)))
    joined = nodes.join(stage(summaries), STATE_YEAR_KEY, "left")
    return joined.withColumn("raw_features", concat("raw_features", summary)).drop(
        "summary"
    )


def fit_classifier(
    split: Split, outputs: Outputs, max_z_score: float = MAX_Z_SCORE
) -> Models:
    """Fit a class-weighted logistic regression on each node's features and their mean over its neighbours."""
    weight = class_weight(
        split.label, split.counts[TRAIN, 0], split.counts[TRAIN, 1], "positive"
    )
    train = split.side(TRAIN).select(
        *CELL_KEYS,
        "raw_features",
        col(split.label).alias("label"),
        weight.alias("weight"),
    )
    head = LogisticRegression(
        weightCol="weight",
        regParam=LOGISTIC_RIDGE,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    return _load_or_fit(
        train, _build_neighbour_features, head, {}, max_z_score, outputs
    )


def classify_nodes(nodes: DataFrame, model: Models) -> DataFrame:
    """Add a flood ``probability`` and ``prediction`` to every node."""
    return with_decision(
        model["head"].transform(
            _build_neighbour_features(model["scaler"].transform(nodes))
        )
    )


def fit_regressor(
    split: Split, outputs: Outputs, max_z_score: float = MAX_Z_SCORE
) -> Models:
    """Fit a linear regression on features propagated over two hops. Huber loss limits the effect of noisy masks."""
    if not split.classes(TRAIN):
        raise ValueError("Training needs patches from a year that is not held out.")
    train = split.side(TRAIN).select(
        *CELL_KEYS, "raw_features", col("target_fraction").alias("label")
    )
    head = LinearRegression(
        loss="huber",
        regParam=HUBER_RIDGE,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    output_exprs = {"pred_fraction": "least(greatest(prediction, 0D), 1D)"}
    return _load_or_fit(
        train, _build_two_hop_features, head, output_exprs, max_z_score, outputs
    )


def regress_nodes(nodes: DataFrame, model: Models) -> DataFrame:
    """Add a ``pred_fraction`` in [0, 1] to every node."""
    return model["head"].transform(
        _build_two_hop_features(model["scaler"].transform(nodes))
    )


def _build_neighbour_features(scaled: DataFrame) -> DataFrame:
    return _assemble_features(with_neighbour_mean(scaled), "neighbor_mean")


def _build_two_hop_features(scaled: DataFrame) -> DataFrame:
    return _assemble_features(with_propagated_features(scaled), "hop1", "hop2")


def _assemble_features(nodes: DataFrame, *context_cols: str) -> DataFrame:
    assembled = stage(
        nodes.withColumn("features", concat("features", *context_cols)).drop(
            "raw_features", *context_cols
        )
    )
    return assembled.withColumn("features", array_to_vector("features"))


def _fit_scaler(train: DataFrame, max_z_score: float) -> PipelineModel:
    """Fit a scaler that adds ``features``: z-scores based on training statistics, clipped to +/- ``max_z_score``."""
    feature_stats = (
        fit_scaler(train, [], "raw_features").orderBy("feature_index").collect()
    )
    means, scales = (
        ", ".join(f"{row[name]!r}D" for row in feature_stats)
        for name in ("mean", "scale")
    )
    z_score = f"(value - array({means})[index]) / array({scales})[index]"
    bound = f"double('{max_z_score}')"
    features = f"transform(raw_features, (value, index) -> least(greatest({z_score}, -{bound}), {bound}))"
    return PipelineModel([add_columns({"features": features})])


def _load_or_fit(
    train: DataFrame,
    build_features: Callable[[DataFrame], DataFrame],
    head: Estimator,
    output_exprs: dict[str, str],
    max_z_score: float,
    outputs: Outputs,
) -> Models:
    def fit() -> Models:
        scaler = _fit_scaler(train, max_z_score)
        stages = [head, add_columns(output_exprs)]
        return {
            "scaler": scaler,
            "head": Pipeline(stages=stages).fit(
                build_features(scaler.transform(train))
            ),
        }

    head_params = sorted(
        (param.name, value) for param, value in head.extractParamMap().items()
    )
    return load_or_fit(
        outputs,
        compute_signature([train], head_params, max_z_score),
        ["raw_features"],
        fit,
    )

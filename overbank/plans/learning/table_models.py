"""Tree models trained on the feature tables included in deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from overbank.models.experiment import run_experiment
from overbank.models.preparation import ZeroFilled
from overbank.models.trees import PATCH_TREES, TreeSettings
from overbank.operators.relational import filter_valid_rows
from overbank.plans.deliveries.tabular import store_pooled_features
from overbank.plans.learning.patch_models import VALIDATION_YEARS, split_by_year
from overbank.sources import feature_tables
from overbank.sources.store import Outputs

_IDS = ("file_path", "line_no", "state", "year")


def delivered_table_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_years: Sequence[int] = VALIDATION_YEARS,
    settings: TreeSettings = PATCH_TREES,
) -> DataFrame:
    """Train both tree models on the latest feature tables of all deliveries and return validation predictions.

    The features are ``state_id`` and the numeric columns common to all tables. Rows are identified by
    ``file_path`` and ``line_no``, where the header is line 1. Writes the pooled dataset and its reports, a
    ``state_year_summary`` and the experiment outputs. Reuses the dataset and models if the sources are unchanged.
    """
    outputs = Outputs.lasting(spark, output_dir, "delivered_tables")
    pooled_df = store_pooled_features(
        outputs, data_dir, lit("all"), _pool_common_features
    )
    feature_cols = (
        "state_id",
        *pooled_df.drop("file_path", *feature_tables.LINE_COLUMNS).columns,
    )
    split = split_by_year(
        pooled_df.withColumn("event_year", col("year")), validation_years
    )
    outputs.write("state_year_summary", split.summary(["state", "year"]))
    return run_experiment(split, _IDS, ZeroFilled(feature_cols), settings, outputs)


def _pool_common_features(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Pool the features common to all tables. Their names fit in one header line, so they are safe to collect."""
    return feature_tables.pool_feature_rows(
        lines, sorted(row.feature for row in filter_valid_rows(columns).collect())
    )

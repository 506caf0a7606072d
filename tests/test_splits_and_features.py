import math

import pytest
from pyspark.ml.functions import vector_to_array
from overbank.operators import splits
from overbank.plans.patches.dataset import group_holdout_split
from tests.support import create_df, collect_sorted_tuples


@pytest.mark.parametrize("groups", [["state", "event_year"], ["patch_id"]])
def test_holds_out_one_fifth_of_groups_without_leakage(spark, any_data_dir, groups):
    split = group_holdout_split(spark, any_data_dir, groups).toPandas()
    splits_by_group = split.groupby(groups)["split_name"]
    assert split["patch_id"].is_unique and splits_by_group.nunique().max() == 1
    assert (
        {(splits_by_group.first() == "validation").sum()}
        == set(split["validation_groups"])
        == {-(-splits_by_group.ngroups // 5)}
    )


def test_holdout_depends_on_seed_but_not_row_order_or_group_size(
    spark, many_partitions
):
    def get_validation_groups(rows, seed=42):
        split = splits.hold_out_groups(
            create_df(spark, "a int, b int", rows), ["a", "b"], seed=seed
        )
        return set(
            collect_sorted_tuples(split.where("split_name = 'validation'"), "a", "b")
        )

    groups = (
        [(i, None) for i in range(17)] + [(None, i) for i in range(17)] + [(None, None)]
    )
    assert len(get_validation_groups(groups)) == 7
    assert (
        get_validation_groups(groups)
        == get_validation_groups(groups[::-1] + groups[:3] * 100)
        != get_validation_groups(groups, seed=1)
    )
    assert get_validation_groups([]) == set()


def test_region_split_can_exclude_states(spark):
    df = create_df(
        spark, "state string, y int", [("A", 0), ("A", 1), ("B", 1), ("C", 0)]
    )
    split = splits.region_split(df, "y", validate=["B"], train=["A"])
    assert collect_sorted_tuples(
        split.summary(), "split_name", "rows", "flood_rate"
    ) == [("train", 2, 0.5), ("validation", 1, 1)]
    with pytest.raises(ValueError, match="Both splits"):
        split.require_both_classes()


@pytest.mark.parametrize(
    ("sizes", "limit", "quotas"),
    [
        ([99, 1], 10, [9, 1]),
        ([50, 50], 5, [3, 2]),
        ([70, 30], 5, [3, 2]),
        ([997, 1, 1, 1], 5, [2, 1, 1, 1]),
    ],
)
def test_class_quotas(sizes, limit, quotas):
    assert splits.class_quotas(dict(enumerate(sizes)), limit) == dict(enumerate(quotas))


def collect_feature_vectors(features_df) -> list[list[float]]:
    return [
        vector
        for _, vector in collect_sorted_tuples(
            features_df.select("id", vector_to_array("features").alias("vector"))
        )
    ]

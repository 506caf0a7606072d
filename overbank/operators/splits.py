"""Train/validation splits and stratified sampling. Randomness comes from seeded hashes, so runs are reproducible."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from overbank.operators.ordering import number_rows
from overbank.sources.workspace import stage

TRAIN, VALIDATION = "train", "validation"
SEED = 42
MAX_CLASSES = 1000


@dataclass(frozen=True)
class Split:
    """Rows tagged with a ``split_name``, along with the split strategy and row counts per split and class."""

    rows: DataFrame
    strategy: str
    label: str
    counts: Mapping[tuple[str, int], int]

    @classmethod
    def of(cls, df: DataFrame, strategy: str, label_col: str) -> "Split":
        counts = (
            df.groupBy("split_name", (col(label_col) == 1).cast("int"))
            .count()
            .collect()
        )
        return cls(
            df,
            strategy,
            label_col,
            {(split_name, label): count for split_name, label, count in counts},
        )

    def classes(self, split_name: str) -> int:
        return sum((split_name, label) in self.counts for label in (0, 1))

    def has_both_classes(self) -> bool:
        return self.classes(TRAIN) == self.classes(VALIDATION) == 2

    def require_both_classes(self) -> None:
        if not self.has_both_classes():
            raise ValueError(
                f"Both splits need both classes, but holding out {self.strategy} gives {self.counts}."
            )

    def side(self, split_name: str) -> DataFrame:
        return self.rows.where(col("split_name") == split_name)

    @property
    def training_rate(self) -> float:
        negatives, positives = (self.counts.get((TRAIN, label), 0) for label in (0, 1))
        return positives / max(negatives + positives, 1)

    def sampled(self, max_train_rows: int, keys: Sequence[str]) -> "Split":
        """Return a new split with a stratified sample of the training rows and all validation rows."""
        train_df = stratified_sample(self.side(TRAIN), self.label, max_train_rows, keys)
        return Split.of(
            stage(train_df.unionByName(self.side(VALIDATION))),
            self.strategy,
            self.label,
        )

    def summary(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return the row count, flood row count and flood rate per split."""
        return self.rows.groupBy("split_name", *group_cols).agg(
            F.count("*").alias("rows"),
            F.sum(self.label).alias("flood_rows"),
            avg(self.label).alias("flood_rate"),
            lit(self.strategy).alias("strategy"),
        )


def filter_scope(
    df: DataFrame,
    states: Sequence[str] | None = None,
    year_range: Sequence[int] | None = None,
    year_col: str = "year",
) -> DataFrame:
    """Filter rows by state and inclusive year range. Each filter is skipped if its argument is None."""
    if states is not None:
        df = df.where(col("state").isin(*states))
    return df if year_range is None else df.where(col(year_col).between(*year_range))


def assign_split(df: DataFrame, is_validation: Column) -> DataFrame:
    return df.withColumn("split_name", when(is_validation, VALIDATION).otherwise(TRAIN))


def year_split(df: DataFrame, label_col: str, years: Sequence[int]) -> Split:
    """Hold out whole years so that no flood event leaks between training and validation."""
    return Split.of(
        assign_split(df, col("event_year").isin(*years)),
        f"years {', '.join(map(str, years))}",
        label_col,
    )


def latest_year_split(df: DataFrame, label_col: str) -> Split:
    """Hold out each state's latest year for validation."""
    latest_years = stage(
        df.groupBy("state").agg(F.max("event_year").alias("latest_year"))
    )
    split_df = assign_split(
        df.join(latest_years, "state"), col("event_year") == col("latest_year")
    )
    return Split.of(split_df.drop("latest_year"), "each state's latest year", label_col)


def temporal_split(df: DataFrame, label_col: str, cutoff_year: int) -> Split:
    """Hold out ``cutoff_year`` and later, starting one year earlier if the validation set would lack a class."""

    def split_at(year: int) -> Split:
        return Split.of(
            assign_split(df, col("year") >= year), f"years from {year}", label_col
        )

    split = split_at(cutoff_year)
    return split if split.classes(VALIDATION) == 2 else split_at(cutoff_year - 1)


def region_split(
    df: DataFrame,
    label_col: str,
    validate: Sequence[str],
    train: Sequence[str] | None = None,
) -> Split:
    """Hold out the states in ``validate`` and train on those in ``train`` (all other states by default)."""
    if train is not None:
        df = filter_scope(df, [*train, *validate])
    return Split.of(
        assign_split(df, col("state").isin(*validate)),
        f"states {', '.join(validate)}",
        label_col,
    )


def group_split(df: DataFrame, label_col: str, group_cols: Sequence[str]) -> Split:
    """Hold out a random 20% of the groups for validation."""
    split_df = hold_out_groups(df, group_cols).drop("validation_groups")
    return Split.of(split_df, f"random groups of {', '.join(group_cols)}", label_col)


def hold_out_groups(
    df: DataFrame, group_cols: Sequence[str], fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Hold out exactly ``fraction`` of the groups, rounded up, and add that count as ``validation_groups``.

    Groups are ranked by hash. Only the cutoff row is collected to the driver, and each input row's
    hash is compared with the cutoff hash, so the input rows are never shuffled.
    """
    group_hash = _draw(group_cols, seed)
    fraction = Fraction(str(fraction))
    group_hashes = df.select(*group_cols).distinct().select(group_hash.alias("draw"))
    ranked = number_rows(group_hashes, [], ["draw"], "rank", count_name="groups")
    holdout_count = ceil(col("groups") * fraction.numerator / fraction.denominator)
    cutoff = ranked.where(col("rank") == holdout_count - 1).first()
    if cutoff is None:
        return assign_split(df, lit(False)).withColumn(
            "validation_groups", lit(0).cast("long")
        )
    return assign_split(df, group_hash <= cutoff["draw"]).withColumn(
        "validation_groups", lit(cutoff["rank"] + 1).cast("long")
    )


def stratified_sample(
    df: DataFrame, label_col: str, max_rows: int, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample at most ``max_rows`` rows, preserving class proportions. ``keys`` must uniquely identify a row."""
    class_counts = class_sizes(df, label_col)
    if sum(class_counts.values()) <= max_rows:
        return df
    ranked = number_rows(
        df.withColumn("_draw", _draw(keys, seed)), [label_col], ["_draw"], "_rank"
    )
    return ranked.where(
        col("_rank") < lookup_by_class(label_col, class_quotas(class_counts, max_rows))
    ).drop("_draw", "_rank")


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Return the row count per class, in descending order."""
    class_counts = (
        df.groupBy(label_col)
        .count()
        .orderBy(desc("count"), label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, so it is not a class label."
        )
    return dict(map(tuple, class_counts))


def class_quotas(class_counts: Mapping, max_rows: int) -> dict:
    """Allocate ``max_rows`` proportionally across classes, starting with at least one row each.

    Any surplus is then subtracted from the largest quotas, and any shortfall is added to the smallest.
    """
    total = sum(class_counts.values())
    quotas = {
        label: max(1, round(count / total * max_rows))
        for label, count in class_counts.items()
    }
    surplus = sum(quotas.values()) - max_rows
    select_class, step = (max, -1) if surplus > 0 else (min, 1)
    for _ in range(abs(surplus)):
        quotas[select_class(quotas, key=quotas.get)] += step
    return quotas


def lookup_by_class(label_col: str, values_by_class: Mapping) -> Column:
    """Map each row's class label to its value in ``values_by_class``."""
    return coalesce(
        *(
            when(col(label_col).eqNullSafe(label), value)
            for label, value in values_by_class.items()
        )
    )


def _draw(keys: Sequence[str], seed: int) -> Column:
    """Return a seeded MD5 hash of the key columns. At 128 bits, collisions are negligible even for trillions of keys."""
    return md5(to_json(struct(lit(seed).alias("_seed"), *keys)))

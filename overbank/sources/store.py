"""Versioned Parquet storage for job outputs.

Data is never overwritten. Each write goes to a new version folder and becomes visible only once
Spark writes its ``_SUCCESS`` marker, so a crash leaves the previous version readable and reruns are safe.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, split_part, struct

from overbank.sources.workspace import (
    run_in_parallel,
    matching_paths,
    named_folder,
    new_folder,
)

# Exceeding this many pending upserts triggers compaction, which keeps reads fast.
MAX_PENDING_UPSERTS = 16


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read Parquet table: the latest full snapshot plus later upserts by ``keys``.

    An upsert-only table may set ``partition``, a SQL expression that maps the keys to low-cardinality
    integers, such as months. Compaction then rewrites only the partitions that have changed.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition: str | None = None

    def exists(self) -> bool:
        return bool(self._current_versions())

    def read(self) -> DataFrame:
        versions = self._current_versions()
        if not versions:
            raise FileNotFoundError(f"Nothing is stored at {self.path}.")
        base_df = self.spark.read.parquet(
            f"{self.path}/{versions[0]}", *self._parts(versions).values()
        )
        return self._with_changes(base_df, self._pending(versions))

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the new snapshot read back from storage."""
        folder = self._add_version(df, "full", partition_by, **options)
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert ``updates``, which must have one row per key. Only these rows are written unless compaction runs."""
        if not self.keys:
            raise ValueError("A table needs keys to take upserts.")
        if not self.exists():
            # A partitioned table's full snapshot holds only the schema.
            self._add_version(updates.limit(0) if self.partition else updates, "full")
            if not self.partition:
                return
        self._add_version(updates, "changes")
        versions = self._current_versions()
        if len(self._pending(versions)) > MAX_PENDING_UPSERTS:
            self._compact(versions)

    def _compact(self, versions: list[str]) -> None:
        if not self.partition:
            self._add_version(self.read(), "full")
            return
        change_paths = self._pending(versions)
        partition_paths = self._parts(versions)
        changed_partitions = (
            self.spark.read.parquet(*change_paths)
            .selectExpr(self.partition)
            .distinct()
            .collect()
        )
        folders = [
            partition_paths[name]
            for (value,) in changed_partitions
            if (name := f"part={value}") in partition_paths
        ]
        df = self._with_changes(
            self.spark.read.parquet(f"{self.path}/{versions[0]}", *folders),
            change_paths,
        )
        self._add_version(
            df.withColumn("part", expr(self.partition)).hint("rebalance", "part"),
            "parts",
            ["part"],
        )

    def _with_changes(self, base_df: DataFrame, change_paths: list[str]) -> DataFrame:
        if not change_paths:
            return base_df
        version = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        changes_by_key = (
            self.spark.read.schema(base_df.schema)
            .parquet(*change_paths)
            .groupBy(*self.keys)
        )
        latest_changes = changes_by_key.agg(
            max_by(struct(*base_df.columns), version).alias("row")
        ).select("row.*")
        join_condition = [
            base_df[key].eqNullSafe(latest_changes[key]) for key in self.keys
        ]
        return base_df.join(latest_changes, join_condition, "left_anti").unionByName(
            latest_changes
        )

    def _pending(self, versions: list[str]) -> list[str]:
        """Return the paths of the upserts written since the last compaction."""
        return [
            f"{self.path}/{name}"
            for name in takewhile(lambda name: "-changes-" in name, reversed(versions))
        ]

    def _parts(self, versions: list[str]) -> dict[str, str]:
        """Map each partition to the path of its latest version."""
        paths = (
            matching_paths(self.spark, f"{self.path}/v*-parts-*/part=*")
            if len(versions) > 1
            else []
        )
        return {
            path.split("/")[-1]: path
            for path in paths
            if path.split("/")[-2] in versions
        }

    def _current_versions(self) -> list[str]:
        """Return the folder names of committed versions, starting at the latest full snapshot."""
        names = [
            path.split("/")[-2]
            for path in matching_paths(self.spark, f"{self.path}/v*/_SUCCESS")
        ]
        snapshot_indices = [
            index for index, name in enumerate(names) if "-full-" in name
        ]
        return names[snapshot_indices[-1] :] if snapshot_indices else []

    def _add_version(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = (), **options
    ) -> str:
        versions = self._current_versions()
        next_version = (
            int(versions[-1].split("-")[0].removeprefix("v")) + 1 if versions else 1
        )
        folder = f"{self.path}/v{next_version:09d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = df.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, partitionBy=list(partition_by) or None)
        return folder


@dataclass(frozen=True)
class Outputs:
    """The output folder for a job's stored tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str | None, job: str) -> "Outputs":
        """Use ``output_dir``, or else a new folder under ``spark.checkpoint.dir``."""
        return cls(spark, output_dir or new_folder(spark, job))

    @classmethod
    def lasting(
        cls, spark: SparkSession, output_dir: str | None, experiment: str
    ) -> "Outputs":
        """Use a per-experiment folder that is stable across runs, so that saved models can be reloaded."""
        return cls(
            spark, f"{output_dir or named_folder(spark, 'experiments')}/{experiment}"
        )

    def table(
        self, name: str, keys: Sequence[str] = (), partition: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", keys, partition)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        return self.table(name).write(df, partition_by, **options)

    def write_all(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and return them read back from storage."""
        return run_in_parallel(
            self.spark, *(partial(self.write, name, df) for name, df in dfs.items())
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

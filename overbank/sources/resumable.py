"""Incremental builds of expensive outputs, so that a rerun recomputes only missing or corrupt work units."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from overbank.sources.store import Outputs, StoredTable
from overbank.sources.workspace import run_in_parallel, stage


@dataclass(frozen=True)
class ResumableTable:
    """A table split into work units by ``keys``. An index maps each unit to the build that contains its rows."""

    outputs: Outputs
    name: str
    keys: Sequence[str]
    schema: str

    def build(
        self,
        units: DataFrame,
        build_rows: Callable[[DataFrame], DataFrame],
        force: Column | None = None,
    ) -> DataFrame:
        """Build the units that are new, changed, corrupt or match ``force``, and return all units with a ``status``.

        ``units`` contains each unit's keys, its ``expected_rows`` and a ``signature`` of its inputs.
        New rows are read back and their counts validated before the index is updated, so a failed
        rebuild leaves the previous rows in use.
        """
        keys = list(self.keys)
        pending = stage(self._outdated(units, force) if self._index.exists() else units)
        if not pending.isEmpty():
            build_id = f"b{uuid.uuid4().hex}"
            build_rows(pending).write.parquet(f"{self._data}/build_id={build_id}")
            entries = pending.select(
                *keys, "signature", "expected_rows", lit(build_id).alias("build_id")
            )
            self._require_complete(entries)
            self._index.upsert(entries)
        saved_units = pending.select(*keys, lit("saved").alias("status"))
        return units.join(saved_units, keys, "left").fillna(
            "skipped_existing", ["status"]
        )

    def read(self, units: DataFrame | None = None) -> DataFrame:
        """Read the current rows of ``units`` (default: all). Raises on missing rows; the next ``build`` restores them."""
        if not self._index.exists():
            return self.outputs.spark.createDataFrame([], self.schema)
        entries = self._index.read()
        entries = stage(
            entries
            if units is None
            else entries.join(units, list(self.keys), "left_semi")
        )
        self._require_complete(entries)
        return (
            self._readable_rows()
            .join(entries, [*self.keys, "build_id"], "left_semi")
            .drop("build_id")
        )

    @property
    def _index(self) -> StoredTable:
        return self.outputs.table(f"{self.name}/index", self.keys)

    @property
    def _data(self) -> str:
        return f"{self.outputs.folder}/{self.name}/data"

    def _readable_rows(self) -> DataFrame:
        reader = self.outputs.spark.read.schema(f"{self.schema}, build_id string")
        return reader.option("ignoreCorruptFiles", True).parquet(self._data)

    def _outdated(self, units: DataFrame, force: Column | None) -> DataFrame:
        entries = self._index.read()
        reusable = entries.join(self._incomplete(entries), list(self.keys), "left_anti")
        if force is not None:
            reusable = reusable.where(~force)
        return units.join(reusable, [*self.keys, "signature"], "left_anti")

    def _incomplete(self, entries: DataFrame) -> DataFrame:
        row_counts = (
            self._readable_rows()
            .groupBy(*self.keys, "build_id")
            .agg(count("*").alias("expected_rows"))
        )
        return entries.join(
            row_counts, [*self.keys, "build_id", "expected_rows"], "left_anti"
        )

    def _require_complete(self, entries: DataFrame) -> None:
        if unit := self._incomplete(entries).select(*self.keys).first():
            raise RuntimeError(
                f"The rows of {self.name} for {unit.asDict()} are incomplete."
            )


@dataclass(frozen=True)
class ResumableTables:
    """A group of tables split into work units by ``keys`` and built together for each unit."""

    outputs: Outputs
    name: str
    keys: Sequence[str]

    def build(
        self,
        units: DataFrame,
        build_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> None:
        """Sync the stored units to ``units``, building those with a new ``signature``. Writes nothing if unchanged.

        The index mapping units to builds is written last, so a crash leaves the previous builds in use.
        """
        units = stage(units)
        join_keys = [*self.keys, "signature"]
        is_first_build = not self._index.exists()
        existing = (
            units.limit(0).withColumn("build_id", lit(""))
            if is_first_build
            else self._index.read()
        )
        pending = stage(units.join(existing, join_keys, "left_anti"))
        build_id = f"b{uuid.uuid4().hex}"
        if is_first_build or not pending.isEmpty():
            tables = build_tables(pending).items()
            writes = (
                partial(df.write.parquet, f"{self._folder}/{name}/build_id={build_id}")
                for name, df in tables
            )
            run_in_parallel(self.outputs.spark, *writes)
        elif existing.count() == units.count():
            return
        self._index.write(
            units.join(existing, join_keys, "left").fillna(build_id, "build_id")
        )

    def read(self, table: str) -> DataFrame:
        df = self.outputs.spark.read.parquet(f"{self._folder}/{table}")
        return df.join(self._index.read(), [*self.keys, "build_id"], "left_semi").drop(
            "build_id"
        )

    @property
    def _folder(self) -> str:
        return f"{self.outputs.folder}/{self.name}"

    @property
    def _index(self) -> StoredTable:
        return self.outputs.table(f"{self.name}/index")

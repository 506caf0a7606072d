"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="overbank-"))
    return sc.getCheckpointDir()


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Ensure the SparkContext has a checkpoint directory, which MLlib needs to truncate lineage in long fits."""
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def named_folder(spark: SparkSession, name: str) -> str:
    """Return a path in the shared folder that is stable across runs."""
    return f"{shared_folder(spark)}/overbank/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared folder."""
    return named_folder(spark, f"{name}-{uuid.uuid4().hex}")


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted when the application exits.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer the actual
    size, so a join broadcasts a staged DataFrame only if it is below the session's broadcast threshold.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "staged")
    df.write.parquet(folder, compression=compression)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


class Scratch:
    """Context manager for temporary tables, stored in a new shared folder that is deleted on exit.

    Inside the block, each job's shuffle files are cleaned up as soon as its table is written, so a
    multi-step operator's peak disk usage is that of its largest step. Use the module-level ``stage``
    for results that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_folder(spark, "scratch")

    def __enter__(self) -> "Scratch":
        self._released_before = self.spark.conf.get(_RELEASE_SHUFFLES)
        self.spark.conf.set(_RELEASE_SHUFFLES, "true")
        return self

    def __exit__(self, *_) -> None:
        self.spark.conf.set(_RELEASE_SHUFFLES, self._released_before)
        file_system, path = _resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(path, True)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        folder = self.new_path()
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching a glob, on any file system Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify a path the way Spark's readers do, so that it resolves to the same files on every executor."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

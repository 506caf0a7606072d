"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

Reading takes three Spark steps: locate the members from the ZIP central directories, read the indexes
in byte ranges, and fetch the indexed records by offset. No step reads a whole package, so one large
package parallelizes as well as many small ones. Corrupt input produces a row with an error message
in ``problem``, and the remaining data is still read.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    try_add,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from overbank.llm import warc_records, zip_directory
from overbank.operators.relational import join_skewed, repartition_by_row_count
from overbank.sources.files import resolve_filesystem
from overbank.sources.workspace import stage

_INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
_INDEX_ENTRY_SCHEMA = "url string, filename string, offset string, length string"
_READ_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_PACKAGES_PER_TASK = 64


def list_members(packages: DataFrame) -> DataFrame:
    """List the ``name``, ``method``, ``offset`` and ``length`` of each package's ZIP members.

    Each ``location`` must be fully qualified. Null and duplicate locations are ignored.
    """
    locations = repartition_by_row_count(
        packages.select("location").dropna().distinct(), _PACKAGES_PER_TASK
    )
    fields = "name string, method int, offset bigint, length bigint"
    return stage(
        _read_ranges(
            locations, lambda file, _: map(vars, zip_directory.members(file)), fields
        )
    )


def read_index(packages: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Return the ``location``, ``url``, ``offset`` and ``length`` of every record in the packages' indexes.

    Filter the result before ``read_records`` to fetch a subset of pages. Uncompressed indexes are read in
    splits of ``split_bytes``, and compressed ones are streamed. A missing index is reported in ``problem``.
    """
    members = list_members(packages)
    indexes = members.where(col("name").rlike(_INDEX_NAME_PATTERN))
    is_splittable = (col("method") == zip_directory.STORED) & ~col("name").endswith(
        ".gz"
    )
    indexes = indexes.withColumn(
        "step", when(is_splittable, split_bytes).otherwise(col("length") + 1)
    )
    splits = indexes.withColumn(
        "start", explode(sequence(lit(0).cast("long"), "length", "step"))
    )
    lines = _read_ranges(
        repartition_by_row_count(splits, rows_per_task=1),
        _read_index_lines,
        "line string",
    )

    entry = from_json(
        regexp_extract("line", r"(?s)^[^ ]+ [^ ]+ (.*)", 1), _INDEX_ENTRY_SCHEMA
    )
    entries = lines.select("location", "problem", entry.alias("entry"))
    entries = entries.withColumn("name", concat(lit("archive/"), "entry.filename"))
    start = col("entry.offset").try_cast("long")
    length = col("entry.length").try_cast("long")
    is_in_bounds = (least(start, length) >= 0) & (
        try_add(start, length) <= col("length")
    )
    error_message = (
        when(col("problem").isNotNull(), col("problem"))
        .when(
            ~is_in_bounds.eqNullSafe(True),
            "an index line points to no part of an archive",
        )
        .when(
            col("method") != zip_directory.STORED,
            "the archive is compressed as a whole",
        )
    )
    offset = try_add("offset", start)
    resolved_entries = join_skewed(
        entries, members.drop("problem"), ["location", "name"], "left"
    ).select(
        "location",
        "entry.url",
        offset.alias("offset"),
        length.alias("length"),
        error_message.alias("problem"),
    )

    no_index_error = when(
        ~bool_or(col("name").rlike(_INDEX_NAME_PATTERN)), "the package has no index"
    )
    errors_df = (
        members.groupBy("location")
        .agg(coalesce(F.max("problem"), no_index_error).alias("problem"))
        .dropna()
    )
    return stage(resolved_entries.unionByName(errors_df, allowMissingColumns=True))


def read_records(index_df: DataFrame, task_bytes: int = 32 << 20) -> DataFrame:
    """Read the record for each index entry, returning ``location``, ``warc_records.RECORD_FIELDS`` and ``problem``."""
    valid_df = index_df.where(col("problem").isNull()).select(
        "location", "offset", "length"
    )
    total_bytes = valid_df.select(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / task_bytes),
        index_df.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = valid_df.repartitionByRange(num_partitions, "location", "offset")

    def read_record(file: pa.NativeFile, entry: dict) -> list[dict]:
        return [
            warc_records.decode_record(
                zip_directory.read_range(file, entry["offset"], entry["length"])
            )
        ]

    records = _read_ranges(
        partitioned_df.sortWithinPartitions("location", "offset"),
        read_record,
        warc_records.RECORD_FIELDS,
    )
    errors_df = index_df.where(col("problem").isNotNull()).select("location", "problem")
    return records.unionByName(errors_df, allowMissingColumns=True)


def resolve_revisits(records: DataFrame, *payload_columns: str) -> DataFrame:
    """Fill each revisit record's ``payload_columns`` from the response it references.

    The response's page id is added as ``refers_to``. These columns stay null if the response is not in ``records``.
    """
    payload = struct(col("page_id"), *payload_columns).alias("stored")
    responses = records.where(col("record_type") == "response")
    responses = responses.select(col("record_id").alias("refers_to_record"), payload)
    responses = responses.dropna(subset="refers_to_record").dropDuplicates(
        ["refers_to_record"]
    )
    filled_columns = {
        name: coalesce(name, col("stored")[name]) for name in payload_columns
    }
    joined_df = join_skewed(records, responses, ["refers_to_record"], "left")
    return joined_df.withColumns(
        filled_columns | {"refers_to": col("stored.page_id")}
    ).drop("stored")


def _read_ranges(
    ranges: DataFrame,
    reader: Callable[[pa.NativeFile, dict], Iterable[dict]],
    fields: str,
) -> DataFrame:
    """Apply ``reader`` to each row and the file at its ``location``, emitting the results in size-bounded batches."""
    schema = StructType.fromDDL(f"location string, {fields}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def read_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for location, rows in groupby(batch.to_pylist(), itemgetter("location")):
            file_system, path = resolve_filesystem(location)
            with file_system.open_input_file(path) as file:
                for row in rows:
                    try:
                        yield from (
                            {"location": location, **result}
                            for result in reader(file, row)
                        )
                    except (ValueError, zlib.error) as error:
                        yield {"location": location, "problem": str(error)}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in (row for batch in batches for row in read_batch(batch)):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return ranges.mapInArrow(process_batches, schema)


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[dict]:
    """Yield the index lines whose preceding newline is in this split. The first split also yields the first line."""
    end = split["offset"] + split["length"]
    positions = range(split["offset"] + split["start"], end, _READ_BYTES)
    chunks = (
        zip_directory.read_range(file, position, min(_READ_BYTES, end - position))
        for position in positions
    )
    if split["method"] == zip_directory.DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    elif split["method"] != zip_directory.STORED:
        raise ValueError(f"the index uses compression method {split['method']}")
    if split["name"].endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)

    is_last_split = split["start"] + split["step"] > split["length"]
    line_offset = 0
    for line in _iter_lines(chunks):
        if line_offset > split["step"] and not is_last_split:
            return
        if (
            (line_offset or not split["start"])
            and line.strip()
            and not line.startswith(b"!meta ")
        ):
            yield {"line": line.decode(errors="replace")}
        line_offset += len(line) + 1


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a single stream or multiple concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("the index is cut off")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from complete_lines
    yield partial_line

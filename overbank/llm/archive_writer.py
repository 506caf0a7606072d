"""Write pages as ZIP-packaged web archives using the WACZ layout."""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from overbank.llm.warc_records import encode_record, target_uri
from overbank.sources.files import resolve_filesystem
from overbank.sources.workspace import qualify_path, stage

_ARCHIVE_NAME = "data.warc.gz"
_PAGES_HEADER = {"format": "json-pages-1.0", "id": "pages"}
_MANIFEST_SCHEMA = "location string, records bigint"


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_package: int = 50_000,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is stored as a response record and the others as revisit records. Returns a manifest with each
    package's ``location`` and number of ``records``, also saved to ``<output_dir>/manifest``. Each
    task attempt writes uniquely named packages, and only those from successful attempts are listed.

    Null HTML becomes an empty payload, and HTML is never truncated. A null or empty URL is written as
    ``about:blank``. Null IDs sort first, and ties are broken by URL. Duplicate rows each get a record
    of the same type. Empty input produces no packages. Other columns are ignored.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            location = f"{output_dir}/packages/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                location,
                chain([first_row], islice(rows, records_per_package - 1)),
                capture_time,
            )
            yield pa.record_batch({"location": [location], "records": [count]})

    _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with either its ``payload`` or a reference to the ``original`` page that stores it."""
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    df = df.withColumns(
        {"content": unhex(sha2("payload", 256)), "payload_bytes": length("payload")}
    )
    page_key = struct("page_id", "url")
    eligible = df.where(col("payload_bytes") >= min_revisit_bytes).select(
        "content", page_key.alias("page")
    )
    payload_groups = eligible.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    joined = df.join(
        stage(payload_groups.where(col("copies") > 1).drop("copies")), "content", "left"
    )
    is_revisit = col("original").isNotNull() & (col("original") != page_key)
    return joined.select(
        "page_id",
        "url",
        "payload_bytes",
        unhex(sha1("payload")).alias("sha1"),
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, col("original")).alias("original"),
    )


def _write_package(location: str, pages: Iterable[dict], capture_time: datetime) -> int:
    captured_at = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    entries = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = encode_record(page, captured_at)
            entries.append(
                {
                    "url": target_uri(page["url"]),
                    "filename": _ARCHIVE_NAME,
                    "offset": offset,
                    "length": len(record),
                }
            )
            offset += len(record)
            yield record

    file_system, path = resolve_filesystem(location)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(
        path, buffer_size=1 << 20
    ) as file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _write_uncompressed_member(
                package, f"archive/{_ARCHIVE_NAME}", generate_records()
            )
        ]
        index_lines = sorted(
            f"{_build_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            for entry in entries
        )
        resources.append(
            _write_uncompressed_member(package, "indexes/index.cdxj", index_lines)
        )
        page_entries = [
            _PAGES_HEADER,
            *({"url": entry["url"], "ts": captured_at} for entry in entries),
        ]
        resources.append(
            _write_uncompressed_member(
                package,
                "pages/pages.jsonl",
                (f"{json.dumps(line)}\n".encode() for line in page_entries),
            )
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_uncompressed_member(
            package, "datapackage.json", [json.dumps(descriptor).encode()]
        )
    return len(entries)


def _write_uncompressed_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict:
    """Write a ZIP member, uncompressed to allow range reads, and return its resource descriptor."""
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_surt_key(url: str) -> str:
    """Build a SURT key from the reversed host labels, path and query, e.g. ``org,example)/page``."""
    host, path_and_query = re.match(
        r"(?:[^/]*://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"

"""Tests for reading and writing web archives. All pages and archives, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, substring_index

from overbank.llm import jobs, zip_directory
from overbank.llm.archive_reader import read_index, read_records, resolve_revisits
from overbank.llm.archive_writer import write_packages
from tests.llm.support import row_multiset, random_text, with_clashing_columns
from tests.support import create_df, read_input_rows


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_zip(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    members = {
        "empty": b"",
        "großes/a.warc": b"x" * 500,
        "small, but far in": b"PK\x05\x06",
    }
    content = build_zip(
        members, comment=b"PK\x05\x06 in a comment that is longer than the record"
    )
    assert (b"PK\x06\x06" in content) == zip64
    parsed_members = zip_directory.members(pa.BufferReader(content))
    assert {
        member.name: content[member.offset :][: member.length]
        for member in parsed_members
    } == members
    assert list(zip_directory.members(pa.BufferReader(build_zip({})))) == []
    for length in range(len(content)):
        with pytest.raises(ValueError):
            list(zip_directory.members(pa.BufferReader(content[:length])))


def test_pages_round_trip_through_valid_wacz_packages(spark, tmp_path, many_partitions):
    long_text = random_text(1, 400_000)
    rows = [
        (1, "http://a.example/1", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
        (5, "http://a.example/5", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
        (
            None,
            "http://a.example/ x\r\nWARC-Type: forged",
            "<p>é</p>\r\n\r\nWARC/1.1\r\n",
        ),
        (2, None, None),
        (3, "", ""),
        (4, "http://b.example/", long_text),
        (4, "http://b.example/", long_text),
    ]
    manifest = write_packages(
        pages(spark, rows),
        str(tmp_path / "a folder"),
        min_revisit_bytes=1,
        records_per_package=2,
    )
    assert sum(row.records for row in manifest.collect()) == len(rows)
    for path in tmp_path.glob("a folder/packages/*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )

    index = read_index(manifest)
    records = resolve_revisits(read_records(index), "payload").withColumn(
        "html", col("payload").cast("string")
    )
    assert row_multiset(
        records, "page_id", "url", "html", "record_type", "refers_to", "problem"
    ) == {
        (*rows[0], "revisit", 5, None): 1,
        (*rows[1], "response", None, None): 1,
        (
            None,
            "http://a.example/%20x%0D%0AWARC-Type:%20forged",
            rows[2][2],
            "revisit",
            5,
            None,
        ): 1,
        (2, "about:blank", "", "response", None, None): 1,
        (3, "about:blank", "", "response", None, None): 1,
        (*rows[5], "response", None, None): 2,
    }
    assert row_multiset(
        read_records(index.where("url = 'http://a.example/5'")), "page_id"
    ) == {(5,): 1}


def build_external_archive(record_count: int) -> tuple[bytes, bytes]:
    """Build an uncompressed WARC of resource records and an index with 100-byte lines."""
    archive, index = b"", b""
    for number in range(record_count):
        payload = f"note {number}".encode()
        header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:{digest(payload)}\r\n"
        record = (
            f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
            + payload
            + b"\r\n\r\n"
        )
        entry = {
            "filename": "b.warc",
            "offset": str(len(archive)),
            "length": str(len(record)),
        }
        archive = archive + record
        index = index + f"key 2020 {json.dumps(entry):90}\n".encode()
    return archive, index


def read_files(spark, folder, files: dict[str, bytes], **options):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    locations = [(f"file:{folder / name}",) for name in files]
    records = read_records(
        read_index(
            create_df(spark, "location string", [*locations, *locations, (None,)]),
            **options,
        )
    )
    return records.withColumns(
        {
            "file": substring_index("location", "/", -1),
            "text": col("payload").cast("string"),
        }
    )


@pytest.mark.parametrize("split_bytes", [33, 200])
def test_reads_each_index_line_once_regardless_of_splits_or_compression(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    archive, index = build_external_archive(20)
    multi_member_gzip = gzip.compress(index[:550]) + gzip.compress(index[550:])
    files = {
        "plain": build_zip(
            {
                "archive/a.warc": b"",
                "archive/b.warc": archive,
                "indexes/index.cdx": index,
            }
        ),
        "deflated": build_zip(
            {"archive/b.warc": archive, "indexes/i.cdxj": index[:-1]},
            deflated=["indexes/i.cdxj"],
        ),
        "gzipped": build_zip(
            {"archive/b.warc": archive, "indexes/index.cdx.gz": multi_member_gzip}
        ),
    }
    records = read_files(spark, tmp_path, files, split_bytes=split_bytes)
    expected = {
        (name, "resource", f"note {number}"): 1
        for name in files
        for number in range(20)
    }
    assert row_multiset(records, "file", "record_type", "text") == expected


def test_reports_corruption_and_reads_remaining_records(spark, tmp_path):
    archive, index = build_external_archive(2)
    files = {
        "cut": build_zip({"archive/b.warc": archive, "indexes/index.cdx": index})[:-30],
        "no index": build_zip({"archive/b.warc": archive}),
        "altered": build_zip(
            {
                "archive/b.warc": archive.replace(b"note 0", b"note 9"),
                "indexes/index.cdx": index + b"?",
            }
        ),
        "squeezed": build_zip(
            {"archive/b.warc": archive, "indexes/index.cdx": index[:100]},
            deflated=["archive/b.warc"],
        ),
    }
    assert row_multiset(
        read_files(spark, tmp_path, files), "file", "text", "problem"
    ) == {
        ("cut", None, "no ZIP directory at the end of the file"): 1,
        ("no index", None, "the package has no index"): 1,
        ("altered", None, "the payload does not match its digest"): 1,
        ("altered", None, "an index line points to no part of an archive"): 1,
        ("altered", "note 1", None): 1,
        ("squeezed", None, "the archive is compressed as a whole"): 1,
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    assert read_records(
        read_index(write_packages(pages(spark, []), str(tmp_path / "out")))
    ).isEmpty()


def test_job_round_trips_every_page(spark, corpus_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_input_rows(corpus_dir, "pages")
    }
    max_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = Counter()
    for page_id, payload in payloads.items():
        record_fields = (
            ("response", None)
            if max_ids[payload] == page_id
            else ("revisit", max_ids[payload])
        )
        expected[page_id, len(payload), digest(payload), *record_fields, None] += 1
    assert row_multiset(jobs.audit_archive_round_trip(spark, corpus_dir)) == expected

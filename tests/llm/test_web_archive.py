"""Tests for WARC archiving. All records and pages are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import io
import shutil

import pytest
from pyspark.errors import PySparkException

from holdfast.llm import warc
from holdfast.llm.web_archive import WebArchive, archive_pages, archive_records
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import at, column, create_dataframe, get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [
    b"",
    b"same",
    b"same",
    bytes(range(256)) * 20_000,
    b"\r\n\r\nWARC/1.1\r\n\r\n",
    b"same",
]


def record(index: int, payload: bytes) -> bytes:
    block = b"HTTP/1.0 200 OK\r\nX-Odd:  \xff%d \r\n\r\n%b" % (index, payload)
    header = b"WARC/1.0\r\ncontent-type: application/http\r\nWARC-Type:response\r\nContent-Length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


def test_records_round_trip_exactly_and_payloads_are_deduplicated(spark, tmp_path):
    warcinfo = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    originals = [
        warcinfo,
        *(record(index, payload) for index, payload in enumerate(PAYLOADS)),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(originals[:3]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, originals[3:])))
    archive = archive_records(
        warc.read_warc(spark, f"{tmp_path}/*.warc*"), str(tmp_path / "archive")
    )

    assert column(archive.records(), "record", "origin", "position") == originals
    stored_payloads = column(
        spark.read.parquet(str(tmp_path / "archive" / "payloads")), "payload"
    )
    assert sorted(stored_payloads) == sorted({*PAYLOADS, b"a\r\n\r\nb"})
    warc.write_warc(
        archive.records().orderBy("origin", "position"), str(tmp_path / "export")
    )
    exported = (
        gzip.decompress(part.read_bytes())
        for part in sorted(tmp_path.glob("export/part-*"))
    )
    assert b"".join(exported) == b"".join(originals)


@pytest.mark.parametrize(
    "damaged",
    [record(1, b"cut off")[:-6], b"no record\r\n\r\n", b"WARC/1.1\r\nWARC-Type: x"],
)
def test_corrupt_file_raises(damaged):
    with pytest.raises(ValueError, match="no complete WARC record"):
        list(warc.parse_records(io.BytesIO(record(0, b"whole") + damaged)))


def test_pages_are_archived_as_valid_response_and_revisit_records(
    spark, tmp_path, any_limits
):
    bodies = [None, "", "é" * 400_000, "tiny", "tiny", *["<p>hot</p>"] * 12]
    urls = [
        None,
        "",
        "http://a.org/\r\n\r\nWARC-Type: forged",
        *["http://a.org/ü"] * 14,
    ]
    rows = [
        {"page_id": n, "url": url, "html": html}
        for n, (url, html) in enumerate(zip(urls, bodies))
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, [*rows, *rows[-3:], {"html": "no id"}], PAGES_SCHEMA)
    )
    archived_df = archive_pages(
        pages_df, str(tmp_path), at(3, 1), revisit_from_bytes=5
    ).records()

    assert archived_df.count() == len(rows)
    for page_id, row in collect_by_id(archived_df, "position").items():
        payload = (bodies[page_id] or "").encode()
        is_revisit = 5 <= page_id < 16
        (parsed,) = warc.parse_records(io.BytesIO(row["record"]))
        fields = dict(
            line.split(": ", 1)
            for line in parsed["header"].decode().split("\r\n\r\n")[0].split("\r\n")[1:]
        )
        assert (row["payload"], parsed["payload"]) == (
            payload,
            b"" if is_revisit else payload,
        )
        assert (fields["WARC-Type"] == "revisit", fields["WARC-Date"]) == (
            is_revisit,
            "2026-03-01T00:00:00Z",
        )
        assert fields.get("WARC-Refers-To") == ("<urn:page:16>" if is_revisit else None)
        assert (
            fields["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )


@pytest.mark.parametrize(
    ("payload", "kept", "problem"),
    [("X''", "true", "damaged"), ("payload", "false", "missing")],
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, payload, kept, problem):
    archive_pages(
        create_dataframe(spark, [{"page_id": 1, "html": "whole"}], PAGES_SCHEMA),
        str(tmp_path / "whole"),
        at(3, 1),
    )
    shutil.copytree(tmp_path / "whole" / "headers", tmp_path / "headers")
    payloads_df = spark.read.parquet(str(tmp_path / "whole" / "payloads")).filter(kept)
    payloads_df.selectExpr("address", "size", f"{payload} AS payload").write.parquet(
        str(tmp_path / "payloads")
    )
    with pytest.raises(PySparkException, match=f"{problem} payload"):
        WebArchive(spark, str(tmp_path)).records().select("payload_digest").collect()


def test_empty_archive_returns_no_rows_and_uses_no_python_udfs(spark, tmp_path):
    archived_df = archive_pages(
        create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path), at(3, 1)
    ).records()
    assert "Python" not in get_physical_plan(archived_df)
    assert archived_df.collect() == []

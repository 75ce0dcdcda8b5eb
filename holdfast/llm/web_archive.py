"""A content-addressed archive of WARC records.

``payloads/`` stores deduplicated payloads, keyed by SHA-256, along with their reference counts.
``headers/`` stores each record's exact header bytes and payload address. Joining the two reconstructs the records
byte for byte. All processing runs in the JVM.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import warc
from holdfast.llm.joins import count_by_key, join_salted
from holdfast.llm.staging import write_new_parquet
from holdfast.sources.files import join_path

_CONTENT_ADDRESS = "unhex(sha2(payload, 256))"
_PAGE_URN = "urn:page:"


def _raise_error_if(condition: str, message: str, otherwise: str) -> str:
    return f"if({condition}, raise_error('{message}: ' || hex(address)), {otherwise})"


class WebArchive:
    """Reader for an existing archive."""

    def __init__(self, spark: SparkSession, folder: str):
        self._headers, self._payloads = (
            spark.read.parquet(join_path(folder, name))
            for name in ("headers", "payloads")
        )

    def records(self) -> DataFrame:
        """Return ``origin``, ``position``, ``header``, ``payload``, ``payload_bytes``, ``payload_digest`` and ``record``.

        For a page archived as a revisit, ``payload`` is the referenced payload and is not included in ``record``.
        A missing payload or hash mismatch raises an error. Payloads are validated and sized before the join, so their
        bytes are shuffled only when selected. The join is salted to spread heavily shared payloads across tasks.
        """
        validated_payload = _raise_error_if(
            f"{_CONTENT_ADDRESS} != address", "damaged payload", "payload"
        )
        payloads = self._payloads.selectExpr(
            "address", "size", f"{validated_payload} AS payload"
        ).selectExpr(
            "*", "bigint(length(payload)) AS payload_bytes", "sha1(payload) AS sha1"
        )
        joined = join_salted(
            self._headers, payloads, "address", "origin, position", "left"
        )
        content = F.expr("if(holds_payload, payload, X'')")
        return joined.filter(
            _raise_error_if("isnull(payload_bytes)", "missing payload", "true")
        ).select(
            "origin",
            "position",
            "header",
            "payload",
            "payload_bytes",
            warc.base32(F.col("sha1")).alias("payload_digest"),
            F.concat("header", content, F.lit(warc.RECORD_END.encode())).alias(
                "record"
            ),
        )


def _store_payloads(df: DataFrame, folder: str) -> DataFrame:
    """Write distinct payloads, deduplicating map-side before the shuffle. A CRC32 check detects address collisions."""
    validated_payload = _raise_error_if(
        "min(crc32(payload)) != max(crc32(payload))",
        "different payloads",
        "any_value(payload)",
    )
    payloads = count_by_key(
        df,
        "address",
        "max(position) AS last_position",
        f"{validated_payload} AS payload",
    )
    return write_new_parquet(payloads, join_path(folder, "payloads"))


def archive_records(records: DataFrame, folder: str) -> WebArchive:
    """Archive ``warc.read_warc`` rows in a new folder. Null headers and payloads become empty; duplicate rows are kept."""
    df = records.selectExpr(
        "origin",
        "position",
        "nvl(header, X'') AS header",
        "nvl(payload, X'') AS payload",
    )
    df = df.selectExpr("*", f"{_CONTENT_ADDRESS} AS address", "true AS holds_payload")
    _store_payloads(df, folder)
    write_new_parquet(df.drop("payload"), join_path(folder, "headers"))
    return WebArchive(records.sparkSession, folder)


def _page_header(captured_at: datetime) -> Column:
    is_revisit = ~F.col("holds_payload")
    length = F.col("payload_bytes")
    http_header = warc.header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": length},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string(f"<{_PAGE_URN}%d>", "position"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.expr(
            r"nvl(replace(replace(nullif(url, ''), '\r', '%0D'), '\n', '%0A'), 'about:blank')"
        ),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string(f"<{_PAGE_URN}%d>", "last_position")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), warc.base32(F.col("sha1"))),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(length),
    }
    return F.concat(warc.header_block("WARC/1.1", fields), http_header).cast("binary")


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, revisit_from_bytes: int = 0
) -> WebArchive:
    """Archive one record per ``page_id`` in a new folder, with the full UTF-8 ``html`` as its payload.

    When pages share a payload of at least ``revisit_from_bytes``, the largest id becomes the response record and the
    rest become revisit records. Null html is treated as empty. A null or empty ``url`` becomes ``about:blank``, and
    line breaks in URLs are percent-encoded. Duplicate rows produce a single record.
    """
    df = pages.filter("page_id IS NOT NULL").selectExpr(
        "bigint(page_id) AS position", "url", "coalesce(binary(html), X'') AS payload"
    )
    df = df.selectExpr("*", f"{_CONTENT_ADDRESS} AS address")
    shared_payloads = _store_payloads(df, folder).drop("payload").filter("size > 1")
    metadata = df.selectExpr(
        "* EXCEPT (payload)",
        "length(payload) AS payload_bytes",
        "sha1(payload) AS sha1",
    )
    flagged_pages = join_salted(
        metadata.distinct(), shared_payloads, "address", "position", "left"
    ).selectExpr(
        "*",
        f"position = nvl(last_position, position) OR payload_bytes < {int(revisit_from_bytes)} AS holds_payload",
    )
    headers = flagged_pages.withColumns(
        {"origin": F.lit("pages"), "header": _page_header(captured_at)}
    )
    write_new_parquet(
        headers.select("origin", "position", "header", "address", "holds_payload"),
        join_path(folder, "headers"),
    )
    return WebArchive(pages.sparkSession, folder)


def extract_page_id(header: Column, field: str) -> Column:
    """The page whose record a field such as ``WARC-Refers-To`` names, or null."""
    return F.regexp_extract(
        warc.header_field(header, field), rf"<{_PAGE_URN}(-?\d+)>", 1
    ).try_cast("long")

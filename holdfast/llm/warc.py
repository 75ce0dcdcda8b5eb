"""Read and write WARC 1.1 (ISO 28500). A record is a combined WARC and HTTP header, a payload and a terminator."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.batches import CHUNK_BYTES, Batches

LINE_END = "\r\n"
RECORD_END = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to upper-case base32 (RFC 4648), 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END))


def header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC field, or null. The HTTP header is not searched."""
    warc_header = F.substring_index(header.cast("string"), RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record's ``position``, ``header`` and ``payload``. Corrupt input raises instead of dropping records."""
    position, terminator = 0, RECORD_END.encode()
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(terminator)
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(terminator)) != terminator:
            raise ValueError(f"no complete WARC record at byte {position}")
        http_header, blank_line, _ = block.partition(terminator)
        payload_start = (
            len(http_header) + len(blank_line)
            if _HTTP_CONTENT_TYPE.search(header)
            else 0
        )
        yield {
            "position": position,
            "header": header + block[:payload_start],
            "payload": block[payload_start:],
        }
        position += len(header) + len(block) + len(terminator)


def _parse_files(files: Batches) -> Iterator[pa.RecordBatch]:
    for path, content in (
        file for batch in files for file in zip(batch["path"], batch["content"])
    ):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        buffer = []
        buffered_bytes = 0
        for record in parse_records(
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        ):
            if buffered_bytes > CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append({"origin": path.as_py(), **record})
            buffered_bytes += len(record["header"]) + len(record["payload"])
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``origin``, ``position``, ``header`` and ``payload``.

    Each task loads a whole file into memory as stored, so files should stay within the customary 1 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_files, "origin string, position long, header binary, payload binary"
    )


def write_warc(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write the ``record`` bytes unchanged to a new folder, one WARC file per partition."""
    without_terminator = (
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    records.selectExpr(without_terminator).write.text(
        folder, compression=compression, lineSep=RECORD_END
    )

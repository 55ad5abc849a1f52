"""Read and write WARC archives. Tasks stream one record at a time, so files can be of any size."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foreloom.llm.tasks import CHUNK_BYTES, ship_package
from foreloom.sources.folders import Folder, publishing

DAMAGED = "damaged"

_RECORD_SCHEMA = (
    "file string, position long, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, fields array<struct<name: string, value: string>>, "
    "http_head string, payload binary"
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$"
)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
_MAX_LINE_BYTES = 2**26
_COMPRESSION_LEVEL = 4


def format_record(fields: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC 1.1 record to bytes. Null fields are omitted, and line breaks in values become spaces."""
    fields = fields | {"Content-Length": F.octet_length(block).cast("string")}
    lines = [
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write the binary ``record`` column to one ``.warc.gz`` per partition, with one gzip member per record.

    Each task renames its file only once it is complete, so task retries are safe. The output
    directory replaces any existing one only after all tasks have finished.
    """
    spark = records.sparkSession
    ship_package(spark)
    with publishing(spark, path) as staging_path:
        folder = Folder(spark, staging_path)
        folder.create()
        uri = folder.uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _write_archive(batches, uri, TaskContext.get().partitionId())
            yield from ()

        records.select("record").mapInArrow(write_partition, "unused int").write.format(
            "noop"
        ).mode("overwrite").save()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files under a path.

    Each row has the ``file``, the record's ``position`` in it, the main header fields as columns,
    all header fields as ``fields``, and the block split into ``http_head`` and ``payload``. Chunked
    transfer encoding is decoded, but content encoding is not. If a file is truncated or malformed,
    its last row has the ``record_type`` `DAMAGED` and the error message as its payload.
    """
    ship_package(spark)
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            for position, (record, record_bytes) in enumerate(_read_archive(uri)):
                rows.append(record | {"file": uri, "position": position})
                buffered_bytes += record_bytes
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("uri")).mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder_uri: str, partition_id: int
) -> None:
    records = (
        record.as_py() for batch in batches for record in batch["record"].drop_null()
    )
    gzip_members = (
        gzip.compress(record, _COMPRESSION_LEVEL, mtime=0) for record in records
    )
    if (first_member := next(gzip_members, None)) is None:
        return
    fs, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_attempt-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        stream.write(first_member)
        stream.writelines(gzip_members)
    fs.move(temp_path, f"{folder}/part-{partition_id:05}.warc.gz")


def _read_archive(uri: str) -> Iterator[tuple[dict, int]]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=2**20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield _read_record(stream)
                elif line.strip():
                    raise ValueError("A record does not begin with its WARC version")
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            yield {"record_type": DAMAGED, "payload": str(error).encode()}, 0


def _read_record(stream: BinaryIO) -> tuple[dict, int]:
    """Parse a record starting after its version line, and return it with its size in bytes."""
    fields, header_size = [], 0
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip():
        header_size += len(line)
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".lstrip())
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    warc_headers = dict(fields)
    if not warc_headers.get("content-length", "").isdecimal():
        raise ValueError("A record does not state its length")
    content_length = int(warc_headers["content-length"])
    block = b"".join(_read_exactly(stream, content_length))
    http_head, payload = None, block
    if warc_headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_head, payload = (*_HEADER_END_PATTERN.split(block, maxsplit=1), b"")[
            :2
        ]
        http_head = raw_http_head.decode(errors="replace")
        if _CHUNKED_ENCODING_PATTERN.search(raw_http_head):
            payload = _decode_chunked_body(payload)
    record = {
        "record_id": warc_headers.get("warc-record-id"),
        "record_type": warc_headers.get("warc-type"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "date": warc_headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": warc_headers.get("warc-refers-to"),
        "fields": fields,
        "http_head": http_head,
        "payload": payload,
    }
    return record, header_size + content_length


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Return the body unchanged if truncated or already decoded by the crawler."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + chunk_size
        chunks.append(body[size_match.end() : offset])
    return body


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate memory far beyond the file size."""
    while length:
        if not (chunk := stream.read(min(length, CHUNK_BYTES))):
            raise EOFError("A record is shorter than it says")
        length -= len(chunk)
        yield chunk

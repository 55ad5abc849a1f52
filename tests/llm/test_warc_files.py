"""HTTP body decoding and task retries for WARC files. All responses, including malformed ones, are synthetic."""

import pyarrow as pa
import pytest

from foreloom.llm.warc_files import _write_archive, read_archives

CHUNKED_HEADERS = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: example\r\n\r\n"
)
PLAIN_HEADERS = b"HTTP/1.1 200 OK\r\nX-Crawler-Transfer-Encoding: chunked\r\n\r\n"
CHUNKED_BODY = b"3;note=1\r\n<p>\r\nA\r\n\r\n0\r\nhello\r\n0\r\nExpires: never\r\n\r\n"
EXPECTED_PAYLOADS = {
    CHUNKED_HEADERS + CHUNKED_BODY: b"<p>\r\n0\r\nhello",
    CHUNKED_HEADERS + b"0\r\n\r\n": b"",
    CHUNKED_HEADERS: b"",
    CHUNKED_HEADERS + CHUNKED_BODY[:20]: CHUNKED_BODY[:20],
    CHUNKED_HEADERS + b"face\r\njoined already": b"face\r\njoined already",
    PLAIN_HEADERS + CHUNKED_BODY: CHUNKED_BODY,
}


def response(block: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_decodes_only_complete_chunked_bodies(spark, tmp_path):
    (tmp_path / "bodies.warc").write_bytes(b"".join(map(response, EXPECTED_PAYLOADS)))
    rows = read_archives(spark, str(tmp_path)).orderBy("position").collect()
    assert [row.payload for row in rows] == list(EXPECTED_PAYLOADS.values())


def test_archive_writes_are_idempotent_across_task_failures_and_retries(
    spark, tmp_path
):
    batch = pa.record_batch(
        {"record": [response(PLAIN_HEADERS + b"one"), response(PLAIN_HEADERS + b"two")]}
    )

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        _write_archive(yield_batch_then_fail(), tmp_path.as_uri(), 0)
    for _ in range(2):
        _write_archive(iter([batch]), tmp_path.as_uri(), 0)
    assert [row.payload for row in read_archives(spark, str(tmp_path)).collect()] == [
        b"one",
        b"two",
    ]

"""Writing, reading and assembling WARC records. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

from foreloom.functions.frames import create_from_records
from foreloom.llm import jobs
from foreloom.llm.warc import archive_pages, assemble_captures
from foreloom.llm.warc_files import DAMAGED, read_archives
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_HTML = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
EDGE_CASE_PAGES = [
    (7, "https://example.com/a?b=c#d", EDGE_CASE_HTML),
    (3, "https://example.com/x\r\nWARC-Type: resource", EDGE_CASE_HTML),
    (None, "", EDGE_CASE_HTML),
    (4, None, None),
    (5, "no url", ""),
    (6, "https://example.com/long", generate_text(700_000, "long")),
    (8, "https://example.com/twice", "\r\n\r\n<p>"),
    (8, "https://example.com/twice", "\r\n\r\n<p>"),
    *((page_id, "https://example.com/hot", "<p>hot</p>") for page_id in range(10, 30)),
]


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(
    record_type: str, record_id: str, *linked_ids: str, body: bytes = b""
) -> bytes:
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id:\r\n {record_id}",
        *(f"WARC-Concurrent-To: {linked_id}" for linked_id in linked_ids),
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *fields, f"Content-Length: {len(body)}", "", ""]
        ).encode()
        + body
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, any_plan):
    pages_df = create_from_records(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS record"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in EDGE_CASE_PAGES
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha1_base32(payload), *type_and_reference, 1)
        )
    result_df = jobs.warc_round_trip(spark, str(tmp_path), f"{tmp_path}/a folder")
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_writes_one_gzip_member_per_record_and_no_revisits_for_small_payloads(
    spark, tmp_path
):
    pages_df = create_from_records(
        spark,
        [(1, "https://example.com/a?b", "hi"), (2, "https://example.com", "hi")],
        PAGES_SCHEMA,
    )
    archive_pages(pages_df.coalesce(1), f"{tmp_path}/out", min_revisit_bytes=3)
    (archive,) = (tmp_path / "out").iterdir()
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.split()[2] for member in members] == [
        b"request",
        b"response",
        b"metadata",
    ] * 2
    assert members[0].endswith(
        b"\r\n\r\nGET /a?b HTTP/1.1\r\nHost: example.com\r\n\r\n\r\n\r\n"
    )

    captures = (
        assemble_captures(read_archives(spark, f"{tmp_path}/out"))
        .orderBy("capture.position")
        .collect()
    )
    assert [(row.capture.payload, row.metadata[0].payload) for row in captures] == [
        (b"hi", b"page-id: 1\r\n"),
        (b"hi", b"page-id: 2\r\n"),
    ]
    response = captures[0].capture
    assert dict(response.fields)["warc-payload-digest"] == f"sha1:{sha1_base32(b'hi')}"
    assert uuid.UUID(response.record_id.strip("<>")).version == 8


def test_joins_records_to_captures_across_files_in_either_link_direction(
    spark, tmp_path
):
    captures = [
        record("response", "a"),
        record("response", "b", "ask-b"),
        record("resource", "lone"),
    ]
    other_records = [
        record("warcinfo", "info"),
        *[record("request", "ask-a", "a")] * 2,
        record("metadata", "note-a", "ask-a"),
        record("request", "ask-b"),
        record("metadata", "note-b2", "b", "ask-b"),
        record("metadata", "note-b1", "b"),
        record("request", "orphan", "gone"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(captures))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(other_records)))
    captures_df = assemble_captures(read_archives(spark, str(tmp_path)))
    assert sorted(
        captures_df.select(
            "capture.record_id", "requests.record_id", "metadata.record_id"
        ).collect()
    ) == [
        ("a", ["ask-a"], ["note-a"]),
        ("b", ["ask-b"], ["note-b1", "note-b2"]),
        ("lone", [], []),
    ]


def test_skewed_capture_is_split_across_rows_without_data_loss(spark, tmp_path):
    metadata_records = [record("metadata", f"note-{i}", "hot") for i in range(200)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([record("response", "hot"), *metadata_records])
    )
    sizes = [
        len(row.metadata)
        for row in assemble_captures(read_archives(spark, str(tmp_path)), 20).collect()
    ]
    assert sum(sizes) == 200 and max(sizes) < 40


def test_shared_linked_id_does_not_join_records_to_wrong_capture(
    spark, tmp_path, any_plan
):
    records = [record("warcinfo", "crawl"), record("request", "ask-all")]
    for record_id in map(str, range(30)):
        records += [
            record("response", record_id, "crawl", "ask-all"),
            record("request", f"ask-{record_id}", record_id, "crawl"),
        ]
        records.append(
            record(
                "metadata", f"note-{record_id}", f"ask-{record_id}", "ask-all", "crawl"
            )
        )
    records += [
        record("response", "late", "lost"),
        record("metadata", "note-late", "lost"),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    captures_df = assemble_captures(read_archives(spark, str(tmp_path)))
    expected = [
        (record_id, [f"ask-{record_id}", "ask-all"], [f"note-{record_id}"])
        for record_id in sorted(map(str, range(30)))
    ]
    actual = sorted(
        captures_df.select(
            "capture.record_id", "requests.record_id", "metadata.record_id"
        ).collect()
    )
    assert actual == [*expected, ("late", [], ["note-late"])]


def test_corrupt_archive_yields_valid_records_then_damaged_marker(spark, tmp_path):
    valid_record = record("response", "a", body=b"whole")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-7])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk\r\n")
    (tmp_path / "unmeasured.warc").write_bytes(
        valid_record + valid_record.replace(b"Length: 5", b"Length: -5")
    )
    rows = read_archives(spark, str(tmp_path)).orderBy("file", "position").collect()
    assert [row.record_type for row in rows] == ["response", DAMAGED] * 4


def test_empty_input_produces_no_captures(spark, tmp_path):
    create_from_records(spark, [], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert jobs.warc_round_trip(spark, str(tmp_path)).collect() == []

"""Archive web pages as WARC transactions, and assemble the records of any archive into captures."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreloom.llm.corpus import sanitize_text
from foreloom.llm.warc_files import format_record, write_archives
from foreloom.scaling.lookup import join_shuffled, join_materialized
from foreloom.sources.scratch import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_LINKED_CAPTURE_ID_SQL = """CASE
    WHEN bool_or(capture_id = link) THEN link
    WHEN min(capture_id) = max(capture_id) THEN min(capture_id)
END"""


def base32_sha1(hex_digest_col: str) -> Column:
    """Convert a column of hexadecimal SHA-1 digests to the Base32 encoding that WARC tools expect."""
    groups = [
        F.lpad(F.conv(F.substring(hex_digest_col, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*groups), *_BASE32_DIGITS)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    capture_time: datetime | None = None,
) -> None:
    """Write a request, a response and a metadata record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the smallest id gets the response record and the others get revisit records.
    The metadata record stores the page id. Records are dated ``capture_time``, which defaults to now.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and null ids sort last.
    Record ids are derived from the row's content, so duplicate rows produce identical records.
    """
    date = F.lit(
        f"{(capture_time or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    url = F.regexp_replace(sanitize_text("url"), r"[\x00-\x20\x7F]", "%20")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    page_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    by_content = hashed_pages.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("content")
    duplicates = (
        by_content.agg(F.min(page_key).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    annotated_pages = join_materialized(
        hashed_pages, materialize(duplicates), ["content"], "page_id, url"
    ).withColumns(
        {
            "sha1": F.sha1("payload"),
            "name": _page_hash(page_key),
            "original_name": F.when(
                F.col("original") != page_key, _page_hash(F.col("original"))
            ),
        }
    )
    write_archives(
        annotated_pages.select(
            F.explode_outer(F.array(*_format_page_records(date))).alias("record")
        ),
        path,
    )


def parse_page_id(metadata_payload: Column) -> Column:
    """Extract the page id from the payload of a metadata record written by `archive_pages`."""
    return F.regexp_extract(
        metadata_payload.cast("string"), r"(?m)^page-id: (-?\d+)", 1
    ).try_cast("long")


def assemble_captures(records: DataFrame, max_nested: int = 1000) -> DataFrame:
    """Return one row per response, revisit or resource record, with its related records nested.

    Each row holds the record as ``capture``, its ``requests`` and ``metadata`` records sorted by
    id, and, for a revisit, the row of its ``original``. All input columns are carried through, not
    just ``record_id``, ``record_type``, ``concurrent_to`` and ``refers_to``, so drop payloads first
    if they are not needed. Records may be in any file and in any order.

    Crawlers link in either direction, so a record belongs to a capture if either references the other.
    It may also reference a third record that the capture references, and metadata may reference the
    capture's request. Indirect links shared by several captures, such as a crawl-wide id, are ignored.

    Missing related records yield an empty list or a null, and orphan records are dropped. Duplicate
    captures are preserved, but their related records are deduplicated. If a capture has more than
    ``max_nested`` links, its related records are split across several rows, numbered by ``part``.
    """
    links = F.array_distinct(
        F.array_prepend(F.coalesce("concurrent_to", F.array()), F.col("record_id"))
    )
    record_struct = F.struct("*").alias("record")
    staged_records = materialize(
        records.select("record_id", "record_type", links.alias("links"), record_struct)
    )
    captures = staged_records.filter(F.col("record_type").isin(*CAPTURE_TYPES))

    capture_links = materialize(
        captures.selectExpr("record_id AS capture_id", "explode(links) AS link")
        .dropna()
        .distinct()
    )
    request_links = _resolve_capture_links(
        staged_records.filter("record_type = 'request'"), capture_links
    )
    metadata_links = _resolve_capture_links(
        staged_records.filter("record_type = 'metadata'"),
        capture_links.union(request_links),
    )
    all_links = materialize(
        request_links.union(metadata_links)
        .union(capture_links.filter("link != capture_id"))
        .distinct()
    )

    skewed_captures = materialize(
        all_links.groupBy("capture_id").count().filter(f"count > {max_nested}")
    )
    salt_expr = f"int(coalesce(pmod(xxhash64(record_id), ceil(count / {max_nested})), 0)) AS part"
    salted_links = join_materialized(
        all_links, skewed_captures, ["capture_id"], "record_id"
    ).selectExpr("capture_id", "record_id", salt_expr)
    deduped_records = materialize(
        staged_records.filter("record_type IN ('request', 'metadata')").dropDuplicates(
            ["record_id"]
        )
    )
    related_records = join_shuffled(
        salted_links, deduped_records, ["record_id"], "capture_id", "inner"
    )
    by_capture_part = related_records.groupBy(
        F.col("capture_id").alias("record_id"), "part"
    )
    nested = materialize(
        by_capture_part.agg(
            _collect_records("request").alias("requests"),
            _collect_records("metadata").alias("metadata"),
        )
    )

    assembled = captures.join(nested, "record_id", "left").selectExpr(
        "record AS capture",
        "coalesce(requests, array()) AS requests",
        "coalesce(metadata, array()) AS metadata",
        "coalesce(part, 0) AS part",
    )
    return _resolve_revisits(materialize(assembled))


def _resolve_capture_links(records: DataFrame, capture_links: DataFrame) -> DataFrame:
    """Match records to captures. Each referenced id resolves to at most one capture, which limits join fan-out."""
    capture_by_link = (
        capture_links.groupBy("link")
        .agg(F.expr(_LINKED_CAPTURE_ID_SQL).alias("capture_id"))
        .dropna()
    )
    record_links = records.selectExpr(
        "record_id", "explode(record.concurrent_to) AS link"
    )
    return join_shuffled(
        record_links, capture_by_link, ["link"], "record_id", "inner"
    ).select("capture_id", "record_id")


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    revisits = captures.withColumn("original_id", F.col("capture.refers_to")).filter(
        "original_id IS NOT NULL"
    )
    candidates = captures.selectExpr(
        "capture.record_id AS original_id", "struct(*) AS original"
    )
    referenced_ids = materialize(revisits.select("original_id").distinct())
    originals = join_materialized(
        candidates, referenced_ids, ["original_id"], "original", "left_semi"
    ).groupBy("original_id")
    first_parts = materialize(
        originals.agg(F.min_by("original", "original.part").alias("original"))
    )
    resolved = join_materialized(
        revisits, first_parts, ["original_id"], "capture.record_id"
    ).drop("original_id")
    return resolved.unionByName(
        captures.filter("capture.refers_to IS NULL"), allowMissingColumns=True
    )


def _collect_records(record_type: str) -> Column:
    keyed_record = F.when(
        F.col("record_type") == record_type, F.struct("record.record_id", "record")
    )
    return F.array_sort(F.collect_set(keyed_record))["record"]


def _page_hash(page_key: Column) -> Column:
    return F.md5(
        F.concat_ws(" ", F.hex("content"), page_key["url"], page_key["page_id"])
    )


def _record_id(page_hash_col: str, type_digit: int) -> Column:
    """Format a page hash as a version 8 UUID whose last digit distinguishes the page's records."""
    uuid_template = f"<urn:uuid:$1-$2-8$3-8$4-$5\\{type_digit}>"
    return F.regexp_replace(
        page_hash_col, "^(.{8})(.{4})(.{3})(.{3})(.{11}).*", uuid_template
    )


def _format_page_records(date: Column) -> list[Column]:
    """Serialize a page's request, response (or revisit) and metadata records."""
    capture_id = _record_id("name", 0)
    is_revisit = F.col("original_name").isNotNull()

    def build_record(
        record_type: Column,
        record_id: Column,
        content_type: str,
        block: Column,
        fields: dict,
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": F.col("url"),
        }
        return format_record(
            common_fields | fields | {"Content-Type": F.lit(content_type)},
            block.cast("binary"),
        )

    host, target = (
        F.regexp_extract("url", r"^[^/]*//(?:[^/?#]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = F.format_string("GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", target, host)
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    response = F.concat(
        F.format_string(header_template, F.octet_length("payload")).cast("binary"), body
    )
    payload_fields = {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original_name", 0),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    metadata = F.concat_ws("", F.lit("page-id: "), "page_id", F.lit("\r\n"))
    link_fields = {"WARC-Concurrent-To": capture_id}
    record_type = F.when(is_revisit, "revisit").otherwise("response")
    return [
        build_record(
            F.lit("request"),
            _record_id("name", 1),
            "application/http; msgtype=request",
            request,
            link_fields,
        ),
        build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            response,
            payload_fields,
        ),
        build_record(
            F.lit("metadata"),
            _record_id("name", 2),
            "application/warc-fields",
            metadata,
            link_fields,
        ),
    ]

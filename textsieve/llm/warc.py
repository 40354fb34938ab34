"""A content-addressed archive of web pages with WARC records.

Payload bytes are stored once, under their SHA-256 digest. Record headers are
kept apart, byte for byte, one per page. Reading joins both, so each original
record can be put together again; a payload that doesn't match its digest
stops the read.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.session import read_table, work_path

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    # Five bytes are ten hex digits or eight base32 digits.
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*groups), DIGITS32, BASE32)


def record_id(page: Column) -> Column:
    """The id of a page's record, made from the page's id."""
    hexed = F.md5(F.coalesce(page.cast("string"), F.lit("")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        hexed, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _header(record_type: Column, url: Column, page: Column, digest: Column, size: Column,
            refers_to: Column, date: str) -> Column:
    """The exact bytes of a record's header, up to and with the empty line."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    revisit = record_type == "revisit"
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", record_type),
        line("WARC-Record-ID", record_id(page)), line("WARC-Date", F.lit(date)),
        # A line break in an address would end the header line.
        F.coalesce(line("WARC-Target-URI", F.regexp_replace(url, r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", record_id(refers_to)),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        )).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(size.cast("string"))),
        F.lit("\r\n")).cast("binary")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = 0, date: datetime | None = None) -> None:
    """Write a record for each page into the folder ``path``, which must be new.

    ``payloads`` holds each distinct payload once, ``records`` the headers. Of
    pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it; smaller
    payloads are all responses. A null page text is an empty payload. Rows
    that repeat the smallest id are responses too, and so are rows without an
    id if none of their payload's rows has one; other rows without an id are
    revisits. A null address leaves out its header line. ``date`` is when the
    pages were fetched, by default now.
    """
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    keyed = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Copies are joined within each task before the shuffle.
    keyed.groupBy("digest").agg(
        F.first("payload").alias("payload"), F.min("page").alias("first_page"),
    ).write.parquet(f"{path}/payloads")

    stored = pages.sparkSession.read.parquet(f"{path}/payloads").select(
        "digest", "first_page", F.octet_length("payload").cast("long").alias("size"),
        base32_sha1(F.col("payload")).alias("sha1"))
    found = keyed.select("page", "url", "digest").join(stored, "digest")
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page").eqNullSafe(F.col("first_page"))
    kind = F.when(revisit, "revisit").otherwise("response")
    refers_to = F.when(revisit, F.col("first_page"))
    found.select(
        "page", "digest", kind.alias("record_type"), refers_to.alias("refers_to"),
        _header(kind, F.col("url"), F.col("page"), F.col("sha1"), F.col("size"), refers_to, stamp).alias("header"),
    ).write.parquet(f"{path}/records")


def record_bytes(record_type: Column, header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file; a revisit has no payload of its own."""
    body = F.when(record_type == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header, body, F.lit(b"\r\n\r\n"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive, put together again.

    Returns ``page``, ``record`` (the record as it stands in a WARC file),
    ``payload`` (also that of the page which a revisit refers to), and what the
    record's bytes say: ``record_type``, ``payload_bytes``, ``payload_digest``
    (base32 SHA-1) and ``refers_to``. An error is raised for a payload that
    doesn't have the digest it is stored under, and for a record whose header
    doesn't fit its payload or the page it refers to.
    """
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.when(intact, F.col("digest")).otherwise(
            F.raise_error(F.lit("a stored payload doesn't match its digest")).cast("binary")).alias("digest"),
        "payload", base32_sha1(F.col("payload")).alias("sha1"))
    records = spark.read.parquet(f"{path}/records").join(payloads, "digest").withColumn(
        "record", record_bytes(F.col("record_type"), F.col("header"), F.col("payload")))

    head = F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1)
    body_bytes = F.octet_length("record") - F.octet_length(head) - 8

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract(head, rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))

    revisit = field("WARC-Type") == "revisit"
    fits = ((field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("sha1")))
            & (field("Content-Length").cast("long") == body_bytes)
            & (revisit | (body_bytes == F.octet_length("payload")))
            & field("WARC-Refers-To").eqNullSafe(F.when(revisit, record_id(F.col("refers_to")))))
    kind = F.when(fits, field("WARC-Type")).otherwise(F.raise_error(F.lit("a record's header doesn't fit it")).cast("string"))
    return records.select(
        "page", "record", "payload", kind.alias("record_type"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substr(field("WARC-Payload-Digest"), F.lit(6)).alias("payload_digest"), "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in a new folder, read the archive back and list its records."""
    path = work_path(spark, "warc", uuid.uuid4().hex)
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")

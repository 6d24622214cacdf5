"""Write web pages to WARC archives without storing any payload twice, and read them back.

Pages with equal payloads share a SHA-1 digest.  Their headers meet at the
digest, one page of each group keeps its payload as a ``response`` record, and
the others become ``revisit`` records that refer to it.  Reading joins the
revisits to their responses again, so every page gets its full payload's size
and digest.

Archives are compressed as a whole.  They are written with Spark's text writer, whose record separator is the
blank line that ends a WARC record, and read as binary files, so any storage
that Spark reaches will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.stored import stored
from shelfline.sources.shipping import ship_package

# Smallest payload that is replaced by a revisit record.
MIN_REVISIT_BYTES = 0
# Keeps archives small enough to be read as a whole by one task.
RECORDS_PER_ARCHIVE = 5000

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _base32(hex_digest: Column) -> Column:
    """Base32 text of a hexadecimal SHA-1; five hex digits make four base32 digits."""

    def digit(place: Column) -> Column:
        group = F.conv(F.substr(hex_digest, F.floor(place / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        value = F.floor(group / F.element_at(F.array(*[F.lit(1 << s) for s in (15, 10, 5, 0)]), place % 4 + 1)) % 32
        return F.substr(F.lit(BASE32), value.cast("int") + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), digit), "")


def _record(kind: Column, page: Column, url: Column, digest: Column, original: Column, date: str, html: Column) -> Column:
    """Text of a whole record, without the blank line that ends it."""
    record_id = lambda of: F.concat(F.lit("<urn:page:"), F.coalesce(of.cast("string"), F.lit("")), F.lit(">"))
    revisit = kind == "revisit"
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    length = F.when(revisit, F.lit(len(HTTP_HEADER))).otherwise(F.octet_length(html) + len(HTTP_HEADER))
    lines = F.concat_ws(
        "\r\n", F.lit(VERSION), field("WARC-Type", kind), field("WARC-Record-ID", record_id(page)),
        F.lit(f"WARC-Date: {date}"), field("WARC-Target-URI", F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, field("WARC-Refers-To", record_id(original))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"), field("Content-Length", length.cast("string")))
    return F.concat(lines, F.lit("\r\n\r\n" + HTTP_HEADER), F.when(revisit, F.lit("")).otherwise(html))


def write_archives(pages: DataFrame, location: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new archives at ``location``.

    A null html is an empty payload.  Of the pages with equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the largest page_id keeps
    the payload.  Rows without a page_id always keep theirs, as do all rows
    that repeat the page_id which keeps it.
    """
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    originals = digested.groupBy("sha1").agg(F.max("page_id").alias("original")) \
        .select("sha1", "original", _base32(F.col("sha1")).alias("digest"))
    # Stored, so that Spark can split the pages of a very common payload.
    originals = stored(originals, "payload-originals")
    revisit = (F.col("page_id") != F.col("original")) & (F.octet_length("html") >= min_revisit_bytes)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    digested.join(originals, "sha1") \
        .withColumn("kind", F.when(revisit, "revisit").otherwise("response")) \
        .select(_record(*map(F.col, ("kind", "page_id", "url", "digest", "original")), date, F.col("html")).alias("value")) \
        .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE) \
        .option("compression", "gzip").text(location)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and payload of each record, cut by its stated length."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:body].decode().split("\r\n")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:] if line)}
        end = body + int(fields["content-length"])
        yield fields, content[content.index(b"\r\n\r\n", body, end) + 4:end]
        at = end + len(RECORD_END)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """(page_id, record_type, payload_bytes, payload_digest, refers_to), one row per record as stored.

    Size and digest of a response are taken from its payload; a revisit has
    no payload of its own, so its size is null and its digest the stated one.
    """
    ship_package(spark)
    names = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]

    def page_of(urn: str) -> int | None:
        number = urn.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def describe(fields: dict[str, str], payload: bytes) -> tuple:
        page_id = page_of(fields["warc-record-id"])
        if fields["warc-type"] == "revisit":
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            return page_id, "revisit", None, digest, page_of(fields["warc-refers-to"])
        return page_id, "response", len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                columns = list(zip(*(describe(*record) for record in parse_archive(gzip.decompress(archive.as_py()))))) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return spark.read.format("binaryFile").load(location).select("content").mapInArrow(
        run, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with the payload size of every revisit filled in from the response it refers to."""
    records = stored(records, "archive-records")
    originals = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")) \
        .agg(F.max("payload_bytes").alias("original_bytes"))
    revisits = records.where("record_type = 'revisit'").join(stored(originals, "response-sizes"), "refers_to", "left") \
        .withColumn("payload_bytes", F.col("original_bytes")).select(*records.columns)
    return records.where("record_type = 'response'").unionAll(revisits)

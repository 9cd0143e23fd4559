"""Web pages to WARC archives in which each payload is stored once, and back.

Only narrow header rows (payload digest and page id) are grouped to find the original of
each payload.  Pages then join their original by digest: the original becomes a response
record, the others revisit records that refer to it.  Spark's text writer puts the
records into gzip files: the two line ends that close a WARC record are its line separator.
"""

from __future__ import annotations

import gzip
import io
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salelift.llm.common import map_rows, read, whole_text
from salelift.session import checkpoint_root

LINE_END = "\r\n"
#: Digits of base 32 as conv() writes them, and as digests in WARC headers do.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one archive file, which a single task reads back.
RECORDS_PER_FILE = 20_000


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1 of binary data: 20 bits, or five hexadecimal digits, at a time."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), CONV_DIGITS, BASE32_DIGITS)


def record_id(page_id: Column, digest: Column) -> Column:
    """A stable record id, made from the page id and the payload digest."""
    name = F.md5(F.concat_ws(" ", page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Give each page (page_id, url, html) its payload size, digest, record type and the page it refers to.

    Of pages with equal payloads, the one with the largest page_id is the response; the
    others revisit it.  Payloads under ``least_bytes`` are always responses.  A null html
    is an empty payload.  Rows that repeat the response's page_id are responses as well;
    pages without an id revisit one that has an id, and are responses if none has.
    """
    payload = whole_text("html")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", base32_sha1(payload).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    originals = pages.groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    revisits = (F.col("payload_bytes") >= least_bytes) & F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return (pages.join(originals, "payload_digest")
            .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisits, F.col("original"))).drop("original"))


def _record(date: Column) -> Column:
    """A resolved page as the text of one WARC record, without the line ends that close it."""
    revisit = F.col("record_type") == "revisit"
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(LINE_END * 2))
    body = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": record_id(F.col("page_id"), F.col("payload_digest")),
        "WARC-Date": date,
        "WARC-Target-URI": F.when(url != "", url),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.when(revisit, record_id(F.col("refers_to"), F.col("payload_digest"))),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "Page-ID": F.col("page_id").cast("string"),
        "Refers-To-Page-ID": F.col("refers_to").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null: the field is left out
    return F.concat(F.concat_ws(LINE_END, F.lit("WARC/1.1"), *lines), F.lit(LINE_END * 2), body)


def write_archives(resolved: DataFrame, folder: str) -> None:
    """Write resolved pages as gzip WARC files into a new folder that all executors can reach."""
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    (resolved.select(_record(now).alias("value")).write.option("lineSep", LINE_END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def records(archive: bytes):
    """(headers, block) of each record in one gzip WARC file."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            headers = {}
            while (line := stream.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, stream.read(int(headers["Content-Length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record: page_id, payload size and digest, record type, refers_to, url and html (null in revisits)."""

    def parse(content):
        for headers, block in records(content):
            http, _, html = block.partition(b"\r\n\r\n")
            size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
            number = {name: int(headers[name]) if name in headers else None for name in ("Page-ID", "Refers-To-Page-ID")}
            revisit = headers["WARC-Type"] == "revisit"
            yield (number["Page-ID"], size, headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                   number["Refers-To-Page-ID"], headers.get("WARC-Target-URI"), None if revisit else html.decode())

    files = spark.read.format("binaryFile").load(folder).select("content")
    return map_rows(files, lambda: parse, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                                          "refers_to bigint, url string, html string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and list the records read back from the archives."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(resolve_revisits(read(spark, data_dir, "pages")), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

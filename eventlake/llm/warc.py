"""Web pages as WARC archives in which each payload is stored once.

Payload digests are shuffled without the pages themselves: they tell which page of each
group of equal payloads is the original.  That page is written as a response; the others
are written as revisit records, which name the original and repeat its digest but not
its payload.

The archives are gzip files of WARC/1.1 records, written and read by Spark, so they can
lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import new_workspace
from eventlake.sources.tables import read_table

#: Smaller payloads are not worth a reference.
LEAST_BYTES = 100
#: Bounds the size of one archive, which is read as a whole.
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest``, ``bytes`` and ``refers_to``.

    ``refers_to`` is the smallest page_id with the same payload, and null for that page
    itself and for payloads under ``least_bytes``.  A null html is an empty payload.
    Rows that repeat a page_id and its payload are all originals; a row without an id
    revisits one that has an id.
    """
    html = F.coalesce("html", F.lit(""))
    headers = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                           F.sha2(html, 256).alias("digest"),
                           F.octet_length(html).cast("long").alias("bytes"))
    originals = (headers.where(F.col("bytes") >= least_bytes).groupBy("digest")
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").select("digest", "original"))
    again = ~F.col("page_id").eqNullSafe(F.col("original"))
    return headers.join(originals, "digest", "left").select(
        "page_id", "url", "html", "digest", "bytes", F.when(again, F.col("original")).alias("refers_to"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write resolved pages to the new folder ``path``, headers made afresh."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    # A record ends in two line breaks: one here, one from the writer.
    (pages.withColumn("block", block)
     .select(F.concat(header, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n")).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Header fields, HTTP header fields and payload of each record of a WARC file."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        fields = _fields(archive[at:body - 4])
        end = body + int(fields["content-length"])
        payload = archive.index(b"\r\n\r\n", body, end) + 4
        yield fields, _fields(archive[body:payload - 4]), archive[payload:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in ``path``: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``.

    A response's digest and length are those of the payload as read; a revisit has no
    payload of its own, and its digest and length are those that it states.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, "
              "payload_digest string, payload_bytes long, payload binary")
    names = [f.split()[0] for f in schema.split(", ")]

    def number(urn: str | None) -> int | None:
        text = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, http, payload in parse_records(gzip.decompress(content.as_py())):
                    whole = fields["warc-type"] == "response"
                    rows.append((
                        number(fields["warc-record-id"]), fields.get("warc-target-uri"),
                        fields["warc-type"], number(fields.get("warc-refers-to")),
                        hashlib.sha256(payload).hexdigest() if whole
                        else fields["warc-payload-digest"].removeprefix("sha256:"),
                        len(payload) if whole else int(http["content-length"]),
                        payload if whole else None))
                if rows:
                    columns = zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64(),
                                               pa.string(), pa.int64(), pa.binary()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages without repeating a payload, and read the archives back."""
    path = new_workspace(spark, "warc")
    write_archives(resolve_revisits(read_table(spark, tables_dir, "pages")), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

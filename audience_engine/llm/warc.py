"""Deduplicated WARC archives.

Pages with equal payloads are stored once. Headers alone are shuffled by payload
digest to choose one response for each payload; the other pages become revisit records
that refer to it. Archives are written by Spark's text writer, whose line separator is
the blank lines that end a WARC record, so they go to any storage that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table, stored
from audience_engine.sources.workspace import new_work_dir

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: Keeps an archive file small enough to be read by one task.
RECORDS_PER_FILE = 20_000
#: Bytes of payload that a reading task hands on at once.
BATCH_BYTES = 8_000_000

RECORD = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``payload``, from its digits in base 32."""
    digest = F.sha1(payload)
    fifths = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(
        F.concat(*fifths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest`` and ``original`` of every page.

    ``original`` is null for a response, else the page whose response has the same
    payload: the largest page_id. Payloads under ``least_bytes`` are never revisits. A
    null html is an empty payload. Rows that repeat an original's page_id and payload
    are responses as well; a page without an id refers to an original like any other.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", base32_sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    shared = stored(
        rows.where(F.col("size") >= least_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1").select("digest", "original"),
        "warc-shared-payloads",
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original")) | (F.col("size") < least_bytes)
    return rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~is_original, F.col("original")).alias("original")
    )


def _record(resolved: DataFrame) -> Column:
    body = F.coalesce(F.col("html"), F.lit(""))
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length(body).cast("string"), F.lit(LINE + LINE),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, body))
    named = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), named(F.col("page_id"))),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), named(F.col("original")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE + LINE), block)


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write a WARC record for every row of ``resolve_revisits`` to new gzipped archives in ``path``."""
    (
        resolved.select(_record(resolved).alias("value"))
        .write.option("lineSep", 2 * LINE).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one open archive, with HTTP headers taken off the payload."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        yield {
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id", "").strip("<>"),
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload": block.partition(b"\r\n\r\n")[2],
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzipped archives in ``path``; a revisit's own payload is empty."""
    text = ["record_type", "record_id", "refers_to", "target_uri", "payload_digest"]
    kind = pa.schema([*[(c, pa.string()) for c in text], ("payload", pa.binary())])

    def parse(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_py())) as archive:
                    for record in records(archive):
                        rows.append(record)
                        size += len(record["payload"])
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kind)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and resolve revisits to their payloads."""
    path = new_work_dir(spark, "warc-archives")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    write_archives(resolve_revisits(pages), path)
    page = lambda c: F.regexp_replace(c, f"^{RECORD_ID}", "").cast(pages.schema["page_id"].dataType)
    read = stored(
        read_archives(spark, path).select(
            page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
            F.length("payload").cast("long").alias("stored_bytes"),
            F.when(F.col("record_type") == "response", base32_sha1(F.col("payload")))
            .otherwise(F.col("payload_digest")).alias("payload_digest"),
        ),
        "warc-headers",
    )
    referred = read.where("record_type = 'revisit'").select("refers_to", "payload_digest").distinct()
    originals = stored(
        referred.join(
            read.where("record_type = 'response'").select(
                F.col("page_id").alias("refers_to"), "payload_digest", F.col("stored_bytes").alias("full_bytes")
            ).distinct(),
            ["refers_to", "payload_digest"],
        ),
        "warc-originals",
    )
    return read.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id",
        F.when(F.col("record_type") == "revisit", F.col("full_bytes"))
        .otherwise(F.col("stored_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to",
    )


ship_by_value(__name__)

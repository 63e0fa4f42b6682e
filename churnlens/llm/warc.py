"""WARC archives of captured pages: writing with revisit records, reading, assembling captures.

A capture is three records, a request, a response (or a revisit of an equal payload) and a
metadata record; the first and last name the second in WARC-Concurrent-To.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import broadcast_if_small

#: A task starts a new archive file after so many records.
FILE_RECORDS = 30_000
#: Pages above LARGE_PAGE bytes go to files of their own, of about FILE_BYTES at most unless one page has more.
#: So no file comes near the 2 GB that Spark can read as one value.
LARGE_PAGE = 1 << 16
FILE_BYTES = 1 << 29
RECORD_COLUMNS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "date string, payload_digest string, http_head string, payload binary"
)
_END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as WARC writes digests."""
    # 10 hexadecimal digits are 8 of base 32, for which conv() counts 0-9 and A-V.
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """The text of one record up to, but without, the two line ends that close it; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <"), record_id, F.lit(">\r\n"),
        *[F.coalesce(line, F.lit("")) for line in lines],
        F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block,
    )


def write_warc(pages: DataFrame, path: str, date: str, smallest_revisit: int = 0) -> None:
    """Write a capture for each row of `pages` (page_id, url, html) as gzipped WARC files below `path`.

    The payload is html in UTF-8, empty if null. Of the rows with equal payloads of at least
    `smallest_revisit` bytes, that with the largest page_id is a response and the others are
    revisits of it; rows that repeat that page_id are responses too. A null url is left out, line
    ends in one become spaces. Rows with a null page_id are responses. Rows equal in every way
    are written each, under one record id.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    url = F.regexp_replace(F.col("url"), r"[\r\n]+", " ")
    rows = pages.select("page_id", url.alias("url"), body.alias("body"), base32_sha1(body.cast("binary")).alias("digest"))
    large = rows.where(F.octet_length("body") >= smallest_revisit)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(broadcast_if_small(repeated.drop("n")), "digest", "left").withColumn("original", F.when(F.col("original") > F.col("page_id"), F.col("original")))
    unnamed = F.concat(F.lit("none:"), F.hex(F.xxhash64("url", "digest")))
    rows = rows.withColumn("id", F.coalesce(_page_urn(F.col("page_id")), unnamed)).withColumn("is_revisit", F.col("original").isNotNull())
    rid, to = F.col("id"), F.concat(F.lit("<"), F.col("id"), F.lit(">"))
    uri, day = ("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))
    sha = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit(_END))
    refers = ("WARC-Refers-To", F.concat(F.lit("<"), _page_urn(F.col("original")), F.lit(">")))
    profile = ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    records = F.array(
        _record("request", F.concat(rid, F.lit(":request")), [day, uri, ("WARC-Concurrent-To", to)], "application/http; msgtype=request", F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + _END))),
        F.when(F.col("is_revisit"), _record("revisit", rid, [day, uri, sha, refers, profile], "application/http; msgtype=response", http)).otherwise(
            _record("response", rid, [day, uri, sha], "application/http; msgtype=response", F.concat(http, F.col("body")))
        ),
        _record("metadata", F.concat(rid, F.lit(":metadata")), [day, uri, ("WARC-Concurrent-To", to)], "application/warc-fields", F.concat(F.lit("pageBytes: "), F.octet_length("body").cast("string"))),
    )

    def write(chosen: DataFrame, file_records: int, mode: str) -> None:
        # The two line ends that close a record are the text writer's line separator.
        writer = chosen.select(F.explode(records).alias("value")).write.mode(mode).option("lineSep", _END)
        writer.option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path)

    size = F.octet_length("body")
    largest = pages.select(F.max(F.octet_length("html"))).first()[0] or 0
    write(rows.where(size <= LARGE_PAGE), FILE_RECORDS, "error")
    if largest > LARGE_PAGE:
        write(rows.where(size > LARGE_PAGE), 3 * max(1, FILE_BYTES // largest), "append")


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, unzipped, in order, as dicts of RECORD_COLUMNS."""
    while line := stream.readline():
        if not line.strip():
            continue  # between records
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        head, payload = None, block
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(_END.encode())
            head = head.decode("utf-8", "replace")
        yield {
            "record_id": headers["warc-record-id"].strip("<>"),
            "record_type": headers["warc-type"],
            "concurrent_to": headers.get("warc-concurrent-to", "").strip("<>") or None,
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "http_head": head,
            "payload": payload,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row (RECORD_COLUMNS) for each record of the gzipped WARC files in `path`.

    A task reads its files one after the other, record by record. A file that breaks off within
    a record or isn't a WARC file raises an error.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                    held.append(record)
                    size += len(record["payload"]) + 1000
                    if size >= 8 << 20:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, RECORD_COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row (capture_id, response, request, metadata) for each response or revisit.

    Requests and metadata records find their response through concurrent_to; where several name
    the same one, the last by record id counts, and where none does, the field is null. Records
    that name a response that isn't there belong to no capture.
    """
    fields = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]
    side = records.where("record_type in ('request', 'metadata') and concurrent_to is not null")
    pick = lambda kind: F.max(F.when(F.col("record_type") == kind, F.struct(*fields))).alias(kind)
    side = side.groupBy(F.col("concurrent_to").alias("capture_id")).agg(pick("request"), pick("metadata"))
    answers = records.where("record_type in ('response', 'revisit')")
    answers = answers.select(F.col("record_id").alias("capture_id"), F.struct(*fields).alias("response"))
    return answers.join(side, "capture_id", "left")


def capture_digests(captures: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, request_id, target_uri) for each capture of write_warc.

    For responses, size and digest are those of the payload as read back; for revisits, the
    size that their metadata record states and the digest that they name.
    """
    response = F.col("response")
    is_response = response["record_type"] == "response"
    stated = F.regexp_extract(F.col("metadata.payload").cast("string"), r"pageBytes: *([0-9]+)", 1)
    page = lambda urn: F.regexp_extract(urn, r"^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return captures.select(
        page(F.col("capture_id")).alias("page_id"),
        F.when(is_response, F.octet_length(response["payload"])).otherwise(stated.try_cast("long")).cast("long").alias("payload_bytes"),
        F.when(is_response, base32_sha1(response["payload"])).otherwise(response["payload_digest"]).alias("payload_digest"),
        response["record_type"].alias("record_type"),
        page(response["refers_to"]).alias("refers_to"),
        F.col("request.record_id").alias("request_id"),
        response["target_uri"].alias("target_uri"),
    )

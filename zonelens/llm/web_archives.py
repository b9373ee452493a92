"""Web pages written as WARC archives, and archives read back as one nested row for each capture.

A capture has a request, a response (or a revisit that refers to an earlier equal payload) and metadata.
The archive holds them as separate records that name each other as concurrent; reading joins them again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelens.session import shared_folder

LEAST_REVISIT = 100  # bytes from which an equal payload is stored once
RECORDS_PER_FILE = 6000
BATCH_BYTES = 16 << 20  # payload that readers pass on together
PAYLOAD = 7  # its place in RECORD
NO_DATE = "1970-01-01T00:00:00Z"  # pages carry no time of capture
RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, "
          "payload_bytes long, payload binary, fields map<string,string>")


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """A record as text; headers with a null value are left out, and line breaks in values are escaped."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {NO_DATE}\r\n")]
    for name, value in headers.items():
        safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit("")))
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame) -> str:
    """Write every page as request, response and metadata records; returns the new folder in the shared folder.

    Every row is a capture of its own; those without a page_id of their own are told apart by a random part in their record ids.
    Of pages with equal payloads of at least LEAST_REVISIT bytes, the one with the smallest page_id that no other row has is
    stored and the others are revisits of it.  Null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    sized = rows.withColumns({"digest": F.sha2(F.col("html").cast("binary"), 256), "size": F.octet_length("html")})
    seen = sized.groupBy("page_id", "digest", "size").agg(F.count("*").alias("n"))
    same_page = Window.partitionBy("page_id", F.when(F.col("page_id").isNull(), F.col("digest")))  # null ids needn't be counted together
    seen = seen.withColumn("shared", F.col("page_id").isNull() | (F.sum("n").over(same_page) > 1))
    stored_once = (seen.where(F.col("size") >= LEAST_REVISIT).groupBy("digest")
                   .agg(F.min(F.when(~F.col("shared"), F.col("page_id"))).alias("first"), F.sum("n").alias("n")).where("first is not null and n > 1"))
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    noted = (seen.join(stored_once.drop("n"), "digest", "left")
             .select(F.col("page_id").alias("noted_id"), F.col("digest").alias("noted_digest"), "shared", first.alias("first")).where("shared or first is not null"))
    sized = sized.join(noted, F.col("page_id").eqNullSafe(F.col("noted_id")) & (F.col("digest") == F.col("noted_digest")), "left")
    sized = sized.withColumn("own", F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.when(F.col("shared"), F.concat(F.lit(":"), F.uuid())).otherwise("")))

    name = lambda kind, page="own": F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(f":{kind}>"))
    common = {"WARC-Target-URI": F.col("url")}
    about = common | {"WARC-Concurrent-To": name("response")}
    digest = {"WARC-Record-ID": name("response"), "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    kind = {"Content-Type": F.lit("application/http;msgtype=response")}
    response = _record("response", common | digest | kind, F.concat(http, "html"))
    profile = {"WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), "WARC-Refers-To": name("response", "first")}
    revisit = _record("revisit", common | digest | profile | kind, http)
    request = _record("request", about | {"WARC-Record-ID": name("request"), "Content-Type": F.lit("application/http;msgtype=request")}, F.lit("GET / HTTP/1.1\r\n\r\n"))
    page_id = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))
    fields = F.concat(page_id, F.lit("payload-length: "), F.col("size").cast("string"), F.lit("\r\n"))
    metadata = _record("metadata", about | {"WARC-Record-ID": name("metadata"), "Content-Type": F.lit("application/warc-fields")}, fields)
    records = sized.select(F.explode(F.array(request, F.when(F.col("first").isNull(), response).otherwise(revisit), metadata)).alias("value"))

    path = f"{shared_folder(pages.sparkSession)}/zonelens/archives/{uuid.uuid4().hex}"
    (records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))  # a record ends with two line breaks
    return path


def parsed_records(file: BinaryIO, payloads: bool = True) -> Iterator[tuple]:
    """The records of an archive, plain or compressed, as tuples in the order of RECORD; one record is in memory at a time."""
    if file.read(2) == b"\x1f\x8b":
        file.seek(0)
        file = gzip.GzipFile(fileobj=file)
    else:
        file.seek(0)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # line breaks between records
        headers = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        kind, digest, fields, payload = headers["warc-type"], headers.get("warc-payload-digest"), None, None
        if kind == "metadata":
            pairs = (line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if line)
            fields = [(k.strip(), v.strip()) for k, _, v in pairs]
        if kind == "response":
            http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if http else block
            digest = "sha256:" + hashlib.sha256(payload).hexdigest()
        yield (headers["warc-record-id"], kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), headers.get("warc-target-uri"), digest,
               None if payload is None else len(payload), payload if payloads else None, fields)


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each capture in a folder of archives: capture_id, request, response and metadata.

    ``request`` and ``response`` are nested records and ``metadata`` is a list of them.  A capture consists of a record
    and all that name it as concurrent; a request without a response gives a row too.  A response's digest is
    computed from its payload, which ``payloads=False`` leaves out.  A task holds one archive at a time as it is
    stored, and unpacks it record by record.
    """
    types = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
                       ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                       ("fields", pa.map_(pa.string(), pa.string()))])

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), types)], schema=types)

    def parse(batches):
        for archive in (x for batch in batches for x in batch.column(0)):
            rows, size = [], 0
            for record in parsed_records(io.BytesIO(archive.as_py()), payloads):
                rows.append(record)
                size += len(record[PAYLOAD] or b"")
                if len(rows) == 1000 or size > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)
    if not payloads:
        records = records.drop("payload")
    # grouped by the record that the others name, which joins any number of them in one shuffle
    record = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    of = lambda *kinds: F.when(F.col("record_type").isin(*kinds), record)
    told = records.where(F.col("record_type").isin("request", "response", "revisit", "metadata"))
    return told.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(of("request"), True).alias("request"), F.first(of("response", "revisit"), True).alias("response"),
        F.collect_list(of("metadata")).alias("metadata"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages as archives, read them back, and describe each page's payload.

    Returns page_id, payload_bytes, payload_digest (SHA-256), record_type and refers_to (the page whose
    payload a revisit repeats).
    """
    captures = read_captures(pages.sparkSession, write_archives(pages), payloads=False)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+):", 1).cast("long")
    noted = lambda field: F.element_at(F.get("metadata", F.lit(0)).fields, field).cast("long")
    return captures.select(
        noted("page-id").alias("page_id"), F.coalesce("response.payload_bytes", noted("payload-length")).alias("payload_bytes"),
        F.regexp_replace("response.payload_digest", "^sha256:", "").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), number("response.refers_to").alias("refers_to"))

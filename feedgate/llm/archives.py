"""Web archives: write pages as WARC records and read them back.

A page is stored as an HTTP response with chunked transfer framing.  A response
longer than ``SEGMENT_BYTES`` is split into a first record and continuation
records.  Reading groups the continuations by the record they continue, orders
them by segment number, checks the total length and removes the chunk framing.
Of pages with equal payloads the one with the largest id is stored; the others
become revisit records that refer to it.  All records of an archive are dated with the
time at which it was written, since pages don't say when they were fetched.

Null pages count as empty.  Rows that repeat an id are archived one by one; if
their payloads are equal as well, each is a response.  A null id is written as an
empty one and read back as null.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.tables import table
from feedgate.plans.common import work_dir

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
FILE_BYTES = 512 << 20       # before compression; no record is longer than a segment
MIN_REVISIT_BYTES = 0        # shorter payloads are always stored

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"

RECORD = ("type string, id string, refers_to string, origin string, digest string, "
          "segment int, total long, block binary")


def base32_sha1(data: Column) -> Column:
    """The digest form used in archives: 40 hexadecimal digits as 32 of base 32."""
    hexed = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexed, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: str, date: str, block: bytes, **fields: object) -> bytes:
    names = {"uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "digest": "WARC-Payload-Digest",
             "origin": "WARC-Segment-Origin-ID", "segment": "WARC-Segment-Number",
             "total": "WARC-Segment-Total-Length", "profile": "WARC-Profile", "content": "Content-Type"}
    head = [f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {date}"]
    head += [f"{names[k]}: {v}" for k, v in fields.items() if v is not None]
    head.append(f"Content-Length: {len(block)}\r\n\r\n")
    return "\r\n".join(head).encode() + block


def page_records(page_id: object, url: str | None, payload: bytes, digest: str, keeper: object,
                 size: int, date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page, each without the blank line that ends it."""
    name, uri = f"urn:page:{page_id}", re.sub(r"\s", "%20", url or "urn:none")
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if keeper is not None:
        block = f"{http}Content-Length: {size}\r\n\r\n".encode()
        yield _record("revisit", name, date, block, uri=uri, digest=f"sha1:{digest}", profile=SAME_PAYLOAD,
                      refers_to=f"<urn:page:{keeper}>", content=HTTP_RESPONSE)
        return
    chunks = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + b"".join(
        b"%x\r\n%s\r\n" % (len(c), c) for c in [*chunks, b""])
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    yield _record("response", name, date, parts[0], uri=uri, digest=f"sha1:{digest}", content=HTTP_RESPONSE,
                  segment=1 if len(parts) > 1 else None)
    for number, part in enumerate(parts[1:], 2):
        yield _record("continuation", f"{name}:{number}", date, part, uri=uri, origin=f"<{name}>", segment=number,
                      total=len(block) if number == len(parts) else None)


def write_archive(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` as compressed archive files."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("html")), "size": F.octet_length("html")})
    latest = (rows.groupBy("digest", "size").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
              .where((F.col("n") > 1) & (F.col("size") >= MIN_REVISIT_BYTES)).drop("n"))
    rows = rows.join(latest, ["digest", "size"], "left")
    again = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    rows = rows.select(F.col("page_id").cast("string"), "url", "digest", "size",
                       F.when(again, F.col("latest")).cast("string").alias("keeper"),
                       F.when(~again, F.col("html")).alias("html"))

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                page_id = "" if row.page_id is None else row.page_id
                out += page_records(page_id, row.url, (row.html or "").encode("utf-8", "surrogatepass"),
                                    row.digest, row.keeper, row.size, date, segment_bytes)
            yield pd.DataFrame({"record": out})

    # A text line that ends with a blank line is exactly a record.
    (rows.mapInPandas(build, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", max(1, FILE_BYTES // segment_bytes)).text(folder))


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of an uncompressed archive stream, one after the other."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not an archive record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]):
            raise ValueError("the archive ends inside a record")
        inner = {k: fields.get(v, "").strip("<>") or None for k, v in (
            ("id", "warc-record-id"), ("refers_to", "warc-refers-to"), ("origin", "warc-segment-origin-id"),
            ("digest", "warc-payload-digest"))}
        yield {"type": fields.get("warc-type"), **inner, "block": block,
               "segment": int(fields.get("warc-segment-number", 0)),
               "total": int(fields.get("warc-segment-total-length", -1))}


def read_records(spark: SparkSession, folder: str, segmented: bool | None = None) -> DataFrame:
    """All records, or only those that are (or are not) a segment of a longer one."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                some, size = [], 0
                with gzip.open(io.BytesIO(content)) as stream:
                    for record in parse_records(io.BufferedReader(stream, 1 << 20)):
                        if segmented is not None and segmented != (record["segment"] > 0):
                            continue
                        some.append(record)
                        size += len(record["block"])
                        if size > 8 << 20:
                            yield pd.DataFrame(some, columns=columns)
                            some, size = [], 0
                yield pd.DataFrame(some, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(parse, RECORD)


def unchunk(block: bytes) -> bytes:
    """The payload of an HTTP response, without headers and chunk framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit: ``page_id``, ``type``, ``refers_to``, the
    ``payload`` of responses, and the ``digest`` and ``length`` that a record states."""
    whole = read_records(spark, folder, segmented=False).withColumn("parts", F.expr(
        "cast(NULL AS array<struct<segment:int,total:bigint,block:binary>>)"))
    # Segments are a set, so that a page listed twice does not double its payload.
    first = F.when(F.col("segment") == 1, F.struct("type", "refers_to", "digest"))
    split = (read_records(spark, folder, segmented=True)
             .groupBy(F.coalesce("origin", "id").alias("id"))
             .agg(F.max(first).alias("first"), F.count(first).alias("times"),
                  F.array_sort(F.collect_set(F.struct("segment", "total", "block"))).alias("parts"))
             .select("id", "first.*", F.lit(None).cast("binary").alias("block"), "parts",
                     F.explode(F.expr("array_repeat(0, greatest(1, cast(times AS int)))"))).drop("col"))
    columns = ["id", "type", "refers_to", "digest", "block", "parts"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads, lengths = [], []
            for kind, record_id, block, parts in zip(*(batch[c] for c in ("type", "id", "block", "parts"))):
                if parts is not None:
                    numbers, block = [p["segment"] for p in parts], b"".join(p["block"] for p in parts)
                    if numbers != list(range(1, 1 + len(parts))) or parts[-1]["total"] != len(block):
                        raise ValueError(f"segments of {record_id} are missing or do not add up")
                stated = re.search(rb"(?i)content-length: *(\d+)", block.partition(b"\r\n\r\n")[0])
                payloads.append(unchunk(block) if kind == "response" else None)
                lengths.append(int(stated[1]) if kind == "revisit" and stated else None)
            yield pd.DataFrame({"id": batch["id"], "type": batch["type"], "refers_to": batch["refers_to"],
                                "digest": batch["digest"], "payload": payloads, "length": pd.array(lengths, "Int64")})

    out = whole.select(columns).union(split.select(columns)).mapInPandas(
        decode, "id string, type string, refers_to string, digest string, "
                "payload binary, length long")
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).alias(c)
    return out.select(page("id").alias("page_id"), "type", page("refers_to"), "digest", "payload", "length")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe every payload."""
    pages, folder = table(spark, base_dir, "pages"), work_dir(spark, "archive")
    write_archive(pages, folder)
    kind = pages.schema["page_id"].dataType
    # A response is measured as it was read, a revisit by what its record states.
    digest = F.when(F.col("payload").isNotNull(), base32_sha1(F.col("payload"))).otherwise(
        F.substring_index("digest", ":", -1))
    return read_archive(spark, folder).select(
        F.col("page_id").cast(kind).alias("page_id"),
        F.coalesce(F.octet_length("payload"), "length").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"))

"""Write pages as WARC archives and read them back, reassembling segmented records.

A record longer than the segment size is continued in further records that name
the first one as their origin.  Reading groups segments by that origin, orders
them by segment number, verifies the total length, and decodes the chunked
transfer framing of the HTTP response inside.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_END = b"\r\n\r\n"
# Bytes of a record's block before it is continued, and of a transfer chunk.
SEGMENT_BYTES, CHUNK_BYTES = 8192, 4096
# Rows or bytes after which a reading task hands on a batch.
_BATCH_ROWS, _BATCH_BYTES = 1000, 8 << 20

RECORD = (
    "record_id string, record_type string, origin string, segment int, total_length long,"
    " page_id long, refers_to long, digest string, block binary"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + _END


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; raises ValueError if it is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size + 2
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2 : at - 2])


def _records(
    record_id: str, page_id, url, payload: bytes, digest: str, first_page, revisit: bool, date: str
) -> Iterator[bytes]:
    """The WARC records of one page, without the blank lines that end a record."""
    about = {
        "WARC-Target-URI": " ".join((url or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Page-ID": page_id,
    }
    if revisit:
        block = _header("HTTP/1.1 200 OK", {"Content-Length": len(payload)})
        about |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "X-Refers-To-Page-ID": first_page,
        }
    else:
        block = _header("HTTP/1.1 200 OK", {"Transfer-Encoding": "chunked"}) + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        fields = {
            "WARC-Type": ("revisit" if revisit else "response") if number == 1 else "continuation",
            "WARC-Record-ID": f"<urn:uuid:{record_id}>" if number == 1 else f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": date,
            "Content-Length": len(part),
            "WARC-Segment-Number": number if len(parts) > 1 else None,
        }
        if number == 1:
            fields |= about
        else:
            fields["WARC-Segment-Origin-ID"] = f"<urn:uuid:{record_id}>"
            if number == len(parts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield _header("WARC/1.1", fields) + part


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files under ``path``.

    Of pages with equal payloads the one with the smallest id is written in full
    as a response, the others as revisits that name it.  Each task writes
    one file.  A null ``html`` is an empty payload.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    named = pages.select(F.col("page_id").cast("long"), F.col("url"), payload.alias("payload")).withColumn(
        "sha", F.sha1("payload")
    )
    firsts = (
        pages.select(F.col("page_id").cast("long"), F.sha1(payload).alias("sha"))
        .groupBy("sha")
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    copies = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    marked = named.join(firsts, "sha", "left").withColumn("revisit", copies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 64) for r in batch.slice(at, 64).to_pylist()):
                records = _records(
                    str(uuid.uuid4()), row["page_id"], row["url"], row["payload"],
                    payload_digest(row["payload"]), row["first_page"], row["revisit"], date,
                )
                yield pa.RecordBatch.from_arrays([pa.array(list(records), pa.binary())], ["record"])

    marked.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", _END.decode()
    ).option("compression", "gzip").text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, plain or compressed, as tuples of ``RECORD``."""
    stream = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    with stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record starts at {line[:40]!r}")
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.strip().lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            number = lambda name: int(fields[name]) if name in fields else None
            record_id = fields["warc-record-id"]
            yield (
                record_id,
                fields["warc-type"],
                fields.get("warc-segment-origin-id", record_id),
                number("warc-segment-number"),
                number("warc-segment-total-length"),
                number("x-page-id"),
                number("x-refers-to-page-id"),
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                block,
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, one row each, segments apart."""
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    kinds = [types[field.split()[1]] for field in RECORD.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for content in files.column("content"):
                rows, held = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    held += len(record[-1])
                    if len(rows) >= _BATCH_ROWS or held >= _BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Join segmented records: one row per origin with its whole ``block``.

    Only segmented records move.  A record whose segments are incomplete or do
    not add up to the stated total length gets a null block.
    """
    whole = records.filter("segment is null").drop("origin", "segment", "total_length")
    kept = ["record_id", "record_type", "page_id", "refers_to", "digest"]
    joined = (
        records.filter("segment is not null")
        .groupBy("origin")
        .agg(
            *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept],
            F.max("total_length").alias("total_length"),
            F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        )
        .withColumn("block", F.expr("unhex(array_join(transform(parts, p -> hex(p.block)), ''))"))
        .withColumn("block", F.when(F.octet_length("block") == F.col("total_length"), F.col("block")))
    )
    return whole.unionByName(joined.select(*whole.columns))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages stored in the archives under ``path``.

    One row per response or revisit: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and the ``payload`` (null
    for revisits).  A response whose payload contradicts its stated digest, or
    whose segments are incomplete, has null size, digest and payload.
    """

    def decoded(block: bytes | None, record_type: str, digest: str | None) -> tuple:
        if block is None:
            return None, None, None
        header, _, body = block.partition(_END)
        fields = dict(x.split(b": ", 1) for x in header.lower().split(b"\r\n")[1:])
        if record_type == "revisit":
            return int(fields[b"content-length"]), digest, None
        payload = dechunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
        found = payload_digest(payload)
        return (len(payload), found, payload) if found == digest else (None, None, None)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [
                    (r["page_id"], size, digest, r["record_type"], r["refers_to"], payload)
                    for r in part.to_pylist()
                    for size, digest, payload in [decoded(r["block"], r["record_type"], r["digest"])]
                ]
                columns = zip(zip(*rows, strict=True), types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns], names)

    pages = reassemble(read_records(spark, path)).select("page_id", "record_type", "refers_to", "digest", "block")
    return pages.mapInArrow(
        run,
        "page_id long, payload_bytes long, payload_digest string, record_type string,"
        " refers_to long, payload binary",
    )

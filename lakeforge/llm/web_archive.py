"""Web archives (WARC) written and read by Spark.

Each page becomes an HTTP response in chunked transfer framing.  A long response is split
over a first record and continuation records that name the first as their origin.  A page
whose payload equals that of a page with a smaller id is stored as a revisit of that page.

Reading puts the parts back together: continuation records are grouped by origin, ordered
by segment number, checked against the stated total length and freed from their framing.

Archives are gzip files, so one task streams a file from its start and in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakeforge.session import cut_lineage

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
CHUNK = 8 << 10
MIN_REVISIT_BYTES = 100
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def framed(payload: bytes, size: int = CHUNK) -> bytes:
    """A payload in chunked transfer framing."""
    parts = (payload[k:k + size] for k in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unframed(data: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        line = data.index(b"\r\n", at)
        size = int(data[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(data[line + 2:line + 2 + size])
        at = line + 2 + size + 2
        if len(parts[-1]) != size or data[at - 2:at] != b"\r\n":
            raise ValueError("a chunk does not have its stated length")


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response block."""
    head, _, body = block.partition(END)
    return unframed(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"%b%bContent-Length: %d\r\n\r\n%b" % (VERSION, head.encode(), len(block), block)


def records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, each without the blank lines that end it."""
    origin = f"<{UUID(int=page['number']).urn}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": origin, "WARC-Date": "2026-01-01T00:00:00Z",
              "WARC-Target-URI": page["url"] and " ".join(page["url"].split()), "X-Page-ID": page["page_id"],
              "WARC-Payload-Digest": f"sha256:{page['digest']}"}
    if page["refers_to"] is not None:
        fields |= {"WARC-Type": "revisit", "X-Refers-To-Page-ID": page["refers_to"],
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record(fields, _HTTP + b"Content-Length: %d\r\n\r\n" % page["size"])
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + framed(page["payload"])
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    starts = range(0, len(block), segment_bytes)
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(starts[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{UUID(int=(number << 64) + page['number']).urn}>",
                       "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(starts) else None},
                      block[start:start + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 32 << 10) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives to a new folder ``path``.

    Of equal payloads of at least 100 bytes the row with the smallest page_id is stored, and
    so is any repeat of that id; rows with other ids, NULL included, revisit it.  A NULL html
    is an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
            .withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")}))
    # Stored, so that the join reads both sides straight from a shuffle and Spark can split a very common payload.
    repeated = cut_lineage(rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
                           .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    stored = (rows.join(repeated, "digest", "left").withColumn("refers_to", refers)
              .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
              .select("page_id", "url", "payload", "digest", "size", "refers_to", F.monotonically_increasing_id().alias("number")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                found = [record + END[:-1] for page in small.to_pylist() for record in records(page, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    # The text writer ends each row with the last byte of the blank lines that end a record.
    (stored.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(path))


def _parsed(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and blocks of records cut at every END + VERSION, even inside a block."""
    held = b""
    for piece in pieces:
        held = held + END + VERSION + piece if held else piece.removeprefix(VERSION)
        head, _, rest = held.partition(END)
        fields = {name.lower(): value.strip() for name, _, value in
                  (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
        length = int(fields["content-length"])
        if len(rest) >= length:
            held = b""
            yield fields, rest[:length]
    if held:
        raise ValueError("an archive ends inside a record")


_FIELDS = ("page_id string, url string, record_type string, refers_to string, stated_digest string, payload_bytes long, "
           "payload_digest string, origin string, segment int, total_length long, block binary")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record; whole responses are decoded here, segments keep their block."""
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
                        for name, kind in (field.split() for field in _FIELDS.split(", "))])

    def row(fields: dict[str, str], block: bytes) -> dict:
        segment = fields.get("warc-segment-number")
        found = {"page_id": fields.get("x-page-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
                 "refers_to": fields.get("x-refers-to-page-id"),
                 "stated_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")}
        if segment:
            total = fields.get("warc-segment-total-length")
            return found | {"origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]), "segment": int(segment),
                            "total_length": total and int(total), "block": block}
        if fields["warc-type"] == "revisit":
            length = block.lower().partition(b"content-length:")[2].split(b"\r\n")[0]
            return found | {"payload_bytes": int(length), "payload_digest": found["stated_digest"]}
        payload = payload_of(block)
        return found | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}

    rows: list[dict] = []
    for fields, block in _parsed(data for batch in batches for data in batch.column(0).to_pylist()):
        rows.append(row(fields, block))
        if len(rows) == 1000:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


_MEASURES = StructType().add("payload_bytes", "long").add("payload_digest", "string")


@F.arrow_udf(_MEASURES)
def _reassembled(segments: pa.Array, totals: pa.Array) -> pa.Array:
    """Length and digest of the payload of ordered (segment, block) lists."""
    found = []
    for parts, total in zip(segments.to_pylist(), totals.to_pylist()):
        block = b"".join(part["block"] for part in parts)
        if [part["segment"] for part in parts] != list(range(1, len(parts) + 1)) or len(block) != total:
            raise ValueError("a segmented record is incomplete")
        payload = payload_of(block)
        found.append({"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()})
    return pa.array(found, to_arrow_type(_MEASURES))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: id, url, record type, refers_to, payload length and digest, and ``n_segments``.

    Fails if a segment is missing, a length is wrong or a payload does not have its stated digest.
    """
    pieces = spark.read.option("lineSep", (END + VERSION).decode()).text(path).select(F.col("value").cast("binary"))
    parsed = pieces.mapInArrow(_decode, _FIELDS)
    about = ["page_id", "url", "record_type", "refers_to", "stated_digest"]
    whole = parsed.where("segment IS NULL").select(*about, "payload_bytes", "payload_digest", F.lit(1).alias("n_segments"))
    # Only the first segment has the page's fields, and only the last the total length.
    joined = (parsed.where("segment IS NOT NULL").groupBy("origin")
              .agg(*(F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in about),
                   F.max("total_length").alias("total"),
                   F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("segments"))
              .select(*about, _reassembled("segments", "total").alias("m"), F.size("segments").alias("n_segments"))
              .select(*about, "m.*", "n_segments"))
    wrong = F.raise_error(F.concat(F.lit("payload does not have its stated digest: page "), "page_id")).cast("string")
    return whole.union(joined).withColumn("payload_digest", F.when(
        F.col("payload_digest") == F.col("stated_digest"), F.col("payload_digest")).otherwise(wrong)).drop("stated_digest")

"""Write pages to WARC archives and read them back.

Responses use chunked transfer framing. A record larger than a segment is
split: its first part is the response, the rest are continuation records that
name it. Reading groups those by origin, orders them by segment number, checks
the total length and decodes the framing. Pages with a payload that an earlier
page has are revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.session import new_run_dir
from tidewater.streaming.paths import filesystem

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_CHUNKED = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = (payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size + 2
        if framed[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than it says")
        parts.append(framed[line + 2:at - 2])


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return from_chunks(body) if b"\r\ntransfer-encoding: chunked" in head.lower() else body


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def page_records(page: str, url: str | None, payload: bytes, first: str | None) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page that holds the same payload, for a revisit."""
    digest = payload_digest(payload)
    name = f"<urn:page:{page}:{digest}>"
    about = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": "".join((url or "about:blank").split()),
             "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if first is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, **about, "WARC-Profile": _PROFILE,
                       "WARC-Refers-To": f"<urn:page:{first}:{digest}>"}, _HTTP + b"\r\n")
        return
    block = _CHUNKED + to_chunks(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record({"WARC-Type": "response", "WARC-Record-ID": name, **about}, block)
        return
    for number, at in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        part = block[at:at + SEGMENT_BYTES]
        last = len(block) if at + SEGMENT_BYTES >= len(block) else None
        kind = ({"WARC-Type": "response", "WARC-Record-ID": name, **about} if number == 1 else
                {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                 "WARC-Date": about["WARC-Date"], "WARC-Segment-Origin-ID": name})
        yield _record({**kind, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": last}, part)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of an open archive; header names in lower case."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"a record is cut short: {headers.get('warc-record-id')}")
        yield headers, block


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for each row and return ``file, records``, one row for each archive.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest key is the response and others revisit it. Null html is an empty
    payload. Archives lie in a new folder under ``spark.checkpoint.dir``. A
    repeated task writes a new file, and only files in the result count.
    """
    folder = new_run_dir(pages.sparkSession, "archive")
    store, inner = filesystem(folder)
    store.create_dir(inner)
    rows = pages.select(F.col(key).cast("string").alias("page"), F.col(key).alias("_key"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    hashed = rows.withColumn("digest", F.sha1("payload"))
    firsts = (hashed.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("_key").cast("string").alias("first")))
    roles = (hashed.join(firsts, "digest", "left")
             .select("page", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("page")),
                                                      F.col("first")).alias("first")))

    def write(batches):
        target, path = filesystem(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        written = 0
        with target.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, address, payload, first in zip(*(column.to_pylist() for column in batch.columns)):
                    for record in page_records(page or "", address, payload, first):
                        out.write(record)
                        written += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path.rpartition('/')[2]}"]),
                                          pa.array([written], pa.int64())], ["file", "records"])

    return stored(roles.mapInArrow(write, "file string, records long"))


def read_archives(files: DataFrame) -> DataFrame:
    """``record_id, record_type, refers_to, digest, payload`` of the response and
    revisit records in the archives that ``files`` lists in column ``file``.

    A response's payload must have the ``digest`` that its header states. A
    revisit has no payload.
    Records in segments are put together first, from whatever archives hold
    them; a missing segment or a wrong total length is an error.
    """
    def read(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                source, path = filesystem(name)
                with source.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    held, size = [], 0
                    for headers, block in read_records(stream):
                        held.append((headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                                     headers["warc-type"], headers.get("warc-refers-to"),
                                     headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                                     int(headers.get("warc-segment-number", 0)),
                                     int(headers.get("warc-segment-total-length", 0)), block))
                        size += len(block)
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)

    names = ["record_id", "record_type", "refers_to", "digest", "segment", "total", "block"]
    kinds = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.binary()]
    # A task for each archive: the list itself is small, and Spark would read all of it in one.
    records = files.select("file").repartition(max(1, files.count()), "file").mapInArrow(
        read, "record_id string, record_type string, refers_to string, digest string, "
              "segment long, total long, block binary")
    parts = F.array_sort(F.collect_set(F.struct("segment", "block")))
    joined = (records.where("segment > 0").groupBy("record_id")
              .agg(parts.alias("parts"), F.max("total").alias("total"),
                   F.max(F.when(F.col("segment") == 1, F.col("digest"))).alias("digest"),
                   F.count_if(F.col("segment") == 1).alias("copies")))
    block = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    whole = (joined.withColumn("block", block)
             .withColumn("block", F.when(F.length("block") == F.col("total"), F.col("block")).otherwise(
                 F.raise_error(F.concat(F.lit("segments are missing from "), "record_id"))))
             .select("record_id", F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"),
                     "digest", F.explode(F.array_repeat("block", F.col("copies").cast("int"))).alias("block")))

    def checked(record_id, kind, digest, block):
        payload = http_payload(block) if kind == "response" else None
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(f"the payload differs from the digest of {record_id}")
        return payload

    def decode(batches):
        for batch in batches:
            payloads = [checked(*row) for row in zip(*(
                batch.column(name).to_pylist() for name in ("record_id", "record_type", "digest", "block")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(payloads, pa.binary())],
                                             [*names[:4], "payload"])

    return (records.where("segment = 0").select(*whole.columns).unionByName(whole)
            .mapInArrow(decode, "record_id string, record_type string, refers_to string, digest string, payload binary"))

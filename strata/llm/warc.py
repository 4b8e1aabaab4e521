"""Web archives (WARC 1.1) written and read as tables of chunks.

A payload larger than a chunk becomes several records, as the format allows: the first and its
continuations, numbered. Each is one row of a table (record, chunk number, bytes), so no step
holds a whole payload beyond the page row it came from, and reading back feeds the chunks to a
running digest one after the other. Spark's text writer and reader move the records, so archives
can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import in_batches
from strata.session import new_run_dir, written

VERSION = b"WARC/1.1\r\n"
CHUNK = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _chunks(payload: memoryview, size: int) -> Iterator[memoryview]:
    """Pieces of at most ``size`` bytes, none of which holds a record's first line.

    None ends in that line without its line end either, since the blank line after a record would
    complete it.
    """
    at = 0
    while True:
        end = min(at + size, len(payload))
        piece = bytes(payload[at:end])
        mark = (piece + b"\r\n").find(VERSION)
        if mark >= 0:
            end = at + mark + 4
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _records(page: str, url: str | None, payload: bytes, first: str, date: str, size: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end them."""

    def record(block: bytes, kind: str, segment: int, **fields: object) -> bytes:
        head = {"Type": kind, "Record-ID": f"<urn:page:{page}:{digest}:{segment}>", "Date": date, **fields}
        lines = [f"WARC-{k.replace('_', '-')}: {v}" for k, v in head.items()]
        lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
        return VERSION + "\r\n".join(lines).encode() + block

    digest = _digest(hashlib.sha1(payload).digest())
    target = quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%").replace("WARC/", "WARC%2F")
    about = {"Target_URI": target, "Payload_Digest": f"sha1:{digest}"}
    if first != page:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield record(_HTTP, "revisit", 1, **about, Profile=profile, Refers_To=f"<urn:page:{first}:{digest}:1>")
        return
    parts = list(_chunks(memoryview(payload), size))
    for i, part in enumerate(parts, 1):
        fields: dict[str, object] = dict(about) if i == 1 else {"Segment_Origin_ID": f"<urn:page:{page}:{digest}:1>"}
        if len(parts) > 1:
            fields["Segment_Number"] = i
            if i == len(parts):
                fields["Segment_Total_Length"] = len(_HTTP) + len(payload)
        yield record((_HTTP if i == 1 else b"") + part, "response" if i == 1 else "continuation", i, **fields)


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK,
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> None:
    """Writes a record per page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is stored as a response and the others as revisits of it; smaller payloads are all
    stored. A null payload is empty. Pages without an id count as one with the id ``none``.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    slim = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"),
    )
    repeated = written(
        slim.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").select(F.col("digest").alias("same"), "first"),
        "warc-repeated",
        pages.count(),
    )
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        named = lambda x, other: other if x.as_py() is None else str(x.as_py())
        pages = ((named(page, "none"), url.as_py(), data.as_py(), first) for page, url, data, first in rows)
        records = ((r,) for p, url, data, first in pages for r in _records(p, url, data, named(first, p), date, chunk_bytes))
        yield from in_batches(records, pa.schema([("value", pa.binary())]))

    records = slim.join(repeated, (F.col("digest") == F.col("same")) & (F.col("size") >= min_revisit_bytes), "left")
    (
        records.select("page", "url", "payload", "first").mapInArrow(run, "value binary")
        .select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    )


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives as rows: ``record``, ``chunk``, ``kind``, ``refers_to``, ``digest``, ``data``.

    A record that is cut off, or whose payload holds a record's first line, raises an error.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for value in batch.column(0):
                head, _, rest = value.as_py().partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                length = int(fields["Content-Length"])
                if len(rest) < length:
                    raise ValueError(f"{fields['WARC-Record-ID']} has {len(rest)} of {length} bytes")
                block = rest[:length]
                origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
                if fields["WARC-Type"] != "continuation":
                    block = block.partition(b"\r\n\r\n")[2]
                yield (
                    origin, int(fields.get("WARC-Segment-Number", 1)), fields["WARC-Type"],
                    fields.get("WARC-Refers-To"), fields.get("WARC-Payload-Digest"), block,
                )

    schema = pa.schema({
        "record": pa.string(), "chunk": pa.int64(), "kind": pa.string(),
        "refers_to": pa.string(), "digest": pa.string(), "data": pa.binary(),
    })
    lines = spark.read.option("lineSep", VERSION.decode()).text(path).filter("value != ''")
    return lines.select(F.col("value").cast("binary")).mapInArrow(
        lambda batches: in_batches(records(batches), schema), "record string, chunk bigint, kind string, refers_to string, digest string, data binary"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``record``, ``kind``, ``refers_to``, ``payload_bytes``, ``digest``.

    Length and digest are taken from the payload as read, chunk by chunk; a payload that differs
    from the digest in its record raises an error. A revisit has those of the record it refers
    to. Records stored twice count once.
    """

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def done() -> tuple:
            found = f"sha1:{_digest(sha1.digest())}"
            if kind == "response" and claimed != found:
                raise ValueError(f"{record} has the digest {found}, not {claimed}")
            return record, kind, refers_to, size, claimed.removeprefix("sha1:")

        record = None
        for batch in batches:
            for name, chunk, sort, target, digest, data in zip(*batch.columns):
                if name.as_py() != record:
                    if record is not None:
                        yield done()
                    record, kind, refers_to, claimed = name.as_py(), sort.as_py(), target.as_py(), digest.as_py()
                    sha1, size, last = hashlib.sha1(), 0, 0
                if chunk.as_py() > last:
                    last, block = chunk.as_py(), data.as_py()
                    sha1.update(block)
                    size += len(block)
        if record is not None:
            yield done()

    ordered = read_chunks(spark, path).repartition("record").sortWithinPartitions("record", "chunk")
    schema = pa.schema({
        "record": pa.string(), "kind": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(), "digest": pa.string(),
    })
    found = written(
        ordered.mapInArrow(lambda batches: in_batches(payloads(batches), schema), "record string, kind string, refers_to string, payload_bytes bigint, digest string"), "warc-index"
    )
    stored = found.filter("kind = 'response'").select(F.col("record").alias("stored"), F.col("payload_bytes").alias("stored_bytes"))
    return found.join(stored, F.col("refers_to") == F.col("stored"), "left").select(
        "record", "kind", "refers_to", F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"), "digest"
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archives all pages below the session's shared folder and reports what the archives hold."""
    path = new_run_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    page = lambda record: F.split_part(record, F.lit(":"), F.lit(3)).try_cast("bigint")
    return read_archives(pages.sparkSession, path).select(
        page(F.col("record")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), page(F.col("refers_to")).alias("refers_to"),
    )

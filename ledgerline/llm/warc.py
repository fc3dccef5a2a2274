"""Web pages in WARC archives: a writer that stores equal payloads once, and a reader whose
tasks share large archives by byte range.

Every record is a gzip member of its own. A reading task looks for the gzip magic number in
its range, takes a place for a record only if its first bytes unpack to a WARC header, and
owns the records that start in its range, reading past its end to finish the last one.

Of records with equal payloads of at least ``min_bytes`` the one with the largest page_id is
the response and the others are revisit records that refer to it. A null html is an empty
payload. Rows without page_id are written as responses and come back without page_id.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import small_batches, staged

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
MAX_TASKS = 100_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digests of repeated payloads (30 bytes each) sent to every task at most.
MAX_BROADCAST_DIGESTS = 1_000_000

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def with_originals(pages: DataFrame, min_bytes: int = 1000, max_broadcast: int = MAX_BROADCAST_DIGESTS) -> DataFrame:
    """page_id, url, payload, its SHA-1 and, for a repeated payload, the page it is kept with."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = staged(rows.where(F.length("payload") >= min_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                      "repeated-payloads")
    repeated = F.broadcast(repeated) if repeated.count() <= max_broadcast else repeated
    joined = rows.join(repeated, "digest", "left")
    return joined.withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One gzip member with a response, or with a revisit that has the HTTP header only."""
    kind = "response" if original is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", " ".join((url or "").split())),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if original is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{original}>"), ("WARC-Profile", REVISIT)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip_member(head.encode() + block + b"\r\n\r\n")


def gzip_member(content: bytes) -> bytes:
    """A gzip member that ends in a zero byte.

    The last byte of a member is zero if it holds less than 16 MB. Larger ones are followed
    by an empty member, which is.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(content) + packer.flush()
    return member if member[-1] == 0 else member + gzip_member(b"")


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", min_bytes: int = 1000) -> None:
    """Write the pages as WARC files under ``path``, one per task.

    Spark's text writer stores them, so that retried tasks leave no second copy. It ends
    each row with a separator; that is the zero byte which every member ends with.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "original")))
            yield pa.RecordBatch.from_arrays([pa.array([record(*row, date)[:-1] for row in rows], pa.binary())], ["member"])

    members = with_originals(pages, min_bytes).mapInArrow(pack, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


class Archive:
    """Bytes of an archive by position, read in blocks."""

    def __init__(self, path: str):
        scheme, _, rest = path.partition(":")
        store, name = fs.FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if scheme == "file" else path)
        self.file = store.open_input_file(name)

    def blocks(self, start: int, block: int = BLOCK) -> Iterator[bytes]:
        self.file.seek(start)
        while data := self.file.read(block):
            yield data

    def next_magic(self, start: int, end: int) -> int | None:
        """The first place of the gzip magic number that begins before ``end``."""
        at, tail = start, b""
        for data in self.blocks(start):
            found = (tail + data).find(MAGIC)
            if found >= 0:
                place = at - len(tail) + found
                return place if place < end else None
            at, tail = at + len(data), (tail + data)[-2:]
            if at - len(tail) >= end:
                return None
        return None

    def unpack(self, start: int) -> tuple[bytes, int] | None:
        """The member at ``start`` and where the next begins; None if no WARC record is there."""
        parts, size, at, unpacker = [], 0, start, zlib.decompressobj(31)
        for data in self.blocks(start, 1 << 16):
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error:
                return None
            at, size = at + len(data), size + len(parts[-1])
            if size >= 5 and not b"".join(parts[:5])[:5] == b"WARC/":
                return None
            if unpacker.eof:
                return (b"".join(parts), at - len(unpacker.unused_data)) if size >= 5 else None
        return None


def parse_record(content: bytes) -> tuple:
    """The fields of ``RECORDS`` of one unpacked record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    return (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
            int(lengths[0]) if lengths else len(payload), None if kind == "revisit" else payload)


def records_in(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records of an archive that begin at ``start`` or later and before ``end``."""
    archive, at = Archive(path), start
    while (at := archive.next_magic(at, end)) is not None:
        found = archive.unpack(at)
        if found is None:
            at += 1
        else:
            content, at = found
            yield parse_record(content)


def read_archives(spark: SparkSession, path: str, range_bytes: int = 64 << 20) -> DataFrame:
    """The records of all archives under ``path``, with the columns of ``RECORDS``.

    Archives are listed by Spark and cut into ranges of ``range_bytes``. Each range is a
    task of its own, up to ``MAX_TASKS``; a given number of partitions is never merged.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("path", starts.alias("start"))
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(column.to_pylist() for column in batch.columns)):
                rows: list[tuple] = []
                held = 0
                for row in records_in(file, start, start + range_bytes):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > 8 * BLOCK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    return ranges.repartition(min(max(ranges.count(), 1), MAX_TASKS)).mapInArrow(read, RECORDS)

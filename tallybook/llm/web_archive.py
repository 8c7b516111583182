"""Web archives (WARC 1.1) written and read by Spark tasks, with payloads in chunks.

Each task writes one compressed archive, a gzip member per record, into a shared folder and
reports it in a manifest; readers follow the manifest alone, so files of failed or repeated
tasks are never read.  Reading yields a table of chunks: record, chunk number, bytes, and the
digest of the payload up to that chunk.  Neither side holds a whole compressed record, and a
reader holds one chunk however long the payload is.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.plans.storage import materialize, new_run_id

CHUNK = 1 << 20
SPLIT = 32 << 20
_IDS = uuid.UUID("6f1c1d6e-8f5e-4d0a-9d0e-3f4b8a1f7c11")
_EPOCH = "1970-01-01T00:00:00Z"

MANIFEST = "path string, start long, records long"
CHUNKS = (
    "record_id string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "chunk_no long, last boolean, data binary, bytes_so_far long, digest_so_far string"
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_IDS, f'{page_id} {digest}')}>"


def _head(row: dict, digest: str) -> bytes:
    """Header of a record; a revisit refers to the response that holds the same payload."""
    full = row["record_type"] == "response"
    named = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": _record_id(row["page_id"], digest),
        "WARC-Date": _EPOCH,
        "WARC-Target-URI": "".join((row["url"] or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["payload_bytes"] if full else 0,
        "Page-ID": row["page_id"],
        "Payload-Length": row["payload_bytes"],
    }
    if not full:
        named["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        named["WARC-Refers-To"] = _record_id(row["refers_to"], digest)
        named["Refers-To-Page-ID"] = row["refers_to"]
    lines = [f"{k}: {v}" for k, v in named.items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        starts, counts, out = [], [], None
        for batch in batches:
            for k in range(batch.num_rows):
                if out is None:
                    system, place = files.FileSystem.from_uri(path)
                    system.create_dir(place.rpartition("/")[0])
                    out = system.open_output_stream(place, compression=None)
                if not starts or out.tell() - starts[-1] >= SPLIT:
                    starts.append(out.tell())
                    counts.append(0)
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names if name != "html"}
                payload = batch.column("html")[k].as_buffer() if row["record_type"] == "response" else None
                member = zlib.compressobj(4, zlib.DEFLATED, 31)
                out.write(member.compress(_head(row, _base32(row["sha1"]))))
                for at in range(0, payload.size if payload else 0, CHUNK):
                    out.write(member.compress(payload[at : at + CHUNK]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                counts[-1] += 1
        if out is not None:
            out.close()
        columns = [pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["path", "start", "records"])

    return run


class _Members:
    """Uncompressed bytes of an archive from one record on, a piece at a time."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, self.member, self.rest, self.ready = source, zlib.decompressobj(31), b"", b""

    def more(self) -> None:
        """Add the next piece to ``ready``."""
        while True:
            if self.member.eof:
                self.rest, self.member = self.member.unused_data, zlib.decompressobj(31)
            self.rest = self.rest or self.source.read(1 << 16)
            if not self.rest:
                raise ValueError("the archive ends inside a record")
            piece = self.member.decompress(self.rest, CHUNK)
            self.rest = self.member.unconsumed_tail
            if piece:
                self.ready += piece
                return

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            self.more()
        out, self.ready = self.ready[:n], self.ready[n:]
        return out

    def head(self) -> dict[str, str]:
        while b"\r\n\r\n" not in self.ready:
            self.more()
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _chunks(source: pa.NativeFile, records: int) -> Iterator[dict]:
    members = _Members(source)
    for _ in range(records):
        head = members.head()
        number = lambda name: int(head[name]) if name in head else None
        left, said = int(head["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
        row = {"record_id": head["WARC-Record-ID"], "page_id": number("Page-ID"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"]}
        row |= {"refers_to": number("Refers-To-Page-ID"), "payload_bytes": number("Payload-Length"), "payload_digest": said}
        digest, done, chunk_no = hashlib.sha1(), 0, 0
        while True:
            data = members.take(min(left, CHUNK))
            digest.update(data)
            left, done = left - len(data), done + len(data)
            so_far = _base32(digest.digest())
            if not left and head["WARC-Type"] == "response" and so_far != said:
                raise ValueError(f"the payload of {head['WARC-Record-ID']} doesn't match its digest")
            yield row | {"chunk_no": chunk_no, "last": not left, "data": data, "bytes_so_far": done, "digest_so_far": so_far}
            chunk_no += 1
            if not left:
                break
        if members.take(4) != b"\r\n\r\n":
            raise ValueError(f"{head['WARC-Record-ID']} isn't followed by two line breaks")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in CHUNKS.split(", ")]
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(n, kinds[x.split()[1]]) for n, x in zip(names, CHUNKS.split(", "), strict=True)])
    for batch in batches:
        for split in batch.to_pylist():
            system, place = files.FileSystem.from_uri(split["path"])
            with system.open_input_file(place) as source:
                source.seek(split["start"])
                rows, held = [], 0
                for row in _chunks(source, split["records"]):
                    rows.append(row)
                    held += len(row["data"]) + 500
                    if held >= 4 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record for each row of ``pages`` below ``folder``; returns the manifest.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored.  The
    payload is the html in UTF-8 (null: empty).  Of equal payloads of at least
    ``least_revisit_bytes``, the one with the smallest ``page_id`` (null last) is written as
    response and the others as revisits without payload; shorter ones are all responses, and so
    are rows that repeat both id and payload of a response.  ``folder`` is a path or URI that
    all executors share and Arrow's file systems can open.

    Rows meet their payload's first page in a join on the digest; one payload may belong to a
    third of all pages, and adaptive execution splits that part of the join.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    rows = rows.withColumns({"sha1": F.unhex(F.sha1("html")), "payload_bytes": F.octet_length("html").cast("long")})
    long_enough = F.col("payload_bytes") >= least_revisit_bytes
    repeated = rows.filter(long_enough).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisit = F.col("n_sha1").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    joined = rows.join(repeated.withColumnRenamed("sha1", "n_sha1"), long_enough & (F.col("sha1") == F.col("n_sha1")), "left")
    kind = F.when(revisit, "revisit").otherwise("response")
    typed = joined.select("page_id", "url", "html", "sha1", "payload_bytes", kind.alias("record_type"), F.when(revisit, F.col("first")).alias("refers_to"))
    return materialize(typed.mapInArrow(_write(folder), MANIFEST), "archives")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Chunks of all records that ``manifest`` lists, with checked digests.

    A payload of n bytes has one row per begun megabyte, and at least one; ``data`` holds the
    chunk, ``bytes_so_far`` and ``digest_so_far`` describe the payload up to its end, and
    ``last`` marks the final one.  A revisit has one empty chunk.
    """
    spread = manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4) if not manifest.isEmpty() else manifest
    return spread.mapInArrow(_read, CHUNKS)


def archive_folder(root: str) -> str:
    """A new folder name for one run's archives below ``root``."""
    return f"{root.rstrip('/')}/web-archives-{new_run_id()}"

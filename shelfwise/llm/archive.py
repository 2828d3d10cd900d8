"""Web archives (WARC): written record by record, read back by a reader that survives damage.

Executors write archives straight to the shared folder and return a table of
finished files; a file left by a lost task is named in no table and so never
read.  The reader cuts archives into byte ranges.  Each range starts at the
first sound record at or after its beginning, so one large archive is read by
many tasks, and damage costs only the damaged bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, functions as F

RECORD_SCHEMA = ("path string, position long, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, problem string, gap_bytes long")
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
BLOCK = 1 << 18


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a location, as Spark names it (file:, s3a:, gs:, hdfs: or a bare path)."""
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    uri = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))
    return pafs.FileSystem.from_uri(uri)


def _header(value: str | None) -> str:
    """A header value on one line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value or "")


def _record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{_header(record_id)}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {_header(url)}"] if url else []),
        *([f"WARC-Refers-To: <{_header(refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to else []),
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}", f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def plan_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add digest and refers_to: of equal payloads of ``least_bytes`` or more, all but the one with the largest id refer to it.

    Only ids and digests are grouped; page bodies move once, by id, so a payload
    shared by a third of all pages does not gather in one task.
    """
    keys = pages.select("record", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).filter(F.col("size") >= least_bytes)
    first = keys.groupBy("digest").agg(F.max("record").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = (keys.join(first, "digest").filter(F.col("record") != F.col("first"))
             .groupBy("record", "digest").agg(F.max("first").alias("first")))
    return pages.withColumn("digest", F.sha1("payload")).join(later, ["record", "digest"], "left")


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 1000, roll_bytes: int = 256 << 20, compress: bool = True) -> DataFrame:
    """Write one record per row of ``pages`` (record long, url string, payload binary) to archives in ``folder``.

    Returns a lazy table of finished files (path, length, records); store it
    before reading, since computing it is what writes.  A null payload is
    empty, a null url leaves its header out.  Archives end after ``roll_bytes``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = plan_revisits(pages.select("record", "url", F.coalesce("payload", F.lit(b"")).alias("payload")), least_revisit_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        out, name, size, count = None, "", 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "length": size, "records": count}],
                                              pa.schema([("path", pa.string()), ("length", pa.int64()), ("records", pa.int64())]))

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc{'.gz' if compress else ''}", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                data = _record(f"urn:record:{row['record']}", row["url"], row["payload"], row["digest"],
                               None if row["first"] is None else f"urn:record:{row['first']}", date)
                if compress:
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    data = packer.compress(data) + packer.flush()
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= roll_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return rows.select("record", "url", "payload", "digest", "first").mapInArrow(write, "path string, length long, records long")


class _Window:
    """A sliding view of a file: bytes from ``at`` on, read in blocks as they are needed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def grow(self, size: int = BLOCK) -> bool:
        more = self.file.read(size)
        self.data += more
        return bool(more)

    def skip(self, n: int) -> None:
        while n > len(self.data):
            n -= len(self.data)
            self.at += len(self.data)
            self.data = b""
            if not self.grow():
                return
        self.at, self.data = self.at + n, self.data[n:]


def _plain_record(view: _Window) -> tuple[bytes, bytes, int] | str:
    """Header block, body and total length of the uncompressed record at the view's start, or what is wrong with it."""
    while (end := view.data.find(b"\r\n\r\n")) < 0:
        if len(view.data) > BLOCK or not view.grow():
            return "header without end"
    if not (m := re.search(rb"(?im)^content-length:\s*(\d+)\s*$", view.data[:end].replace(b"\r\n", b"\n"))):
        return "no content length"
    total = end + 4 + int(m[1]) + 4
    while len(view.data) < total:
        if not view.grow(max(BLOCK, min(total - len(view.data), 64 * BLOCK))):
            return "record cut short"
    if view.data[total - 4:total] != b"\r\n\r\n":
        return "no record end where the length says"
    return view.data[:end], view.data[end + 4:total - 4], total


def _member_record(view: _Window) -> tuple[bytes, bytes, int] | str:
    """The same for a compressed member, whose own checksum must hold."""
    unpack, parts, used = zlib.decompressobj(31), [], 0
    try:
        while not unpack.eof:
            if used == len(view.data) and not view.grow():
                return "member cut short"
            piece = view.data[used:used + BLOCK]
            parts.append(unpack.decompress(piece))
            used += len(piece)
    except zlib.error as error:
        return f"damaged member: {str(error)[:80]}"
    data = b"".join(parts)
    end = data.find(b"\r\n\r\n")
    if not data.startswith(VERSION) or end < 0 or not data.endswith(b"\r\n\r\n"):
        return "member holds no record"
    return data[:end], data[end + 4:-4], used - len(unpack.unused_data)


def _fields(head: bytes, body: bytes) -> dict | str:
    """Columns of a record, or what check failed."""
    names = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if names.get("content-length") != str(len(body)):
        return "length differs"
    want = names.get("warc-block-digest", "")
    if want.startswith("sha1:") and want[5:] != base64.b32encode(hashlib.sha1(body).digest()).decode():
        return "block digest differs"
    http, _, payload = body.partition(b"\r\n\r\n") if names.get("content-type", "").startswith("application/http") else (b"", b"", body)
    kind, digest, size = names.get("warc-type"), names.get("warc-payload-digest", ""), len(payload)
    if kind == "revisit":
        payload = None
        size = int(m[1]) if (m := re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)) else None
        digest = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
    else:
        found = hashlib.sha1(payload)
        if digest.startswith("sha1:") and digest[5:] != base64.b32encode(found.digest()).decode():
            return "payload digest differs"
        digest = found.hexdigest()
    bare = lambda x: x.strip("<>") if x else None
    return {"record_id": bare(names.get("warc-record-id")), "record_type": kind, "target_uri": names.get("warc-target-uri"),
            "refers_to": bare(names.get("warc-refers-to")), "payload_digest": digest, "payload_bytes": size, "payload": payload}


def salvage(file: pa.NativeFile, start: int, stop: int) -> Iterator[dict]:
    """Records of a file that begin in [start, stop), and a row for every gap of bytes that holds no sound record.

    After a failed check the search goes on one byte further, to the next gzip
    member or version line that passes all checks.  A range that begins inside a
    record owns nothing before the next sound record: its bytes belong to the
    range before, which reports them if they are damaged.
    """
    view = _Window(file, start)
    gap, why = (None, "") if start else (0, "no record here")
    while True:
        if len(view.data) < len(VERSION):
            view.grow()
        kind = _member_record if view.data.startswith(MEMBER) else _plain_record if view.data.startswith(VERSION) else None
        got = kind(view) if kind else "no record here"
        row = got if isinstance(got, str) else _fields(*got[:2])
        if isinstance(row, dict):
            if gap is not None and gap < view.at:
                yield {"position": gap, "problem": why, "gap_bytes": view.at - gap}
            if view.at >= stop:
                return
            yield {"position": view.at, **row}
            view.skip(got[2])
            gap, why = view.at, "no record here"
            continue
        if not view.data:
            if gap is not None and gap < view.at:
                yield {"position": gap, "problem": why, "gap_bytes": view.at - gap}
            return
        if gap is None and view.at >= stop:
            return  # no record begins in this range
        if kind and why == "no record here":
            why = row
        view.skip(1)
        while True:  # to the next place where a record may begin
            places = [p for p in (view.data.find(MEMBER), view.data.find(VERSION)) if p >= 0]
            if places:
                view.skip(min(places))
                break
            view.skip(max(0, len(view.data) - len(VERSION) + 1))
            if not view.grow():
                view.skip(len(view.data))
                break


def read_archives(files: DataFrame, range_bytes: int = 32 << 20, payloads: bool = True) -> DataFrame:
    """Read archives (``files``: path, length) in byte ranges; one row per record and per quarantined gap.

    Gaps have ``problem`` and ``gap_bytes`` and no record columns.  Plain and
    member-wise compressed archives may be mixed, and damaged ones are read as
    far as their records are sound.  An empty file gives no row.  To read a
    folder from elsewhere, list it with Spark's ``binaryFile`` source (path,
    length), which does not load contents.
    """
    ranges = files.filter("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    types = {"position": pa.int64(), "payload_bytes": pa.int64(), "gap_bytes": pa.int64(), "payload": pa.binary()}
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    schema = pa.schema([(n, types.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = open_store(part["path"])
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for row in salvage(file, part["start"], part["start"] + range_bytes):
                        if not payloads:
                            row.pop("payload", None)
                        rows.append({"path": part["path"], **row})
                        size += len(row.get("payload") or b"") + 500
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition("path", "start").mapInArrow(read, RECORD_SCHEMA)

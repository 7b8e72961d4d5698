"""Write web records to WARC archives and read them back in parallel.

Every record is a gzip member of its own. The reader cuts archives into byte ranges. A
task looks for the gzip magic in its range, accepts a candidate when the bytes decode to
a WARC header, and owns the records that start inside the range, also where their end
lies beyond it. No index and no reading from the start of a file is needed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.files import open_store

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "headers map<string,string>, http_headers map<string,string>, payload binary, archive string, offset long"


def _member(row: dict) -> bytes:
    """One compressed record. A revisit has the HTTP headers of its payload and no payload."""
    revisit = row["refers_to"] is not None
    payload = row["payload"] or b""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", row["url"] or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        **({"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition; returns ``archive, n_bytes`` of each.

    ``records`` has ``record_id, url, payload, refers_to``; a non-NULL
    ``refers_to`` makes a revisit. Each attempt of a task writes a file of its own, and
    only files that the returned table names count, so a repeated task does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for at in range(batch.num_rows):
                    member = _member(batch.slice(at, 1).to_pylist()[0])
                    out.write(member)
                    size += len(member)
        yield pa.record_batch([[f"{folder}/{name}"], [size]], ["archive", "n_bytes"])

    columns = ["record_id", "url", "payload", "refers_to"]
    return records.select(*columns).mapInArrow(write, "archive string, n_bytes long")


class _Window:
    """Bytes of a file from any offset on, read in steps."""

    def __init__(self, source, size: int, step: int = 1 << 20):
        self.source, self.size, self.step = source, size, step
        self.start, self.held = 0, b""

    def at(self, offset: int) -> bytes:
        """At least three bytes from ``offset`` on, fewer only at the end of the file."""
        known = self.start + len(self.held)
        if offset < self.start or min(offset + len(MAGIC), self.size) > known:
            self.source.seek(offset)
            self.start, self.held = offset, self.source.read(min(self.step, self.size - offset))
        return self.held[offset - self.start :]


def _decode(window: _Window, offset: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``offset`` and where the member ends, if it is one."""
    unpacker, parts, at, checked = zlib.decompressobj(31), [], offset, False
    while not unpacker.eof:
        data = window.at(at)
        if not data:
            return None
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        at += len(data) - len(unpacker.unused_data)
        if not checked and (head := b"".join(parts)[:5]):
            if not b"WARC/".startswith(head):
                return None
            checked = len(head) == 5
    return (b"".join(parts), at) if checked else None


def _next_member(window: _Window, offset: int, end: int) -> int | None:
    """The first gzip magic that starts in ``[offset, end)``."""
    while offset < end:
        data = window.at(offset)
        if not data:
            return None
        found = data.find(MAGIC)
        if found >= 0:
            return offset + found if offset + found < end else None
        offset += max(len(data) - len(MAGIC) + 1, 1)
    return None


def _fields(head: bytes) -> list[tuple[str, str]]:
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return [(name.strip().lower(), value.strip()) for name, colon, value in lines if colon]


def _parse(record: bytes) -> tuple[list, list, bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _fields(head)
    length = dict(headers).get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest
    if not dict(headers).get("content-type", "").startswith("application/http"):
        return headers, [], block
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers, _fields(http), payload


def read_archives(archives: DataFrame, range_bytes: int = 32 * 2**20) -> DataFrame:
    """All records of the archives in ``archive, n_bytes``, read by byte ranges.

    Returns ``headers`` and ``http_headers`` (names in lower case; of a repeated name the
    last counts), ``payload`` (empty for revisits), ``archive`` and ``offset``. Bytes
    that are no WARC record are passed over. Empty archives give no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.map_(pa.string(), pa.string())] * 2 + [pa.binary(), pa.string(), pa.int64()]
        names = ["headers", "http_headers", "payload", "archive", "offset"]
        pack = lambda rows: pa.record_batch(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(part["archive"])
            rows, held = [], 0
            with store.open_input_file(path) as source:
                window = _Window(source, part["n_bytes"])
                end = min(part["start"] + range_bytes, part["n_bytes"])
                at = _next_member(window, part["start"], end)
                while at is not None:
                    found = _decode(window, at)
                    if found:
                        headers, http, payload = _parse(found[0])
                        rows.append((list(dict(headers).items()), list(dict(http).items()), payload, part["archive"], at))
                        held += len(found[0])
                    if held > 8 << 20:
                        yield pack(rows)
                        rows, held = [], 0
                    at = _next_member(window, found[1] if found else at + 1, end)
            if rows:
                yield pack(rows)

    ranges = archives.where("n_bytes > 0").select(
        "archive", "n_bytes",
        F.explode(F.expr(f"sequence(0L, n_bytes - 1, {int(range_bytes)}L)")).alias("start"))
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "archive", "start").mapInArrow(read, RECORD)

"""Web pages as WARC archives, written and read as streams.

Writing: each task streams its records into one archive, a gzip member per
record. A payload that another record already holds is written as a revisit of
that record. Reading: an archive becomes a chunked record table, one row per
record and chunk number. Payloads pass through in chunks of bounded size, and
each chunk carries the running length and SHA-1 of its record so far, so no
record has to fit into memory and the last chunk tells the whole digest.

Archives are files in a folder that all machines share. Only archives that a
finished task has listed are ever read, so a task that was lost and ran again
leaves nothing behind that counts.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.store import Store

CHUNK_BYTES = 1 << 20
#: Smaller payloads are always stored, never referred to.
LEAST_REVISIT_BYTES = 1000
GZIP = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: What stands for the number of a page without one.
NO_ID = "None"

ARCHIVE_ROWS = "archive string, records long"
CHUNK_ROWS = (
    "record_id long, chunk_no long, data binary, bytes_so_far long, sha1_so_far string, record_type string, "
    "refers_to long, target_uri string, last boolean"
)


def _header(row: dict) -> bytes:
    """WARC and HTTP header of a page's record."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{row['id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}",
    ]
    if row["url"]:
        lines.append("WARC-Target-URI: " + "".join(row["url"].split()))
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{row['refers_to']}>"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode("utf-8", "surrogatepass")


def _write_archives(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        name, records, archive = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if archive is None:
                files.create_dir(root, recursive=True)
                archive = files.open_output_stream(f"{root}/{name}", compression=None)
            heads = batch.drop_columns(["payload"]).to_pylist()
            for head, payload in zip(heads, batch["payload"]):
                member = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                archive.write(member.compress(_header(head)))
                if head["refers_to"] is None:
                    body = memoryview(payload.as_buffer()) if payload.is_valid else memoryview(b"")
                    for at in range(0, len(body), CHUNK_BYTES):
                        archive.write(member.compress(body[at : at + CHUNK_BYTES]))
                archive.write(member.compress(b"\r\n\r\n"))
                archive.write(member.flush())
                records += 1
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records]})

    return run


class _Member:
    """Unpacked bytes of the records in an archive, read a bounded piece at a time."""

    def __init__(self, stream):
        self.stream, self.packed, self.ready = stream, b"", b""
        self.member = zlib.decompressobj(GZIP)

    def fill(self) -> bool:
        """Unpack some more bytes; False at the end of the archive."""
        while True:
            if self.member.eof:
                self.packed, self.member = self.member.unused_data, zlib.decompressobj(GZIP)
            if not self.packed:
                self.packed = self.stream.read(CHUNK_BYTES)
                if not self.packed:
                    return False
            more = self.member.decompress(self.packed, CHUNK_BYTES)
            self.packed = self.member.unconsumed_tail
            if more:
                self.ready += more
                return True

    def header(self) -> dict[str, str] | None:
        """Fields up to the next empty line; None at the end of the archive."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                if self.ready.strip():
                    raise ValueError("archive ends within a header")
                return None
        lines = self.ready[:end].decode("utf-8", "surrogatepass").split("\r\n")
        self.ready = self.ready[end + 4 :]
        return dict(line.split(": ", 1) for line in lines[1:]) | {"": str(end + 4)}

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks."""
        while size:
            if not self.ready and not self.fill():
                raise ValueError("archive ends within a record")
            part, self.ready = self.ready[: min(size, CHUNK_BYTES)], self.ready[min(size, CHUNK_BYTES) :]
            size -= len(part)
            yield part


def _page_id(field: str | None) -> int | None:
    number = field.strip("<>").removeprefix(RECORD_ID) if field else NO_ID
    return None if number == NO_ID else int(number)


def _read_archives(folder: str):
    def chunks(stream) -> Iterator[dict]:
        archive = _Member(stream)
        while (head := archive.header()) is not None:
            http = archive.header()
            left = int(head["Content-Length"]) - int(http[""])
            row = {
                "record_id": _page_id(head["WARC-Record-ID"]),
                "record_type": head["WARC-Type"],
                "refers_to": _page_id(head.get("WARC-Refers-To")),
                "target_uri": head.get("WARC-Target-URI"),
            }
            if row["record_type"] == "revisit":  # the payload is elsewhere; its length and digest are here
                sha1 = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                yield row | {
                    "chunk_no": 0, "data": None, "bytes_so_far": int(http["Content-Length"]), "sha1_so_far": sha1,
                    "last": True,
                }
            else:
                digest, number, size = hashlib.sha1(), 0, left
                for data in archive.take(left) if left else [b""]:
                    digest.update(data)
                    left -= len(data)
                    yield row | {
                        "chunk_no": number, "data": data, "bytes_so_far": size - left,
                        "sha1_so_far": digest.hexdigest(), "last": not left,
                    }
                    number += 1
            for end in archive.take(4):
                if end.strip():
                    raise ValueError("a record is longer than its header says")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("record_id", pa.int64()), ("chunk_no", pa.int64()), ("data", pa.binary()),
                ("bytes_so_far", pa.int64()), ("sha1_so_far", pa.string()), ("record_type", pa.string()),
                ("refers_to", pa.int64()), ("target_uri", pa.string()), ("last", pa.bool_()),
            ]
        )
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                held, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for row in chunks(stream):
                        held.append(row)
                        size += len(row["data"] or b"")
                        if size >= CHUNK_BYTES or len(held) >= 5000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return run


def write_archives(
    pages: DataFrame, store: Store, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write one record per page and return the list of archives: (archive, records).

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one
    with the largest id holds the payload and the others revisit it; rows that
    repeat that id all hold it. Null payloads are empty. Pages without an id always
    hold their payload.
    """
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), body.alias("payload"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")})
    holders = (
        rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("sha1")
        .agg(F.max("id").alias("holder"), F.min("id").alias("least"))
        .where("holder > least")
        .drop("least")
    )
    known = rows.join(holders, "sha1", "left").withColumn("refers_to", F.when(F.col("id") != F.col("holder"), F.col("holder")))
    listed = known.select(
        "id", "url", "sha1", "bytes", "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    ).mapInArrow(_write_archives(store.path("archives")), ARCHIVE_ROWS)
    return store.write(listed, "archive-list")


def read_archives(archives: DataFrame, store: Store) -> DataFrame:
    """The chunked record table of listed archives.

    Rows are (record_id, chunk_no, data) with the running length and SHA-1, the
    record's type and target, and ``last`` on its final chunk. A revisit
    has one row without data.
    """
    each = archives.repartition(max(1, archives.count()), "archive")
    return each.mapInArrow(_read_archives(store.path("archives")), CHUNK_ROWS)

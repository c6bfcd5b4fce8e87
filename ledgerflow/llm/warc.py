"""Write web pages as WARC archives and read archives back, record by record.

Every record is a gzip member of its own. The reader decompresses a member piece by piece, frames the
record by its content length, and checks the digests as the bytes pass, so that neither an archive nor a
record's compressed form is ever held whole. Pages with equal payloads are stored once: the one with the
smallest id is a response, the others are revisits that refer to it.

Each task writes archives under names of its own and reports them in a manifest. Only archives in the
manifest are read, so a task that ran twice or was lost halfway leaves nothing that counts.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, stage_table
from ledgerflow.session import new_work_dir, ship_library

ARCHIVE_BYTES = 256 << 20
PIECE = 1 << 16
DATE = "2026-01-01T00:00:00Z"
END = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit without the payload if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode("utf-8", "surrogatepass")
    return packer.compress(head + END + block + END) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_member(pieces: Iterator[bytes]) -> dict:
    """The record that the decompressed ``pieces`` of one member hold; raises ValueError if it is damaged."""
    held = b""

    def until_blank_line() -> bytes:
        nonlocal held
        while END not in held:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("record ends within its header")
            held += piece
        head, _, held = held.partition(END)
        return head

    fields = _fields(until_blank_line())
    left = int(fields["content-length"])
    http = until_blank_line() + END
    left -= len(http)
    block, payload, size = hashlib.sha1(http), hashlib.sha1(), 0
    while left:
        piece = held or next(pieces, None)
        if piece is None:
            raise ValueError("record ends within its block")
        held = piece[left:]
        piece = piece[:left]
        left -= len(piece)
        size += len(piece)
        block.update(piece)
        payload.update(piece)
    if held + b"".join(pieces) != END:
        raise ValueError("record is longer than its content length")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-block-digest"] != "sha1:" + base64.b32encode(block.digest()).decode() or (
            not revisit and digest != base64.b32encode(payload.digest()).decode()):
        raise ValueError("record does not match its digest")
    page = fields["warc-record-id"].removeprefix("<urn:page:").removesuffix(">")
    refers_to = fields.get("warc-refers-to", "").removeprefix("<urn:page:").removesuffix(">")
    return {"page_id": int(page) if page else None,
            "payload_bytes": int(_fields(http[:-4])["content-length"]) if revisit else size, "payload_digest": digest,
            "record_type": fields["warc-type"], "refers_to": int(refers_to) if refers_to else None}


def read_archive(stream) -> Iterator[dict]:
    """All records of an archive, from a file-like object, in order."""
    rest = stream.read(PIECE)
    while rest:
        member = zlib.decompressobj(31)

        def pieces(member=member) -> Iterator[bytes]:
            nonlocal rest
            while not member.eof:
                if not rest:
                    raise ValueError("archive ends within a record")
                yield member.decompress(rest, PIECE)
                rest = member.unconsumed_tail or member.unused_data or (b"" if member.eof else stream.read(PIECE))

        yield read_member(pieces())
        rest = rest or stream.read(PIECE)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` rows as archives in ``folder``; returns their manifest, staged."""
    ship_library(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, records = None, "", 0

        def closed() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                page_id, url, html, refers_to = row
                out.write(record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to))
                records += 1
                if out.tell() >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return stage_table(pages.select("page_id", "url", "html", "refers_to").mapInArrow(
        write, "path string, records long, bytes long"), "archive-manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all archives in ``manifest``, checked against their digests."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for row in read_archive(stream):
                        rows.append(row)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, min(manifest.count(), 4 * manifest.sparkSession.sparkContext.defaultParallelism))
    return manifest.select("path").repartition(tasks).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all pages as WARC archives, then list the records found in them.

    Null pages have an empty payload. Of equal payloads the page with the smallest id is stored; pages
    without an id are always stored themselves. An id may occur with several payloads.
    """
    pages = corpus_table(spark, base_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1("html"))
    digests = stage_table(pages.select("page_id", "digest"), "page-digests")
    stored = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(stored, "digest").filter("page_id != refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    folder = new_work_dir(spark, "archives")
    manifest = write_archives(pages.join(revisits, ["page_id", "digest"], "left"), folder)
    return read_archives(manifest, folder)

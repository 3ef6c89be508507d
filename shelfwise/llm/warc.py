"""Web archives: writing pages as WARC records, normalising whole-file gzip archives, and reading records back.

Some crawlers compress an archive as one gzip stream, which can only be read from
its start.  The normaliser inflates such a file once, record by record, writes
every record as a gzip member of its own, and writes an index of offsets beside
the archive.  Any record can then be read alone, and many tasks can share a file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, path_join
from .files import fresh_path, locate

#: A writer starts a new archive once the last holds so many bytes of records.
ARCHIVE_BYTES = 64 << 20
BLOCK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS

INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("record_id", pa.string()), ("target_uri", pa.string())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: object, url: str | None, payload: bytes, refers_to: object = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A page as a response record, or as a revisit of the page ``refers_to``, which leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else quote(str(page_id))}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else "urn:page:unknown",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{quote(str(refers_to))}>", "WARC-Profile": PROFILE}
        payload = b""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(http) + len(payload)}\r\n\r\n".encode() + http + payload + b"\r\n\r\n"


def read_fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def inflated(stream: io.RawIOBase) -> Iterator[bytes]:
    """The contents of a gzip file of one or many members, in blocks of bounded size."""
    inflate = zlib.decompressobj(_GZIP)
    while data := stream.read(BLOCK_BYTES):
        while data:
            yield inflate.decompress(data, BLOCK_BYTES)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data = inflate.unused_data
                inflate = zlib.decompressobj(_GZIP)
    yield inflate.flush()


def split_records(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record; a record cut off at the end of a file is left out."""
    held = bytearray()
    wanted, fields = 0, None
    for block in blocks:
        held += block
        while True:
            if fields is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields = read_fields(bytes(held[:end]))
                wanted = end + 4 + int(fields.get("content-length", 0)) + 4
            if len(held) < wanted:
                break
            yield fields, bytes(held[:wanted])
            del held[:wanted]
            fields = None


def member(record: bytes) -> bytes:
    deflate = zlib.compressobj(wbits=_GZIP)
    return deflate.compress(record) + deflate.flush()


def normalise_archive(uri: str, folder: str) -> pa.Table:
    """Rewrite an archive with a gzip member for each record; returns its index, also written beside it."""
    source, path = locate(uri)
    out_uri = fresh_path(folder, "warc.gz")
    system, out_path = locate(out_uri)
    rows, offset = [], 0
    with source.open_input_stream(path, compression=None) as stream, system.open_output_stream(out_path, compression=None) as out:
        for fields, record in split_records(inflated(stream)):
            data = member(record)
            out.write(data)
            names = (fields.get("warc-record-id"), fields.get("warc-target-uri"))
            rows.append((out_uri, offset, len(data), *names))
            offset += len(data)
    columns = zip(*rows, strict=True) if rows else [[] for _ in INDEX]
    index = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, INDEX, strict=True)], schema=INDEX)
    with system.open_output_stream(f"{out_path}.index.parquet") as out:
        pq.write_table(index, out)
    return index


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page as a record of an archive that is one gzip stream; returns the ``archive`` files.

    Of pages with equal payloads the one with the smallest key is written in full
    and the others refer to it.  A missing payload is empty.  Rows that repeat the
    smallest key, and rows without a key, are written in full.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    digests = pages.select(F.col(key).alias("_key"), F.sha1(payload).alias("_digest"))
    firsts = digests.groupBy("_digest").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last")).where("_first < _last")
    later = digests.join(firsts.drop("_last"), "_digest").where("_key > _first").distinct()
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), payload.alias("_html"), F.sha1(payload).alias("_digest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, deflate = None, 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    uri = fresh_path(folder, "warc.gz")
                    system, path = locate(uri)
                    out, size, deflate = system.open_output_stream(path, compression=None), 0, zlib.compressobj(wbits=_GZIP)
                page, target, text, first = (batch.column(name)[row].as_py() for name in ("_key", "_url", "_html", "_first"))
                record = page_record(page, target, text.encode(), first)
                out.write(deflate.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(deflate.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [uri]})
        if out is not None:
            out.write(deflate.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [uri]})

    return rows.join(later, ["_key", "_digest"], "left").mapInArrow(write, "archive string").checkpoint()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every file in the column ``archive``; returns the index of all records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                yield from normalise_archive(uri, folder).to_batches()

    return archives.mapInArrow(run, "archive string, offset bigint, size bigint, record_id string, target_uri string").checkpoint()


def read_records(index: DataFrame) -> DataFrame:
    """Read the records named by an index: ``record_id``, ``record_type``, ``refers_to_id``, ``target_uri``, ``payload_digest``,
    ``payload_bytes`` (of the full payload, revisits too) and ``payload`` (null for revisits)."""
    names = ["record_id", "record_type", "refers_to_id", "target_uri", "payload_digest", "payload_bytes", "payload"]
    types = [*[pa.string()] * 5, pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream, rows, size = None, None, [], 0
        for places in batches:
            for uri, offset, length in zip(*(places.column(n).to_pylist() for n in ("archive", "offset", "size")), strict=True):
                if uri != opened:
                    system, path = locate(uri)
                    opened, stream = uri, system.open_input_file(path)
                head, _, rest = zlib.decompress(stream.read_at(length, offset), _GZIP).partition(b"\r\n\r\n")
                fields = read_fields(head)
                http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
                kind = fields["warc-type"]
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"{uri} at {offset}: the payload does not match its digest")
                payload_bytes = int(read_fields(http)["content-length"])
                rows.append((fields["warc-record-id"], kind, fields.get("warc-refers-to"), fields["warc-target-uri"], digest,
                             payload_bytes, payload if kind == "response" else None))
                size += len(payload)
                if size >= BLOCK_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
        if rows:
            yield batch(rows)

    fields = "record_id string, record_type string, refers_to_id string, target_uri string, payload_digest string, payload_bytes bigint, payload binary"
    return index.select("archive", "offset", "size").mapInArrow(run, fields)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, normalise these, and read every record back through the index."""
    folder = path_join(checkpoint_dir(pages.sparkSession), f"archives-{uuid.uuid4().hex}")
    whole = write_archives(pages, path_join(folder, "whole"))
    records = read_records(normalise_archives(whole, path_join(folder, "normalised")))
    page = lambda name: F.nullif(F.regexp_extract(name, "^<urn:page:(.*)>$", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to_id").alias("refers_to")
    )

"""WARC archives of web pages: a deduplicating writer and a splittable reader.

Every record is a gzip member of its own.  The reader cuts archives into byte
ranges: a task looks for gzip magic from the start of its range, accepts a
place only if WARC headers decode there, and reads the records that start
inside its range, the last one beyond its end if need be.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workers import send
from tessera.session import materialize

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
HEADER_BYTES = 1 << 16
LEVEL = 4
RECORD_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if re.match(r"[a-zA-Z][\w+.-]+:", path):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit if it refers to another record, as a
    gzip member.  A revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` from one decoded record."""
    head, _, block = data.partition(b"\r\n\r\n")
    field = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = block[: int(field["content-length"])].partition(b"\r\n\r\n")
    named = {name: field[name].strip("<>") for name in ("warc-record-id", "warc-refers-to") if name in field}
    if field["warc-type"] == "revisit":
        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        digest = field.get("warc-payload-digest", "").removeprefix("sha1:")
        return named.get("warc-record-id"), "revisit", field.get("warc-target-uri"), named.get("warc-refers-to"), digest, length, None
    return named.get("warc-record-id"), field["warc-type"], field.get("warc-target-uri"), None, payload_digest(payload), len(payload), payload


def first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages whose payload is that of a page with a smaller id: ``page_id`` and
    that page, ``refers_to``.  Only payloads of ``min_bytes`` or more count."""
    keys = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", F.sha1("payload").alias("digest"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return keys.join(first.hint("rebalance"), "digest").where("page_id > refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files
    below ``folder``, one per task, and return their ``path`` and ``size``.

    A null ``html`` has an empty payload.  Of equal payloads, the page with the
    smallest id is a response and the others revisit it.  A page without an id
    is always a response.  Each attempt of a task writes a file of its own and
    only finished ones are returned, so a lost executor leaves no half records.
    """
    send(pages)
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    marked = pages.join(first_copies(pages, min_bytes), "page_id", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            for page, url, payload, first in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                data = record(urn(page), url, payload, urn(first) if pd.notna(first) else None, date)
                out.write(data)
                size += len(data)
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    return materialize(marked.mapInPandas(write, "path string, size long"), "archives")[0]


def urn(page_id: float | int | None) -> str:
    return f"urn:page:{int(page_id)}" if pd.notna(page_id) else f"urn:uuid:{uuid.uuid4()}"


def members(store: fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """The decoded WARC records of an archive that start in ``start:end``."""
    with store.open_input_file(path) as file:
        total = file.size()

        def unpacked(at: int, step: int) -> Iterator[tuple[bytes, int | None]]:
            """The decoded parts of the member at a place, the last one with
            where the member ends; none has that if no whole member is there."""
            unpack, where = zlib.decompressobj(31), at
            while not unpack.eof and (data := file.read_at(min(step, total - where), where)):
                try:
                    part = unpack.decompress(data)
                except zlib.error:
                    return
                where += len(data)
                yield part, where - len(unpack.unused_data) if unpack.eof else None

        def decode(at: int) -> tuple[bytes, int] | None:
            """The member at a place and where it ends; None if none is there."""
            parts, end = [], None
            for part, end in unpacked(at, READ_BYTES):
                parts.append(part)
            return (b"".join(parts), end) if end is not None else None

        def begins(at: int) -> bool:
            """Does a member with WARC headers, however long, start at a place?"""
            head = bytearray()
            for part, _ in unpacked(at, HEADER_BYTES) if file.read_at(3, at) == MAGIC else ():
                head += part
                if not head.startswith(b"WARC/"[: len(head)]):
                    return False
                if head.find(b"\r\n\r\n", max(0, len(head) - len(part) - 3)) >= 0:
                    return True
            return False

        at, chained = start, False
        while at < end:
            if not chained:
                ahead = file.read_at(min(READ_BYTES, end - at) + len(MAGIC) - 1, at)
                found = ahead.find(MAGIC)
                if found < 0:
                    at += max(1, len(ahead) - len(MAGIC) + 1)
                    continue
                at += found
                if at >= end:
                    return
            whole = decode(at) if begins(at) else None
            # A place found by its magic alone must also end where another record, or nothing, follows.
            if whole and (chained or whole[1] >= total or begins(whole[1])):
                yield whole[0]
                at, chained = whole[1], True
            else:
                at, chained = at + (0 if chained else 1), False


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of ``archives`` (``path``, ``size``), each read by the task
    whose byte range it starts in.  For a response, the digest and length are
    those of the payload read; a revisit has those of the payload it stands for."""
    send(archives)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = archives.select("path", "size", starts.alias("start"))
    tasks = max(1, min(ranges.count(), 100_000))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path, size, start in batch[["path", "size", "start"]].itertuples(index=False):
                rows, held = [], 0
                for data in members(*open_store(path), start, min(start + range_bytes, size)):
                    fields = parse_record(data)
                    rows.append(fields if with_payload else (*fields[:-1], None))
                    held += len(data)
                    if held > READ_BYTES * 16:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return ranges.repartition(tasks, "path", "start").mapInPandas(read, RECORD_SCHEMA)


def archive_of(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``size`` of the archives at a path or pattern, for ``read_archives``."""
    return spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size"))

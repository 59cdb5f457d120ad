"""Write web pages to WARC archives and read archives back.

Every record is a gzip member of its own. The reader goes through an archive
from front to back in small pieces: it inflates each member step by step, frames
the record by its Content-Length and checks the payload's digest on the way, so
its memory does not depend on the size of an archive or of a record.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.workspace import new_folder, stored
from chandlery.sources.tables import read_table

PIECE = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, digest_verified boolean"
)


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode("ascii")


def _name(page_id) -> str:
    return "<urn:page:>" if pd.isna(page_id) else f"<urn:page:{int(page_id)}>"


def record(page_id, url: str | None, html: str | None, refers_to, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record without a
    body when ``refers_to`` names the page that has the same payload."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode("ascii") + (b"" if revisit else payload)
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_name(refers_to)}"]
    head = "\r\n".join([*fields, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass")
    deflate = zlib.compressobj(6, wbits=31)
    return deflate.compress(head + block + b"\r\n\r\n") + deflate.flush()


def _inflated(stream: BinaryIO) -> Iterator[bytes | None]:
    """Pieces of each gzip member's content, then None at its end."""
    waiting = b""
    while waiting or (waiting := stream.read(PIECE)):
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not waiting and not (waiting := stream.read(PIECE)):
                raise ValueError("the archive ends inside a record")
            piece = member.decompress(waiting, PIECE)
            waiting = member.unused_data if member.eof else member.unconsumed_tail
            if piece:
                yield piece
        yield None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one archive, in order, as rows of ``RECORD_SCHEMA``.

    A record whose length or payload digest does not hold raises ValueError:
    an archive is either whole or unusable.
    """
    pieces = _inflated(stream)
    for piece in pieces:
        head = b""
        while piece is not None and b"\r\n\r\n" not in head:
            head += piece
            piece = next(pieces) if b"\r\n\r\n" not in head else piece
        head, _, rest = head.partition(b"\r\n\r\n")
        fields = _fields(head)
        left = int(fields["content-length"])
        http, sha1, size = b"", hashlib.sha1(), None
        trailer = 0
        while True:
            block, after = rest[:left], rest[left:]
            left -= len(block)
            trailer += len(after)
            if size is None:
                http += block
                if b"\r\n\r\n" in http:
                    http, _, block = http.partition(b"\r\n\r\n")
                    size = 0
            if size is not None:
                sha1.update(block)
                size += len(block)
            if (rest := next(pieces)) is None:
                break
        if left or trailer != 4:
            raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
        kind, stated = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and _digest(sha1) != stated:
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
        if kind == "revisit":
            size = int(_fields(b"\r\n" + http.partition(b"\r\n")[2])["content-length"])
        yield (
            _page(fields.get("warc-record-id")),
            fields.get("warc-target-uri"),
            size,
            stated,
            kind,
            _page(fields.get("warc-refers-to")),
            kind == "response",
        )


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as one archive per task
    under ``folder`` and return the archives' ``path`` and ``records``.

    A null html is an empty payload. Among pages with equal payloads, the one
    with the smallest id is stored and the others are revisits of it; rows that
    repeat that id, and pages without any id to refer to, are stored as well.
    """
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = pages.select("page_id", "url", "html", payload.alias("payload"))
    shared = (
        keyed.groupBy("payload")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("payload", "first")
    )
    # Ids go to the tasks as text: pandas would round large ones in a column that also has nulls.
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    linked = keyed.join(shared, "payload", "left").select(
        F.col("page_id").cast("string"), "url", "html", original.cast("string").alias("refers_to")
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A repeated attempt writes a new file; only files of finished tasks are returned.
        path, records, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for frame in frames:
            for row in zip(frame["page_id"], frame["url"], frame["html"], frame["refers_to"]):
                if out is None:
                    system, name = _file_system(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                out.write(record(*row, date))
                records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return stored(linked.mapInPandas(write, "path string, records long"), "warc-manifest")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose ``path`` is given, one archive per task."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            # As objects first, or large ids beside missing ones would be rounded.
            return pd.DataFrame(rows, columns=columns, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

        for paths in frames:
            for path in paths["path"]:
                system, name = _file_system(path)
                rows = []
                with system.open_input_stream(name, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row)
                        if len(rows) == 10_000:
                            yield frame(rows)
                            rows = []
                yield frame(rows)

    partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(partitions, "path").mapInPandas(read, RECORD_SCHEMA)


def page_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    archives = write_archives(read_table(spark, data_dir, "pages"), new_folder(spark, "warc"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "digest_verified"
    )

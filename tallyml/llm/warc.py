"""Writing pages as WARC archives and reading archives back record by record.

Each record is a gzip member of its own, so a reader can start at any record and a broken one
does not spoil the rest.  The reader never holds more than one record: it inflates the stream
piece by piece, reads the header up to the blank line, takes as many bytes as
``Content-Length`` says, and checks the block and payload digests.

A payload that an earlier page already holds is stored as a revisit record, whose HTTP header
still names the full length.  Tasks write one archive each under a name of their own, and the
list of finished archives is itself a table: what a lost or repeated task leaves behind is never
read.  Archives are opened through Arrow's file systems, so any shared storage will do.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.common import column, text_of, written
from tallyml.sources.tables import fresh_dir

READ_BYTES = 1 << 18
ARCHIVE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, url string, payload binary")


def payload_digest(data: bytes) -> str:
    """Bare upper-case base-32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit without the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
        b"Content-Length: %d\r\n\r\n" % len(payload)
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", "sha1:" + payload_digest(payload))]
    if url is not None:
        # an URL cannot hold line ends; escape them rather than break the header
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    fields += [("WARC-Block-Digest", "sha1:" + payload_digest(block)),
               ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class MemberReader:
    """Reads the inflated bytes of one gzip member after another from a stream."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.raw, self.ready = stream, b"", b""
        self.inflater = None

    def next_member(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        self.raw = self.raw or self.stream.read(READ_BYTES)
        self.inflater, self.ready = zlib.decompressobj(31), b""
        return bool(self.raw)

    def _more(self) -> None:
        if self.inflater.eof:
            raise ValueError("record ends early")
        self.raw = self.raw or self.stream.read(READ_BYTES)
        data = self.inflater.decompress(self.raw, READ_BYTES)
        if not (data or self.raw):
            raise ValueError("archive ends inside a record")
        self.ready += data
        self.raw = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            self._more()
        found, self.ready = self.ready.split(mark, 1)
        return found

    def take(self, count: int) -> bytes:
        parts, have = [self.ready], len(self.ready)
        while have < count:
            self.ready = b""
            self._more()
            parts.append(self.ready)
            have += len(self.ready)
        data = b"".join(parts)
        self.ready = data[count:]
        return data[:count]

    def end_record(self) -> None:
        if self.take(4) != b"\r\n\r\n" or self.ready:
            raise ValueError("record is not framed by its length")
        while not self.inflater.eof:
            self._more()
            if self.ready:
                raise ValueError("record is longer than its length")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """The archive's records as rows of ``RECORD_SCHEMA``; damage raises ValueError."""
    reader = MemberReader(stream)
    while reader.next_member():
        fields = _fields(reader.until(b"\r\n\r\n"))
        block = reader.take(int(fields["content-length"]))
        reader.end_record()
        if fields["warc-block-digest"] != "sha1:" + payload_digest(block):
            raise ValueError("block digest differs")
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and payload_digest(payload) != digest:
            raise ValueError("payload digest differs")
        refers = fields.get("warc-refers-to")
        yield (int(fields["warc-record-id"][10:-1]), fields["warc-type"],
               int(refers[10:-1]) if refers else None, int(_fields(head)["content-length"]), digest,
               fields.get("warc-target-uri"), None if revisit else payload)


def _write_partition(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(
                    batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                record = record_bytes(int(page_id), url, html.encode(),
                                      None if pd.isna(refers_to) else int(refers_to))
                out.write(record)
                size += len(record)
                count += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [name], "records": [count], "bytes": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "records": [count], "bytes": [size]})
    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page below ``folder``; return the finished archives as a table.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the smallest id is the
    response and the others revisit it; shorter payloads are always responses.  A null html is
    empty.  Pages without an id cannot be referred to and are refused with an error; rows that
    repeat an id with the same payload become equal records.
    """
    rows = pages.select(column(id_col).cast("long").alias("page_id"), column(url_col).alias("url"),
                        text_of(html_col).alias("html")) \
        .withColumn("page_id", F.coalesce("page_id", F.raise_error(F.lit("a page has no id"))))
    digests = rows.where(F.octet_length("html") >= min_revisit_bytes) \
        .groupBy(F.sha2("html", 256).alias("digest")) \
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    copied = digests.where("first_id < last_id").select("digest", "first_id")
    joined = rows.withColumn("own", F.sha2("html", 256)) \
        .join(copied, F.col("own") == F.col("digest"), "left")
    refers = F.when((F.col("first_id") < F.col("page_id"))
                    & (F.octet_length("html") >= min_revisit_bytes), F.col("first_id"))
    listed = joined.select("page_id", "url", "html", refers.alias("refers_to"))
    _make_folder(pages, folder)
    return written(listed.mapInPandas(_write_partition(_uri(folder)),
                                      "archive string, records long, bytes long"), "archives")


def _uri(folder: str) -> str:
    return folder if ":" in folder.split("/")[0] else "file://" + folder


def _make_folder(df: DataFrame, folder: str) -> None:
    system, base = fs.FileSystem.from_uri(_uri(folder))
    system.create_dir(base, recursive=True)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives, one archive per task at a time."""
    uri = _uri(folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(uri)
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

        def frame(rows: list) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

        for batch in batches:
            for archive in batch["archive"]:
                rows, size = [], 0
                with system.open_input_stream(f"{base}/{archive}", compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row)
                        size += len(row[-1] or b"") + 500
                        if size > READ_BYTES * 64:
                            yield frame(rows)
                            rows, size = [], 0
                if rows:
                    yield frame(rows)

    spread = archives.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "archive")
    return spread.select("archive").mapInPandas(read, RECORD_SCHEMA)


def archive_folder(df: DataFrame) -> str:
    """A new folder for archives in the cluster's shared storage."""
    return fresh_dir(df.sparkSession, "llm", "warc")

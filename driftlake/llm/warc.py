"""Web archives (WARC 1.1): one gzip member per record, read in sequence.

The reader takes an archive as a stream. It inflates one member after the other piece
by piece, cuts header and content by their stated lengths and compares the digest of
each payload, so that it holds one record at a time, however long the archive is.
Spark reads the archives of a folder side by side.

The writer stores equal long payloads once: other records of the same payload are
revisits that refer to the record that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlake.llm.words import pieces
from driftlake.session import read_table, scratch_dir

#: Payloads from this size on are stored once.
SHARED_FROM = 1_000
#: Archives up to this size come through Spark's own file reader; longer ones are read from their store as a stream.
WHOLE_BYTES = 128 << 20
READ_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
GZIP = 31  # window bits for deflate with a gzip header
RECORD_ID = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_TYPE = ("record_type string, record_id string, refers_to string, url string, archived_at string, payload binary, "
                "payload_bytes long, payload_digest string, intact boolean")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def _fields(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines if v is not None).encode() + b"\r\n"


def pack_record(page_id: object, url: str | None, payload: bytes, digest: bytes, refers_to: object, revisit: bool,
                archived_at: str) -> bytes:
    """A record as one gzip member; a revisit has the page's response header alone."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    content = http if revisit else http + payload
    # A line break in an address would end its field.
    address = None if url is None else "".join(url.splitlines())
    header = b"WARC/1.1\r\n" + _fields([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Date", archived_at), ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
        ("WARC-Profile", _REVISIT_PROFILE if revisit else None),
        ("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(content))])
    return _member(header + content + b"\r\n\r\n")


def write_archives(pages: DataFrame, path: str, archived_at: str = "1970-01-01T00:00:00Z", shared_from: int = SHARED_FROM) -> None:
    """Write ``page_id``, ``url`` and ``html`` as archives to a new folder, a file for each partition.

    Of equal payloads of at least ``shared_from`` bytes, the record with the largest
    ``page_id`` holds the payload and the others revisit it. Rows that repeat that id
    all hold it; rows without an id revisit. A null page counts as empty, a null
    address is left out. An existing folder is refused.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    largest = (pages.where(F.octet_length("payload") >= shared_from).groupBy("digest")
               .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, "payload", BATCH_BYTES):
            members = []
            for page_id, url, payload, digest, refers_to in zip(*[c.to_pylist() for c in rows.columns]):
                member = pack_record(page_id, url, payload, digest, refers_to,
                                     refers_to is not None and refers_to != page_id, archived_at)
                # Spark ends each row with a zero byte. So do members, whose last byte is the top one of
                # their size, up to 16 MB; an empty member, which readers pass over, follows a longer one.
                members.append((member if member[-1] == 0 else member + _member(b""))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    (pages.join(largest, "digest", "left").select("page_id", "url", "payload", "digest", "refers_to")
     .mapInArrow(pack, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").text(path))


@dataclass
class Record:
    fields: dict[str, str]  # names in lower case
    content: bytes

    def __getitem__(self, name: str) -> str | None:
        return self.fields.get(name.lower())


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    out: dict[str, str] = {}
    last = None
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and last:  # a long value goes on
            out[last] += " " + text.strip()
        elif ":" in text:
            last, _, value = text.partition(":")
            last = last.strip().lower()
            out[last] = value.strip()
    return out


class _Members:
    """The inflated bytes of a stream of gzip members, one member at a time."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.rest = stream, b""

    def next(self) -> bool:
        """Go on to the next member, if there is one. Zero bytes between members are passed over."""
        self.rest = self.rest.lstrip(b"\0")
        while not self.rest:
            data = self.stream.read(READ_BYTES)
            if not data:
                return False
            self.rest = data.lstrip(b"\0")
        self.inflater, self.held = zlib.decompressobj(GZIP), bytearray()
        return True

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        data = self.inflater.unconsumed_tail or self.rest or self.stream.read(READ_BYTES)
        if not data:
            raise EOFError("the archive ends within a record")
        self.rest = b""
        self.held += self.inflater.decompress(data, READ_BYTES)
        if self.inflater.eof:
            self.rest = self.inflater.unused_data
        return True

    def until(self, end: bytes) -> bytes:
        """Bytes up to and with ``end``, or all that are left."""
        seen = 0
        while (at := self.held.find(end, seen)) < 0:
            seen = max(0, len(self.held) - len(end))
            if not self._more():
                return self.take(len(self.held))
        return self.take(at + len(end))

    def take(self, size: int) -> bytes:
        while len(self.held) < size and self._more():
            pass
        out = bytes(self.held[:size])
        del self.held[:size]
        return out


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order.

    Members without bytes are passed over. A record whose content is shorter than it
    says, a member that is no record, and an archive that breaks off raise an error.
    """
    members = _Members(stream)
    while members.next():
        header = members.until(b"\r\n\r\n")
        if not header:
            continue
        version, *lines = header.split(b"\r\n")
        fields = _parse_fields(lines)
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        size = int(fields["content-length"])
        content = members.take(size)
        if len(content) < size or members.take(5) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
        yield Record(fields, content)


def _row(record: Record) -> tuple:
    kind, payload, size = record["WARC-Type"], record.content, len(record.content)
    if (record["Content-Type"] or "").startswith("application/http"):
        header, _, payload = record.content.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":  # the payload lies elsewhere; its size is in the response header
            stated = _parse_fields(header.split(b"\r\n")[1:]).get("content-length", "")
            size = int(stated) if stated.isdigit() else None
    stated = (record["WARC-Payload-Digest"] or "").partition(":")
    digest = base64.b32decode(stated[2]).hex() if stated[0].lower() == "sha1" else None
    if kind == "revisit":
        return kind, record["WARC-Record-ID"], record["WARC-Refers-To"], record["WARC-Target-URI"], record["WARC-Date"], None, size, digest, None
    found = hashlib.sha1(payload).hexdigest()
    return (kind, record["WARC-Record-ID"], record["WARC-Refers-To"], record["WARC-Target-URI"], record["WARC-Date"], payload, size, found,
            None if digest is None else digest == found)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, each archive read from start to end by one task.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the full payload; a
    revisit has no ``payload`` of its own. ``intact`` tells whether the payload has the
    digest that its record states, and is null where there is nothing to compare.
    Without ``payloads`` they are checked but not returned. Archives of more than
    ``WHOLE_BYTES`` must lie in a store that Arrow can open.
    """
    names = [f.split()[0] for f in RECORDS_TYPE.split(", ")]
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64(), "intact": pa.bool_()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names)

        for archives in batches:
            for name, content in zip(archives["path"].to_pylist(), archives["content"]):
                if content.is_valid:
                    stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                else:
                    store, name = FileSystem.from_uri(name)
                    stream = store.open_input_stream(name, compression=None)
                rows, held = [], 0
                for record in read_records(stream):
                    row = _row(record)
                    rows.append(row if payloads else (*row[:5], None, *row[6:]))
                    held += 1_000 + len(row[5] or b"") * payloads
                    if held > BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").load(path)
    short = files.where(F.col("length") <= WHOLE_BYTES).select("path", "content")
    long = files.where(F.col("length") > WHOLE_BYTES).select("path", F.lit(None).cast("binary").alias("content"))
    return short.unionByName(long).mapInArrow(read, RECORDS_TYPE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives to the shared folder, and describe the records as read back."""
    path, pages = scratch_dir(spark, "archives"), read_table(spark, folder, "pages")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    page = lambda c: F.regexp_extract(c, RECORD_ID + "([^>]+)", 1).try_cast(kind)
    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))

"""Web archives with a dictionary: written, compressed and read back.

Records are compressed one by one, so any of them can be read alone.  Small
records compress poorly that way, so each archive starts with a Zstandard
dictionary built from its own first records.  It lies in a skippable frame that
tools without dictionary support pass over.  Pages with equal payloads are
stored once; the others become *revisit* records that name the stored one.

Every task writes archives of its own to shared storage and reports them.
Archives of a task that was lost are not in that report and are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import checked_broadcast, fresh_dir, materialize
from eventlake.sources.storage import file_system

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Records looked at for the dictionary: this many bytes from the start of an archive.
SAMPLE_BYTES = 4 * 1024 * 1024
READ_BYTES = 256 * 1024


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header, with the payload's length, but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    kind = "response" if refers_to is None else "revisit"
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    lines.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    block = http if refers_to is not None else http + payload
    lines.append(f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like these; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(folder: str, records: Iterator[bytes]) -> tuple[str, int]:
    """Write one archive; returns its name and number of records."""
    store, base = file_system(folder)
    store.create_dir(base)
    name, first, size = f"{uuid.uuid4().hex}.warc.zst", [], 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    dictionary, count = build_dictionary(first), 0
    with store.open_output_stream(f"{base}/{name}", compression=None) as out:
        if dictionary:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for source in (first, records):
            for item in source:
                out.write(packer.compress(item))
                count += 1
    return name, count


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``(page_id, url, payload, refers_to)`` below ``folder``; returns ``(name, records)`` of the archives."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                    yield record(page_id, row.url, row.payload, refers_to, date)

        yield pd.DataFrame([_write(folder, records())], columns=["name", "records"])

    # As text, since pandas would turn numbers with gaps into inexact ones.
    pages = pages.selectExpr("string(page_id) as page_id", "url", "payload", "string(refers_to) as refers_to")
    return materialize(pages.mapInPandas(write, "name string, records long").where("records > 0"), "archives")


def read_records(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    with store.open_input_stream(path, compression=None) as source:
        data, dictionary = source.read(8), None
        if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
            dictionary, data = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", data)[1])), b""
        opener = zstandard.ZstdDecompressor(dict_data=dictionary)
        frame, parts = opener.decompressobj(), []
        while data := data or source.read(READ_BYTES):
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield b"".join(parts)
                data, frame, parts = frame.unused_data, opener.decompressobj(), []


def parse_record(item: bytes) -> tuple[int | None, str | None, int, str, str, int | None, bytes | None]:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)``; revisits have no payload, pages without an id no ``page_id``."""
    head, _, block = item.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "response":
        payload = rest
        if len(payload) != length or payload_digest(payload) != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), length, digest, fields["WARC-Type"], number("WARC-Refers-To"), payload


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed archives, each checked against its digest; without ``payloads`` only their headers."""
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    numbers = {"page_id": "Int64", "refers_to": "Int64"}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = file_system(folder)
        for batch in batches:
            for name in batch["name"]:
                rows, size = [], 0
                for item in read_records(store, f"{base}/{name}"):
                    found = parse_record(item)
                    rows.append(found if payloads else (*found[:-1], None))
                    size += len(item)
                    if size >= SAMPLE_BYTES:
                        yield pd.DataFrame(rows, columns=columns, dtype="object").astype(numbers)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype="object").astype(numbers)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return archives.select("name").repartition(max(1, archives.count())).mapInPandas(read, schema)


def archive_pages(
    pages: DataFrame, folder: str | None = None, least_bytes: int = 0, payloads: bool = True, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Archive every page below ``folder`` (a new shared one by default) and return what the archives hold.

    Among equal payloads of at least ``least_bytes`` bytes the page with the
    largest id is stored, the others revisit it.  Null html is an empty payload.
    Rows that repeat an id are each written, with different html as records of
    their own.  Rows with a null id get a random record name; other pages cannot
    refer to them, so each is written whole unless a page with an id has the same.
    """
    folder = folder or fresh_dir(pages.sparkSession, "warc")
    rows = pages.selectExpr(f"`{id_col}` as page_id", f"`{url_col}` as url", f"encode(coalesce(`{html_col}`, ''), 'UTF-8') as payload")
    rows = rows.withColumn("digest", F.expr("unhex(sha1(payload))"))
    keys = materialize(rows.selectExpr("page_id", "digest", "length(payload) as size"), "digests")
    stored = keys.where(f"size >= {least_bytes}").groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    again = materialize(stored.where("n > 1 and refers_to is not null").select("digest", "refers_to"), "repeated")
    marked = rows.join(checked_broadcast(again), "digest", "left").withColumn("refers_to", F.expr("if(page_id = refers_to, null, refers_to)"))
    return read_archives(write_archives(marked, folder), folder, payloads)

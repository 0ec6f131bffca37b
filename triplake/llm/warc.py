"""Write web pages to WARC archives compressed with a shared dictionary, and read them back.

Each task trains a Zstandard dictionary on its first records and puts it in a skippable
frame at the start of its archive; every record is a frame of its own, so readers can seek
to one. A page whose content equals that of a page with a smaller id becomes a revisit
record, which names that page and holds no content.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frame type that marks a dictionary ahead of the records.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: Records whose sizes add up to this many bytes train the dictionary.
SAMPLE_BYTES = 4_000_000
MANIFEST_SCHEMA = "archive string, records long, bytes long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
#: Header fields of our own: the page of a record, and the page that a revisit stands for.
PAGE_ID, REFERS_TO_PAGE = "Page-ID", "Refers-To-Page-ID"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """The same for the same page and content; unique where the page has no id."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record; a revisit record if refers_to names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = payload_digest(payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id, digest)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        lines.append(f"{PAGE_ID}: {page_id}")
    if url is not None:
        # escapes that a url has already stay as they are
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: {record_id(refers_to, digest)}")
        lines.append(f"{REFERS_TO_PAGE}: {refers_to}")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the records share; with too few to train on, their own start."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        raw = b"".join(records)[:DICTIONARY_BYTES].ljust(8, b"\0")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, payload and refers_to, the smallest id of a page with the same payload.

    refers_to is null for the page with that id, and for every row of it if the id repeats.
    Only payload hashes are grouped; contents are joined to those that occur more than once.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    groups = (
        hashed.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("copies")
    )
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first_id")), None).otherwise(F.col("first_id"))
    return hashed.join(groups, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write every row of pages (page_id, url, html) to archives in folder; returns their manifest.

    folder is a new folder that all executors reach: a URI of a store that pyarrow knows, or
    a mounted path. Each attempt of a task writes a file of its own; the manifest, written
    beside the archives, lists only those of tasks that ended well. A null html is an empty
    payload, null ids and urls are left out of the record, and an empty table gives no archive.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            warc_record(*(None if pd.isna(x) else int(x) if i != 1 else x for i, x in enumerate(row[:2])), bytes(row[2]), None if pd.isna(row[3]) else int(row[3]), date)
            for batch in batches
            for row in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"])
        )
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        shared = train_dictionary(sample)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
        count = written = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            written += out.write(struct.pack("<II", DICTIONARY_MAGIC, len(shared.as_bytes())) + shared.as_bytes()) or 0
            for part in (sample, records):
                for record in part:
                    frame = compressor.compress(record)
                    out.write(frame)
                    count, written = count + 1, written + len(frame)
        yield pd.DataFrame({"archive": [name], "records": [count], "bytes": [written]})

    ids = mark_revisits(pages).select(
        F.col("page_id").cast("string").alias("page_id"), F.col("url").cast("string").alias("url"), "payload", F.col("refers_to").cast("string").alias("refers_to")
    )
    ids.mapInPandas(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    data = b""
    while data := data or stream.read(1 << 20):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that folder's manifest lists, digests taken from the contents.

    A response's size and digest are computed from the payload read; a revisit's are those
    that its headers state for the content it stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["archive"]):
            rows = []
            with store.open_input_stream(f"{root}/{name}") as stream:
                for headers, block in read_records(stream):
                    rows.append(_described(headers, block))
                    if len(rows) == 5000:
                        yield _frame(rows)
                        rows = []
            yield _frame(rows)

    archives = spark.read.parquet(f"{folder}/manifest").select("archive")
    # a task for each archive; without a number, adaptive execution would merge these few rows into one
    return archives.repartition(max(archives.count(), 1)).mapInPandas(read, RECORD_SCHEMA)


def _described(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    page_id, refers_to = (int(headers[name]) if name in headers else None for name in (PAGE_ID, REFERS_TO_PAGE))
    size, digest = len(payload), payload_digest(payload)
    if headers["WARC-Type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return page_id, headers.get("WARC-Target-URI"), headers["WARC-Type"], refers_to, digest, size


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
    return out.astype({"page_id": "Int64", "refers_to": "Int64"})

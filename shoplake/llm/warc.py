"""Zstandard web archives: one WARC record per frame, the dictionary in front.

An archive starts with a skippable frame that holds the compression dictionary.
Spark's text writer stores the frames, so that archives go to any file system
Spark writes to, and a lost task's archive is written again; its line separator
is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.scratch import stored
from shoplake.llm.textwords import text_slices

FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
SEPARATOR = "\x50\x2a\x4d\x18\x00\x00\x00\x00"  # an empty skippable frame
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORDS = ("page_id long, record_type string, refers_to long, target_uri string, payload_bytes long, "
           "payload_digest string, payload binary, problem string")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """A response record, or a revisit record that leaves out the payload."""
    digest = sha1_base32(payload)
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
            f"Payload-Length: {len(payload)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes
    problem: str | None


def read_record(data: bytes) -> Record:
    """Split a record and check its version, headers, lengths and digests."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    if not found or not lines[0].startswith("WARC/1."):
        return Record(headers, b"", "no WARC record")
    if missing := [name for name in REQUIRED if name not in headers]:
        return Record(headers, b"", f"no {missing[0]}")
    if not headers["Content-Length"].isdigit() or int(headers["Content-Length"]) + 4 != len(rest) or rest[-4:] != b"\r\n\r\n":
        return Record(headers, b"", "wrong length")
    block = rest[:-4]
    if headers.get("WARC-Block-Digest", "sha1:").removeprefix("sha1:") not in ("", sha1_base32(block)):
        return Record(headers, b"", "wrong block digest")
    payload = block.partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == "response" and headers.get("WARC-Payload-Digest") != f"sha1:{sha1_base32(payload)}":
        return Record(headers, payload, "wrong payload digest")
    return Record(headers, payload, None)


def _frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, by the sizes of its blocks."""
    descriptor = data[start + 4]
    single, checksum = descriptor >> 5 & 1, descriptor >> 2 & 1
    content_size = (1 if single else 0, 2, 4, 8)[descriptor >> 6]
    at = start + 5 + (not single) + (0, 1, 2, 4)[descriptor & 3] + content_size
    last = False
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, repeated = bool(block & 1), block >> 1 & 3 == 1
        at += 3 + (1 if repeated else block >> 3)
    return at + 4 * checksum


def read_archive(content: bytes) -> Iterator[Record]:
    """The records of one archive, a frame at a time."""
    data, at = memoryview(content), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = bytes(data[at:at + 4])
        if magic == FRAME:
            try:
                end = _frame_end(data, at)
                if end > len(data):
                    raise zstandard.ZstdError("cut off")
                record = decoder.decompressobj().decompress(data[at:end])
            except (zstandard.ZstdError, IndexError) as error:
                yield Record({}, b"", f"unreadable frame: {error}")
                return
            yield read_record(record)
            at = end
        elif len(data) >= at + 8 and 0x50 <= magic[0] <= 0x5F and magic[1:] == DICTIONARY_FRAME[1:]:
            size = struct.unpack("<I", data[at + 4:at + 8])[0]
            if at == 0 and magic == DICTIONARY_FRAME:
                held = bytes(data[8:8 + size])
                if held[:4] == FRAME:  # a dictionary may be compressed itself
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
        else:
            yield Record({}, b"", "no frame")
            return


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(32_768, samples, k=200, d=8)
    except zstandard.ZstdError:  # too little to learn from
        return None


def write_archives(pages: DataFrame, folder: str, level: int = 3) -> None:
    """Write one archive per task into ``folder``: a record for each row of ``pages``
    (``page_id``, ``url``, ``html``).

    Of rows with equal payloads, those with the largest ``page_id`` are responses
    and the others revisit it.  Null html is an empty payload, a null URL a
    ``urn:page:`` address; an empty table writes no record.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    copies = stored(pages.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "page-copies")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for part in text_slices(batches, "html"):
            payloads = [html.encode("utf-8", "surrogatepass") for html in part.column("html").to_pylist()]
            frames = []
            if encoder is None:
                dictionary = _dictionary([p[:20_000] for p in payloads[:200]])
                encoder = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
                if dictionary:
                    held = dictionary.as_bytes()
                    frames.append(DICTIONARY_FRAME + struct.pack("<I", len(held)) + held)
            for page_id, url, original, payload in zip(part.column("page_id").to_pylist(), part.column("url").to_pylist(),
                                                       part.column("original").to_pylist(), payloads):
                revisit = original is not None and page_id != original
                frames.append(encoder.compress(write_record(page_id, url, payload, original, revisit)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = pages.join(copies, "digest", "left").drop("digest").mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``; ``problem`` tells what is
    wrong with a record, and is null for a valid one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string()]
            names = [column.split()[0] for column in RECORDS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

        def page(value: str | None) -> int | None:
            found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
            return int(found[1]) if found else None

        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                for headers, payload, problem in read_archive(content.as_buffer().to_pybytes()):
                    length = headers.get("Payload-Length", "")
                    found.append((page(headers.get("WARC-Record-ID")), headers.get("WARC-Type"),
                                  page(headers.get("WARC-Refers-To")), headers.get("WARC-Target-URI"),
                                  int(length) if length.isdigit() else len(payload),
                                  headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, payload, problem))
                    size += len(payload)
                    if size > 8_000_000:
                        yield rows(found)
                        found, size = [], 0
                if found:
                    yield rows(found)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, RECORDS)

"""Writing pages to WARC archives with a shared dictionary, and reading them back.

Each archive is a ``.warc.zst`` file: a Zstandard dictionary, built from the
archive's own records, in a skippable frame in front, then one compressed frame for
each record, so that any record can be read by itself with the dictionary.
Of pages with equal payloads the one with the largest id is archived whole, as a
response; the others are revisits that refer to it and carry no payload.

Spark's own writer commits the files, so a lost task leaves nothing behind and any
file system that Spark knows will do.  It ends each row with a separator; the
separator used here is an empty skippable frame, which readers pass over.

A null payload counts as empty, a null address as the page's own name.  Pages that
repeat an id and its payload are all archived.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Skippable frames: of the dictionary in front, and the empty one between records.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = "P*M\x18\0\0\0\0"
#: Size of a dictionary, and the bytes of an archive's first records from which it is built.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 3 << 20
LEVEL = 3
#: Equal payloads are dealt to as many tasks.
SALTS = 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with the headers of the web server's answer, and the payload unless it is a revisit."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if refers_to is not None else answer + payload
    revisit = "" if refers_to is None else f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:{refers_to}>\r\n"
    head = (
        f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\nWARC-Record-ID: <urn:page:{page_id}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Target-URI: {address}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{revisit}"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary built from ``samples``, or made of them where they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, then the records."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    dictionary = _dictionary([r[: SAMPLE_BYTES // 8] for r in held])
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    while held:
        yield compressor.compress(held.pop(0))
    for record in records:
        yield compressor.compress(record)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) to archives in the new folder ``folder``.

    Payloads below ``least_bytes`` are archived whole even if they are equal.
    ``date`` is the time of the crawl that the records state.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", payload.alias("payload")).withColumn("content", F.sha2("payload", 256))
    kept = marked.where(F.octet_length("payload") >= least_bytes).groupBy("content").agg(F.max("page_id").alias("kept_id"))
    kept = kept.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = marked.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    joined = salted.join(kept, ["content", "salt"], "left").select("page_id", "url", "payload", F.nullif("kept_id", "page_id").alias("refers_to"))

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        records = (_record(r.page_id, r.url, bytes(r.payload), None if pd.isna(r.refers_to) else int(r.refers_to), date) for r in rows)
        held, size = [], 0
        for frame in _archive(records):
            held.append(frame)
            size += len(frame)
            if size > 4 << 20:
                yield pd.DataFrame({"frame": held})
                held, size = [], 0
        if held:
            yield pd.DataFrame({"frame": held})

    joined.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    source = io.BytesIO(archive)
    source.seek(8 + size)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
    while first := stream.readline():
        if first != b"WARC/1.1\r\n":
            raise ValueError(f"not the beginning of a record: {first[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, block


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``: one row for each archived page.

    Size and digest of a response are taken from its payload, and the digest is
    checked against the record's; those of a revisit are the ones that it states.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for headers, block in _records(bytes(content)):
                    answer, _, payload = block.partition(b"\r\n\r\n")
                    stated = headers["warc-payload-digest"].removeprefix("sha1:")
                    page_id = int(headers["warc-record-id"][len("<urn:page:") : -1])
                    kind, refers_to = headers["warc-type"], headers.get("warc-refers-to")
                    if kind == "response":
                        length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if digest != stated:
                            raise ValueError(f"the payload of page {page_id} is damaged")
                    else:
                        length, digest = int(re.search(rb"Content-Length: (\d+)", answer)[1]), stated
                    refers = int(refers_to[len("<urn:page:") : -1]) if refers_to else None
                    rows.append((page_id, headers["warc-target-uri"], length, digest, kind, refers, payload if with_payload and kind == "response" else None))
                    size += len(block)
                    if size > 16 << 20:
                        yield _frame(rows)
                        rows, size = [], 0
                if rows:
                    yield _frame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInPandas(
        parse, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

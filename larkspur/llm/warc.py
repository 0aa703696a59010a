"""WARC archives with one Zstandard frame per record and a shared dictionary.

Similar pages compress far better against a dictionary built from them, and a
frame per record keeps every record readable on its own.  The dictionary is the
first frame of each file, as a skippable frame, so a file explains itself.
Spark writes and commits the files, to any storage it knows.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import scratch_path, stored
from larkspur.sources.tables import read_table

#: A skippable frame with this magic number holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame; Spark's text writer puts it between records, and readers pass over it.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_BYTES = 65_536
SAMPLE_RECORDS = 2_000
SAMPLE_BYTES = 16_384
LEVEL = 6


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record_id(page) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page:{page}')}>"


def _record(page, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit carries the digest and length of the payload, not the payload."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": "" if page is None else page,
        "WARC-Payload-Length": len(payload),
    }
    if revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to),
            "WARC-Refers-To-Page-ID": refers_to,
        }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head if revisit else head + payload
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _train(samples: list[bytes], size: int) -> bytes:
    """A dictionary from records; with too few to learn from, the records' own text."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_archives(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a record for every row of ``pages`` to new files under ``path``.

    Of rows with equal payloads (the html in UTF-8; null is empty) of at least
    ``min_revisit_bytes``, the one with the smallest id is archived in full and the
    others revisit it.  Exact repeats of a row revisit it too; rows without
    an id are always archived in full.  The dictionary is built from up to ``SAMPLE_RECORDS`` records of at most
    ``SAMPLE_BYTES`` each.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page"),
        F.col(url_col).alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.sha1("payload"))
    first = stored(
        rows.where(F.col("page").isNotNull() & (F.length("payload") >= min_revisit_bytes))
        .groupBy("digest").agg(F.min(F.struct("page", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("digest", "first"),
        "payloads",
    )
    share = F.pmod(F.xxhash64("digest"), F.lit(1_000_000)) < max(1, SAMPLE_RECORDS * 1_000_000 // max(1, pages.count()))
    taken = rows.where(share & (F.length("payload") <= SAMPLE_BYTES)).limit(SAMPLE_RECORDS).collect()
    samples = [_record(r.page, r.url, bytes(r.payload), _digest(bytes(r.payload)), None, date) for r in taken]
    dictionary = _train(samples, DICTIONARY_BYTES) if samples else b""

    def compress(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]})
        for batch in batches:
            frames = []
            for page, url, payload, refers in zip(batch["page"], batch["url"], batch["payload"], batch["refers"], strict=True):
                page, refers = (None if pd.isna(x) else int(x) for x in (page, refers))
                frames.append(packer.compress(_record(page, url, payload, _digest(payload), refers, date)))
            yield pd.DataFrame({"frame": frames})

    refers = F.when(F.col("row") != F.col("first.row"), F.col("first.page"))
    known = rows.join(first, "digest", "left").withColumn("refers", F.when(F.col("page").isNotNull(), refers))
    frames = known.select("page", "url", "payload", "refers").mapInPandas(compress, "frame binary")
    # The cast keeps the bytes as they are, and the writer copies them out unchanged.
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(path)


def _frames(data: memoryview):
    """Records of one archive file, each decompressed on its own."""
    packer, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic in _SKIPPABLE:
            if magic == DICTIONARY_MAGIC and size:
                packer = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        one = packer.decompressobj()
        parts, step = [], 1 << 16
        while not one.eof:
            parts.append(one.decompress(data[at : at + step]))
            at += min(step, len(data) - at)
        at -= len(one.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest`` and ``refers_to``."""

    def records(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in _frames(memoryview(content)):
                    head, _, block = record.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    full = fields["WARC-Type"] == "response"
                    payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if full else None
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if full and _digest(payload) != digest:
                        raise ValueError(f"damaged record of page {fields['WARC-Page-ID']}")
                    page, size, refers = (_number(fields.get(x)) for x in _NUMBERS)
                    rows.append((page, fields["WARC-Target-URI"], fields["WARC-Type"], payload, size, digest, refers))
                    if len(rows) == 500:
                        yield _table(rows)
                        rows = []
                yield _table(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(records, ", ".join(f"{k} {v}" for k, v in _RECORD.items()))


_RECORD = {
    "page_id": "long", "url": "string", "record_type": "string", "payload": "binary",
    "payload_bytes": "long", "payload_digest": "string", "refers_to": "long",
}


_NUMBERS = ("WARC-Page-ID", "WARC-Payload-Length", "WARC-Refers-To-Page-ID")


def _number(text: str | None) -> int | None:
    return int(text) if text else None


def _table(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=list(_RECORD)).astype({k: "Int64" for k, v in _RECORD.items() if v == "long"})


def archive(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to ``path`` and list the records as read back."""
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)


def archived_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All pages archived under ``out`` (default: the shared scratch folder) and read back."""
    records = archive(read_table(spark, root, "pages"), out or scratch_path(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

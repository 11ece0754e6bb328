"""Write web pages as dictionary-compressed WARC archives and read them back.

An archive is a Zstandard file: a skippable frame with the dictionary, built
from the archive's own records, then each record in a frame of its own. A page
whose payload equals that of a page with a larger id becomes a revisit record.

Archives are written and read by Spark's own file sources, so they can lie on
any file system that Spark reaches. The text writer ends each row with a
separator; an empty skippable frame serves as one, which readers pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.shared import stored, texts

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 4 << 20  # records at the start of an archive from which its dictionary is built
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_id(page_id: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def warc_record(page_id: object, url: str | None, payload: bytes, original: object, date: str) -> bytes:
    """One record; with ``original`` a revisit that leaves the payload out.

    A page without id has no ``X-Page-ID`` and is named after its address and payload.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    address = " ".join((url or "").split()) or (f"urn:sha1:{digest}" if page_id is None else f"urn:page:{page_id}")
    block = HTTP_HEAD + (payload if original is None else b"")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(f"{address} {digest}" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": len(payload),
    }
    if page_id is not None:
        head["X-Page-ID"] = page_id
    if original is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = record_id(original)
        head["X-Refers-To-Page-ID"] = original
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary frame, then one frame for each record. Too few records give no dictionary."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(256, size // 8)), [r[:65536] for r in sample])
    except zstandard.ZstdError:
        trained = None
    if trained is not None:
        raw = trained.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw
    press = zstandard.ZstdCompressor(level=3, dict_data=trained).compress
    yield from map(press, sample)
    yield from map(press, records)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    magic, size = struct.unpack_from("<II", archive) if len(archive) >= 8 else (0, 0)
    trained = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if magic == DICTIONARY_MAGIC else None
    frames = zstandard.ZstdDecompressor(dict_data=trained)
    stream = io.BufferedReader(frames.stream_reader(io.BytesIO(archive), read_across_frames=True), 1 << 17)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not at the start of a WARC record")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def write_archives(pages: DataFrame, path: str, captured_at: dt.datetime = dt.datetime(2026, 1, 1)) -> None:
    """Archive ``pages(page_id, url, html)`` below ``path``, one file for each partition.

    Of the pages with equal payloads, the one with the largest ``page_id`` is
    the response and the others revisit it. Rows that repeat the largest
    ``page_id`` are responses too, and so are pages without id if no page with
    their payload has one. NULL html counts as empty; a page without
    url gets an address made from its id.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = texts(pages, "page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    originals = stored(
        keyed.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisit = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("original")
    rows = keyed.join(originals, "digest", "left").select("page_id", "url", "html", revisit)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(page_id, url, html.encode(), original, date)
            for batch in batches
            for page_id, url, html, original in zip(*(column.to_pylist() for column in batch.columns))
        )
        for frame in archive_frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    frames = rows.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Records of the archives below ``path``, with the payload of responses.

    Gives ``(page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload)``. Length and digest of a response are taken from its
    payload, which must agree with the header; a revisit has only the header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for fields, block in read_records(archive.as_py()):
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
                    payload = None
                    if fields["WARC-Type"] == "response":
                        payload = block[len(HTTP_HEAD) :]
                        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if (found, len(payload)) != (digest, size):
                            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    rows.append(
                        (
                            fields.get("X-Page-ID"),
                            fields["WARC-Target-URI"],
                            size,
                            digest,
                            fields["WARC-Type"],
                            fields.get("X-Refers-To-Page-ID"),
                            payload,
                        )
                    )
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind, _ in _RECORD)).withColumns(
        {"page_id": F.col("page_id").cast(id_type), "refers_to": F.col("refers_to").cast(id_type)}
    )


_RECORD = (
    ("page_id", "string", pa.string()),
    ("url", "string", pa.string()),
    ("payload_bytes", "long", pa.int64()),
    ("payload_digest", "string", pa.string()),
    ("record_type", "string", pa.string()),
    ("refers_to", "string", pa.string()),
    ("payload", "binary", pa.binary()),
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_RECORD)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, (_, _, t) in zip(columns, _RECORD)], names=[n for n, _, _ in _RECORD]
    )

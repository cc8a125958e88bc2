"""Web archives with a shared dictionary: one compressed frame per record.

Each archive file starts with a skippable frame that holds a Zstandard dictionary
built from the archive's own first records.  Every record that follows is a frame
of its own, compressed with that dictionary, so small pages compress well and any
record can be read alone.  Pages with equal payloads are stored once: the others
become revisit records that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.llm.exact_dedup import copy_groups
from oddslab.storage import new_run_dir

_SKIPPABLE = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SITE = 0x6F6464736C61  # marks the record ids of this writer
_REPORT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_urn(page_id: int) -> str:
    """A record id from which :func:`page_of_urn` recovers the page id."""
    page = page_id & (1 << 64) - 1
    return uuid.UUID(int=_SITE << 80 | 8 << 76 | (page >> 62) << 64 | 2 << 62 | page & (1 << 62) - 1).urn


def page_of_urn(urn: str) -> int:
    number = uuid.UUID(urn).int
    page = (number >> 64 & 3) << 62 | number & (1 << 62) - 1
    return page - (1 << 64) * (page >> 63)


def _headers(first: str, fields: list[tuple[str, object]]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` is given."""
    revisit = refers_to is not None
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if revisit else http + payload
    head = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{uuid.uuid4().urn if page_id is None else record_urn(page_id)}>"),
        ("WARC-Target-URI", url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("WARC-Profile", _PROFILE if revisit else None),
        ("WARC-Refers-To", f"<{record_urn(refers_to)}>" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return _headers("WARC/1.1", head) + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes from sample records.

    Too few or too uniform samples can't be trained on; their own bytes then serve
    as the dictionary.
    """
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def write_archive(records: Iterator[bytes], out, sample_bytes: int = 2 << 20, dictionary_bytes: int = 64 << 10) -> int:
    """Write one archive to a binary file object; returns the number of records."""
    first, seen = [], 0
    for record in records:
        first.append(record)
        seen += len(record)
        if seen >= sample_bytes:
            break
    dictionary = build_dictionary(first, dictionary_bytes)
    out.write(struct.pack("<II", _SKIPPABLE, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    count = 0
    for part in (first, records):
        for record in part:
            out.write(packer.compress(record))
            count += 1
    return count


def read_archive(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record's WARC headers, HTTP headers and payload, in file order."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != _SKIPPABLE:
        raise ValueError("the archive has no dictionary frame")
    dictionary = source.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    stream = io.BufferedReader(reader.stream_reader(source, read_across_frames=True), 1 << 18)
    while stream.readline():
        head = _read_headers(stream)
        block = io.BytesIO(stream.read(int(head["Content-Length"])))
        block.readline()
        http = _read_headers(block)
        yield head, http, block.read()
        stream.read(4)


def _read_headers(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return dict(line.split(": ", 1) for line in lines)


def arrow_uri(path: str) -> str:
    """``path`` with the scheme that Arrow knows for what Hadoop calls ``s3a`` or ``s3n``."""
    return re.sub(r"^s3[an]://", "s3://", path)


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, records_per_archive: int = 20_000) -> DataFrame:
    """Archive every page and return a table of the files: ``path, records``.

    ``pages`` has ``page_id, url, html``.  A null page is an empty payload, a null
    url leaves out the target.  Of pages with equal payloads of at least
    ``min_payload`` bytes the one with the largest id is stored and the others
    refer to it; pages without an id are always stored.  Files have unique names,
    and the returned table lists only those of tasks that succeeded, so a repeated
    task leaves no record twice.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    sized = rows.where(F.octet_length("payload") >= min_payload).select("page_id", F.sha1("payload").alias("digest"))
    copies = copy_groups(sized.where("page_id is not null"), "page_id", ["digest"]).where("page_id <> keep_id")
    stored = copies.select("page_id", "digest", F.col("keep_id").alias("refers_to")).distinct()
    linked = rows.withColumn("digest", F.sha1("payload")).join(stored, ["page_id", "digest"], "left").select(*rows.columns, "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(arrow_uri(folder))
        store.create_dir(base)

        def records() -> Iterator[bytes]:
            for batch in batches:
                for at in range(batch.num_rows):
                    page_id, url, payload, refers_to = (column[at].as_py() for column in batch.columns)
                    yield make_record(page_id, url, payload, refers_to, date)

        rest = records()
        for record in rest:
            name = f"{uuid.uuid4().hex}.warc.zst"
            some = (r for part in ([record], islice(rest, records_per_archive - 1)) for r in part)
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                count = write_archive(some, out)
            yield pa.record_batch([[f"{folder}/{name}"], [count]], names=["path", "records"])

    linked.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """Read archives back: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to, payload`` for each record of the files in column ``path``.

    A revisit has no payload of its own; its size is that of the page it stands for.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(arrow_uri(path))
                with store.open_input_stream(name, compression=None) as source:
                    records = read_archive(source)
                    while some := [_row(*r) for r in islice(records, 500)]:
                        yield pa.RecordBatch.from_pylist(some, _ROW)

    n = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.select("path").repartition(n, "path").mapInArrow(read, f"{_REPORT}, payload binary")


_ROW = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _row(head: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
    own, other = head["WARC-Record-ID"].strip("<>"), head.get("WARC-Refers-To", "").strip("<>")
    return {
        "page_id": page_of_urn(own) if uuid.UUID(own).int >> 80 == _SITE else None,
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": head["WARC-Type"],
        "refers_to": page_of_urn(other) if other else None,
        "payload": payload if head["WARC-Type"] == "response" else None,
    }


def archived_pages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` of a data folder, then read the archives back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(pages, new_run_dir(spark, "archives"))).drop("payload")

"""Web archives in seekable Zstandard bundles.

Each task writes its pages as WARC records into bundle files.  Records are
grouped into frames that unpack independently, and a table maps every record
to its frame and its place within the frame, so that single records can be
read without unpacking a bundle.  A payload that several pages share is stored
once; the other pages become short revisit records.

Bundles lie in the shared work folder, which the executors reach through
``pyarrow.fs`` (local and network mounts, S3, GCS, HDFS).  Every attempt of a
task writes files of its own; the index, written by Spark, names only those of
the attempts that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.seekable_zstd import SeekableWriter, read_frame, read_seek_table
from spendcast.llm.tables import corpus_table, stored
from spendcast.session import new_run_dir

# Smaller payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
INDEX = "record_id string, page_id long, bundle string, frame int, frame_offset long, frame_size long, record_offset long, record_size long"
RECORD = "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
_PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def record_name(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def warc_record(name: str, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or a revisit of another page's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = record_name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http.encode() + (payload if refers_to is None else b"")
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """The record at ``offset`` as a row of ``RECORD``, and where the next one begins."""
    body = data.index(b"\r\n\r\n", offset) + 4
    lines = data[offset : body - 4].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    end = body + int(fields["Content-Length"])
    start = data.index(b"\r\n\r\n", body) + 4
    http = dict(line.split(": ", 1) for line in data[body : start - 4].decode().split("\r\n")[1:])
    page, target = (_PAGE_ID.fullmatch(fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else data[start:end]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    row = {
        "page_id": int(page[1]) if page else None,
        "payload": payload,
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(target[1]) if target else None,
    }
    return row, end + 4


def _with_targets(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: which page's record each page refers to."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    shared = stored(
        rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("page_id").alias("n"))
        .where("n > 1")
        .select("digest", "kept"),
        "warc-shared",
    )
    joined = rows.join(shared, "digest", "left")
    return joined.select("page_id", "url", "payload", "digest", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))


def write_bundles(pages: DataFrame, date: datetime | None = None) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` and return the index of all records.

    A null html is an empty payload.  Of pages with equal payloads of at least
    1000 bytes, that with the largest id holds the payload and the others
    refer to it.  Rows that repeat an id get a record each.  A page without an
    id gets a random record id; it never holds a payload for others.
    """
    folder = new_run_dir(pages.sparkSession, "warc-bundles")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        stream = writer = None
        path, records, size = "", [], 0

        def close_frame() -> list[dict]:
            nonlocal records, size
            offset = writer.written
            number = writer.add_frame(b"".join(r for _, _, r in records))
            rows, at = [], 0
            for name, page_id, record in records:
                rows.append((name, page_id, path, number, offset, writer.written - offset, at, len(record)))
                at += len(record)
            records, size = [], 0
            return rows

        def close_bundle() -> None:
            writer.finish()
            stream.close()

        schema = pa.schema(
            [("record_id", pa.string()), ("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32())]
            + [(c, pa.int64()) for c in ("frame_offset", "frame_size", "record_offset", "record_size")]
        )

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    stream = system.open_output_stream(f"{root}/{path.rpartition('/')[2]}", compression=None)
                    writer = SeekableWriter(stream)
                name = record_name(page_id)
                record = warc_record(name, url, payload, digest, refers_to, stamp)
                records.append((name, page_id, record))
                size += len(record)
                if size >= FRAME_BYTES:
                    yield batch_of(close_frame())
                    if writer.written >= BUNDLE_BYTES:
                        close_bundle()
                        writer = None
        if writer is not None:
            if records:
                yield batch_of(close_frame())
            close_bundle()

    return stored(_with_targets(pages).mapInArrow(write, INDEX), "warc-index")


def _records(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the files named in ``bundles(bundle)``, frame by frame.

    The seek tables are read first; the frames are then spread over all tasks.
    """

    def list_frames(batches):
        for batch in batches:
            rows = []
            for path in batch["bundle"].to_pylist():
                system, name = _open_folder(path)
                with system.open_input_file(name) as file:
                    rows += [(path, f.offset, f.compressed_size) for f in read_seek_table(file, file.size())]
            columns = [[r[i] for r in rows] for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                ["bundle", "offset", "size"],
            )

    def unpack(batches):
        for batch in batches:
            for path, offset, size in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = _open_folder(path)
                with system.open_input_file(name) as file:
                    data = read_frame(file, offset, size)
                rows, at = [], 0
                while at < len(data):
                    row, at = parse_record(data, at)
                    rows.append(row)
                yield _records(rows)

    frames = bundles.select("bundle").distinct().mapInArrow(list_frames, "bundle string, offset long, size long")
    return frames.repartition("bundle", "offset").mapInArrow(unpack, RECORD)


def fetch_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows; unpacks only the frames they lie in."""

    def fetch(batches):
        for batch in batches:
            frames: dict[tuple, list[int]] = {}
            for row in batch.to_pylist():
                frames.setdefault((row["bundle"], row["frame_offset"], row["frame_size"]), []).append(row["record_offset"])
            for (path, offset, size), places in frames.items():
                system, name = _open_folder(path)
                with system.open_input_file(name) as file:
                    data = read_frame(file, offset, size)
                yield _records([parse_record(data, at)[0] for at in places])

    return index.repartition("bundle", "frame").mapInArrow(fetch, RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every page's record."""
    index = write_bundles(corpus_table(spark, base_dir, "pages"))
    return read_bundles(index).drop("payload")

import hashlib
import io

import zstandard
from pyarrow import fs

from spendcast.llm import warc
from spendcast.llm.seekable_zstd import SeekableWriter, read_frame, read_seek_table
from spendcast.llm.warc import fetch_records, read_bundles, write_bundles


def test_frames_can_be_read_alone_and_together():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    parts = [b"first" * 100, b"", b"third\r\n\r\n"]
    assert [writer.add_frame(p) for p in parts] == [0, 1, 2]
    writer.finish()
    frames = read_seek_table(stream, len(stream.getvalue()))
    assert [f.plain_size for f in frames] == [len(p) for p in parts]
    assert [read_frame(stream, f.offset, f.compressed_size) for f in frames] == parts
    stream.seek(0)
    whole = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read()
    assert whole == b"".join(parts)


def test_round_trip_and_revisits(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 200)
    long, other = "é" * 500, "<p>\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(i, f"http://a.example/{i}?q=é x\r\n", text) for i, text in enumerate([long, other, long, "short", "short", None, "", long[:-1], other])]
    pages += [(i, None, f"page {i} " * 200) for i in range(20, 60)] + [(None, None, long), (3, None, "short")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    index = write_bundles(table)
    assert index.select("bundle").distinct().count() > 3
    got = sorted(read_bundles(index).collect(), key=lambda r: (r["page_id"] is None, r["page_id"]))
    holder = {long: 2, other: 8}
    assert len(got) == len(pages)
    for row, (page_id, _, text) in zip(got, sorted(pages, key=lambda p: (p[0] is None, p[0]))):
        data = (text or "").encode()
        target = holder.get(text) if holder.get(text) != page_id and page_id is not None else None
        assert row["page_id"] == page_id
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", target) if target else ("response", None))
        assert row["payload"] == (None if target else data)
    some = fetch_records(index.where("page_id IN (2, 25, 59)")).collect()
    assert {r["page_id"]: r["payload"].decode() for r in some} == {2: long, 25: "page 25 " * 200, 59: "page 59 " * 200}
    system, path = fs.FileSystem.from_uri(index.first()["bundle"])
    with system.open_input_stream(path, compression=None) as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")


def test_empty_table(spark):
    index = write_bundles(spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_bundles(index).count() == 0

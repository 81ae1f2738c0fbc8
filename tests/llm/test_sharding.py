import zlib
from collections import defaultdict

from spendcast.llm.sharding import fill_shards, shard_documents


def test_shards_are_equally_full_and_numbered_without_gaps(spark):
    rows = [(i * 7, f"text é {i % 50}", "x") for i in range(1003)] + [(None, None, None), (None, "", None)] + [(7, "text", "y")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = shard_documents(docs, 16).collect()
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted(r["slot"] for r in shard_documents(docs, 16).collect()) == [0, 0]
    assert shard_documents(docs.limit(0), 16).count() == 0


def owners(counts, shards):
    return {(slot, i): shard for slot, start, end, shard, _ in fill_shards(counts, shards) for i in range(start, end)}


def test_a_new_shard_moves_little_more_than_its_share():
    counts = {slot: 1 + slot % 3 for slot in range(0, 65536, 5)}
    before, after = owners(counts, 16), owners(counts, 17)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert 1 / 17 <= moved < 3 / 17


def test_one_slot_overflows_clockwise():
    pieces = fill_shards({100: 170}, 17)
    assert [(start, end) for _, start, end, _, _ in pieces] == [(10 * i, 10 * i + 10) for i in range(17)]
    assert sorted(shard for *_, shard, _ in pieces) == list(range(17))

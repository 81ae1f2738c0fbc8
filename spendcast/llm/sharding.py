"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Documents and the virtual nodes of every shard have places on a ring.  A
document goes to the next virtual node clockwise whose shard still has room.
Capacities differ by one document at most and add up to the table's size, so
all shards end up equally full, while most documents stay with the shard that
plain consistent hashing gives them; adding a shard moves little more than
the new shard's share.

The ring has a fixed number of slots.  Only the slots' document counts decide
which part of a slot overflows to which shard, so the walk around the ring is
a small computation of fixed size, and every document finds its shard from
its rank within its slot.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import corpus_table, stored

RING_SLOTS = 1 << 16
VIRTUAL_NODES = 256


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``(slot, shard)`` of every virtual node, clockwise."""

    def slot(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % RING_SLOTS

    return sorted((slot(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Walk the ring and give every slot's documents to shards with room.

    ``counts`` has the documents of each slot.  Returns pieces ``(slot, start,
    end, shard, offset)``: the slot's documents of rank ``start`` to ``end - 1``
    take the places from ``offset`` on in their shard.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken = [0] * shards
    nodes = ring_nodes(shards)
    slots = [slot for slot, _ in nodes]
    # From each node, the nearest node clockwise whose shard may have room; full shards stay full.
    following = list(range(len(nodes)))

    def open_node(node: int) -> int:
        passed = []
        while taken[nodes[node][1]] == room[nodes[node][1]]:
            passed.append(node)
            node = (following[node] + (following[node] == node)) % len(nodes)
        for p in passed:
            following[p] = node
        return node

    pieces = []
    for slot in sorted(counts):
        start, node = 0, bisect_left(slots, slot) % len(nodes)
        while start < counts[slot]:
            node = open_node(node)
            shard = nodes[node][1]
            n = min(counts[slot] - start, room[shard] - taken[shard])
            pieces.append((slot, start, start + n, shard, taken[shard]))
            taken[shard] += n
            start += n
    return pieces


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs(doc_id, text)`` into one of ``shards`` equally full shards.

    Returns ``doc_id, size, text_crc32, shard, slot``: ``size`` is the text's
    UTF-8 bytes plus one, ``text_crc32`` their checksum, and ``slot`` numbers
    the rows of a shard from 0 without gaps.  A null text counts as empty.
    Rows without ``doc_id`` are placed by their text, rows that repeat an id
    share its place on the ring; all of them count.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("doc_id"))
    rows = stored(
        rows.withColumn("place", place).withColumn("ring_slot", F.pmod(F.shiftright("place", 16), F.lit(RING_SLOTS))),
        "sharding",
    )
    counts = {r["ring_slot"]: r["count"] for r in rows.groupBy("ring_slot").count().collect()}  # at most RING_SLOTS rows
    pieces = docs.sparkSession.createDataFrame(
        fill_shards(counts, shards), "ring_slot long, start long, end long, shard int, offset long"
    )
    rank = F.row_number().over(Window.partitionBy("ring_slot").orderBy("place", "doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("rank", rank)
        .join(F.broadcast(pieces), "ring_slot")  # at most one piece per slot and node
        .where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - F.col("start")).alias("slot"))
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards whose document counts differ by one at most."""
    return shard_documents(corpus_table(spark, base_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Exact near-duplicate groups: a size-aware Jaccard join of word shingle sets.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  The join never compares all pairs and never misses a link:

1. Every text becomes the sorted array of its distinct shingle hashes.
   Documents with equal sets are joined into one *set* at once.
2. Sets that cannot have a partner leave early.  At a similarity of t, at most
   a share 1 - t of a set is missing from its partner, so a set with more
   shingles than that which no other set has is alone.  A fixed slice of the
   hash range is enough to rule out almost all sets; the few that are left
   are read in full.
3. The sets that are left order their shingles from rare to frequent.  Small
   sets publish every two-element subset of their first shingles, large sets
   scan the inverted lists of their first shingles.  Where small ends and
   large begins is chosen from the measured cost of either side.
4. Sets that share a key form small candidate groups.  Within a group, the
   exact overlaps are counted by scanning the group's inverted lists; groups
   too large for one task are compared block by block.  Only links that join
   two parts are returned, so a group of n near copies yields fewer than n
   rows per block pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.tables import Scratch, corpus_table, release_memory, stored
from spendcast.llm.words import hashed_words, mix, text_slices
from spendcast.operators.ordering import with_position

# Shingle hashes that one task of the uniqueness count holds, on average.
HASHES_PER_RANGE = 1 << 21
# Texts and sets are worked on in parts of this many bytes, whatever the size of an Arrow batch.
PART_BYTES = 1 << 22
# A candidate group is split into blocks of about this many sets or shingles.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 1 << 22
# Bits of the filter that picks documents for the second reading, and of one part of it.
FILTER_BITS = 1 << 26
BITMAP_PART = 1 << 15
# Scanning one posting of an inverted list costs this much of writing one key.
SCAN_COST = 1 / 200


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence; a text without words, or null, has none.
    """
    for _, words, offsets in hashed_words(texts):
        rolled = words.copy()
        for k in range(1, width):
            rolled[: len(words) - k] = mix(rolled[: len(words) - k] + np.uint64(2 * k + 1) * words[k:])
        for start, end in zip(offsets[:-1], offsets[1:]):
            if end - start >= width:
                yield np.unique(rolled[start : end - width + 1])
            elif end == start:
                yield rolled[:0]
            else:
                short = np.array([end - start], dtype=np.uint64)
                for word in words[start:end]:
                    short = mix(short * np.uint64(width) + word)
                yield short


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PART_BYTES`` of ``column``, or of one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for first, last in text_slices(np.r_[0, np.cumsum(lengths, dtype=np.int64)], PART_BYTES):
            yield batch.slice(first, last - first)
        del batch
        release_memory()


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketched(docs: DataFrame, width: int, share: float) -> DataFrame:
    """``doc_id, n_shingles, set_id`` and the set's hashes in the lowest ``share`` of the hash range."""
    limit = np.uint64(int(share * ((1 << 64) - 1)))

    def sketch(batches):
        for batch in _parts(batches, "text"):
            sizes, ids, low = [], [], []
            for s in shingle_sets(batch["text"], width):
                sizes.append(len(s))
                ids.append(_set_id(s))
                low.append(s[: np.searchsorted(s, limit)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(low, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "low"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id long, low binary"
    )


def _unique_counts(sets: DataFrame, column: str, share: float, total: int) -> DataFrame:
    """How many of the hashes in ``column`` no other set has: ``set_id, n_unique``.

    Hashes travel packed, one row per batch and hash range, to the task that
    holds their range.
    """
    ranges = max(1, round(total * share / HASHES_PER_RANGE))
    starts = np.array([k * int(share * (1 << 64)) // ranges for k in range(ranges)], dtype=np.uint64)
    # Within a range, 32 bits tell hashes apart well enough: the few that coincide only keep a set in the running.
    shift = np.uint64(max(0, (int(share * (1 << 64)) // ranges).bit_length() - 32))

    def deal(batches):
        for batch in _parts(batches, column):
            ids, first = np.unique(batch["set_id"].to_numpy(), return_index=True)
            rows = batch[column].take(pa.array(first)).to_pylist()
            hashes = np.frombuffer(b"".join(rows), np.uint64)
            owners = np.repeat(ids, [len(r) // 8 for r in rows])
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order]
            cuts = np.searchsorted(hashes, starts[1:])
            parts = [
                (k, ((h - starts[k]) >> shift).astype(np.uint32).tobytes(), o.tobytes())
                for k, (h, o) in enumerate(zip(np.split(hashes, cuts), np.split(owners, cuts)))
                if len(h)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p[0] for p in parts], pa.int32()),
                    pa.array([p[1] for p in parts], pa.binary()),
                    pa.array([p[2] for p in parts], pa.binary()),
                ],
                ["range", "hashes", "owners"],
            )

    def count(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        # Copies of a set may come from several batches, so a hash is unique if all its owners are the same set.
        lowest = np.minimum.reduceat(owners, first)
        alone = lowest[lowest == np.maximum.reduceat(owners, first)]
        ids, counts = np.unique(alone, return_counts=True)
        # The counts of one set come from many ranges; they travel packed by the set's own range.
        edges = np.array([(k << 64) // ranges - (1 << 63) for k in range(1, ranges)], dtype=np.int64)
        cuts = np.searchsorted(ids, edges)
        return pa.table(
            {
                "part": pa.array(range(ranges), pa.int32()),
                "ids": pa.array([part.tobytes() for part in np.split(ids, cuts)], pa.binary()),
                "counts": pa.array([part.tobytes() for part in np.split(counts.astype(np.int64), cuts)], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        ids, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("ids", "counts"))
        found, which = np.unique(ids, return_inverse=True)
        return pa.table({"set_id": found, "n_unique": np.bincount(which, weights=counts).astype(np.int64)})

    return (
        sets.select("set_id", column)
        .mapInArrow(deal, "range int, hashes binary, owners binary")
        .groupBy("range")
        .applyInArrow(count, "part int, ids binary, counts binary")
        .groupBy("part")
        .applyInArrow(add_up, "set_id long, n_unique long")
    )


def _with_partners(sets: DataFrame, hashes: DataFrame, column: str, share: float, percent: int) -> DataFrame:
    """The sets that may still have a partner, judged by their unique hashes in ``column`` of ``hashes``."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    unique = _unique_counts(hashes, column, share, total)
    return sets.join(unique, "set_id", "left").where(
        F.coalesce("n_unique", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent)
    )


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long")), F.lit(FILTER_BITS))


def _id_filter(ids: DataFrame, doc_id: str) -> np.ndarray:
    """Bitmap of hashed ids, ``FILTER_BITS`` bits whatever the number of ids."""
    place = _place(doc_id) + 1  # these functions count from one
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bitmap = np.zeros((FILTER_BITS // BITMAP_PART, BITMAP_PART // 8), dtype=np.uint8)
    for row in parts.collect():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _passes(bitmap: np.ndarray, places: pa.Array) -> pa.Array:
    places = places.to_numpy()
    return pa.array((bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets of the documents in ``wanted(set_id, first_id)``, once per set.

    The texts stay where they are read: a bitmap of fixed size passes the
    wanted documents and few others, which the join at the end removes.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_id_filter(wanted, "first_id"))

    def build(batches):
        for batch in _parts(batches, "text"):
            passes = _passes(bitmap.value, batch["place"])
            found = list(shingle_sets(batch["text"].filter(passes), width))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_set_id(s) for s in found], pa.int64()),
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array([s.tobytes() for s in found], pa.binary()),
                ],
                ["set_id", "n_shingles", "shingles"],
            )

    return (
        docs.select(F.col("text").cast("string"), _place("doc_id").alias("place"))
        .mapInArrow(build, "set_id long, n_shingles long, shingles binary")
        .join(wanted.select("set_id"), "set_id", "left_semi")
        .dropDuplicates(["set_id"])
    )


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set that a partner must share one or two of.

    Returns ``set_id, n_shingles, place, shingle, n_sets`` with ``place`` from
    1 in rare-first order.  Of two linked sets, at least one shingle is among
    the first ``missing + 1`` of both, and at least two among the first
    ``missing + 2``, where ``missing`` is the most a partner can lack.
    """

    def spread(batches):
        for batch in _parts(batches, "shingles"):
            rows = batch["shingles"].to_pylist()
            lengths = [len(r) // 8 for r in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch["set_id"].to_numpy(), lengths)),
                    pa.array(np.repeat(batch["n_shingles"].to_numpy(), lengths)),
                    pa.array(np.frombuffer(b"".join(rows), np.int64)),
                ],
                ["set_id", "n_shingles", "shingle"],
            )

    postings = sets.select("set_id", "n_shingles", "shingles").mapInArrow(
        spread, "set_id long, n_shingles long, shingle long"
    )
    frequency = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_sets"))
    rare_first = Window.partitionBy("set_id").orderBy("n_sets", "shingle")
    missing = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    return (
        postings.join(frequency, "shingle")
        .withColumn("place", F.row_number().over(rare_first))
        .where(F.col("place") <= missing + 2)
        .withColumn("missing", missing)
    )


def _size_boundary(first: DataFrame) -> int:
    """The size from which scanning inverted lists costs less than enumerating subsets.

    Sizes are grouped by powers of 1.1, so the table of costs has a few
    hundred rows at most, however many sets there are.
    """
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(1.1)))
    rows = (
        first.groupBy(step.alias("step"))
        .agg(
            F.min("n_shingles").alias("size"),
            F.sum(F.col("place") - 1).alias("subsets"),
            F.sum(
                F.when(F.col("place") <= F.col("missing") + 1, 1 + SCAN_COST * F.col("n_sets")).otherwise(0)
            ).alias("scanned"),
        )
        .orderBy("step")
        .collect()
    )
    best, boundary = None, 0
    for k in range(len(rows) + 1):
        cost = sum(r["subsets"] for r in rows[:k]) + sum(r["scanned"] for r in rows[k:])
        if best is None or cost < best:
            best, boundary = cost, rows[k]["size"] if k < len(rows) else 1 << 62
    return boundary


def _candidates(first: DataFrame, percent: int) -> DataFrame:
    """Edges ``src, dst`` that connect all sets which share a subset or a list."""
    boundary = _size_boundary(first)
    # Small sets just below the boundary can have large partners.
    lists = first.where(
        (F.col("n_shingles") * 100 >= F.lit(float(boundary)) * percent) & (F.col("place") <= F.col("missing") + 1)
    ).select("set_id", F.col("shingle").alias("key"))
    small = (
        first.where((F.col("n_shingles") < boundary) & (F.col("n_shingles") > 1))
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("shingle")).alias("own"))
    )
    subsets = small.select(
        "set_id",
        F.explode(
            F.flatten(
                F.transform(
                    "own",
                    lambda x, i: F.transform(
                        F.filter("own", lambda y: y > x), lambda y: F.xxhash64(x, y)
                    ),
                )
            )
        ).alias("key"),
    )
    keys = stored(subsets.union(lists), "candidate-keys")
    hubs = keys.groupBy("key").agg(F.min("set_id").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(hubs, "key").where("set_id != dst").select(F.col("set_id").alias("src"), "dst").distinct()


def _links_in_group(percent: int):
    """Links of one block pair of a candidate group, as a spanning forest."""

    def links(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        sides = table["side"].to_numpy()
        rows = table["shingles"].to_pylist()
        sizes = np.array([len(r) // 8 for r in rows])
        _, element = np.unique(np.frombuffer(b"".join(rows), np.uint64), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)]
        owner = np.repeat(np.arange(len(rows)), sizes)
        by_element = np.argsort(element, kind="stable")
        posted = owner[by_element]
        length = np.bincount(element)
        first = np.r_[0, np.cumsum(length)[:-1]]
        part = np.arange(len(rows))
        src, dst = [], []
        for i in range(len(rows)):
            own = element[starts[i] : starts[i + 1]]
            own = own[length[own] > 1]
            n = length[own]
            if not len(n):
                continue
            # Positions of all postings of this set's elements, list after list.
            at = np.arange(n.sum()) + np.repeat(first[own] - np.r_[0, np.cumsum(n)[:-1]], n)
            shared = np.bincount(posted[at], minlength=len(rows))
            union = sizes[i] + sizes - shared
            near = (shared * 100 >= union * percent) & (part != part[i])
            if sides.any():
                near &= sides != sides[i]
            for j in np.flatnonzero(near):
                if part[j] != part[i]:
                    part[part == part[j]] = part[i]
                    src.append(ids[i])
                    dst.append(ids[j])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return links


def _links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Verified links between the sets of each candidate group (``node, component``)."""
    members = sets.join(groups, sets["set_id"] == groups["node"])
    blocks = members.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    paired = (
        members.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            # Within one block every pair counts, between two only pairs across them.
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
            "set_id",
            "shingles",
        )
    )
    return paired.groupBy("component", "low", "high").applyInArrow(_links_in_group(percent), "src long, dst long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document of ``docs(doc_id, text)`` under exact Jaccard links.

    Documents link when ``100 * intersection >= percent * union`` holds for
    their sets of distinct ``width``-word shingles.  Returns one row per input
    row: ``doc_id, n_shingles, component_id``, where ``component_id`` is the
    smallest ``doc_id`` reachable by links.

    * Null or wordless texts have no shingles, link with nothing and are
      their own component.
    * A row without ``doc_id`` takes no part: its ``component_id`` is null.
    * Rows that repeat a ``doc_id`` are judged by their own text each.
    * Any other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    share = min(1.0, 2 * (100 - percent) / 100)
    rows = scratch.store(_sketched(docs, width, share), "sets")
    sets = scratch.store(
        rows.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")),
        "distinct",
    )
    # A smaller set links only with sets equal to it, which are joined already.
    can_pair = F.col("n_shingles") * (100 - percent) >= percent
    hashes = rows.where(F.col("doc_id").isNotNull() & can_pair).select("set_id", "low")
    wanted = scratch.store(
        _with_partners(sets.where(can_pair), hashes, "low", share, percent).select("set_id", "first_id"), "wanted"
    )
    full = scratch.store(_full_sets(docs, wanted, width), "full")
    left = scratch.store(_with_partners(full, full, "shingles", 1.0, percent).drop("n_unique"), "left")
    first = scratch.store(_first_shingles(left, percent), "first")
    groups = connected_components(_candidates(first, percent))
    linked = connected_components(scratch.store(_links(left, groups, percent), "links"))
    labels = sets.select("set_id", "first_id").join(linked, F.col("set_id") == F.col("node"), "left")
    smallest = (
        labels.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_of = scratch.store(
        labels.join(smallest, "component", "left").select(
            F.col("set_id"), F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "components",
    )
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    found = rows.where(~alone).join(component_of, "set_id").select("doc_id", "n_shingles", "component_id")
    rest = rows.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    result = stored(found.union(rest), "near-duplicate-groups")
    scratch.clear()
    return result


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Rows without ``doc_id`` stay.  Of rows that repeat both id and text, one
    stays; rows that repeat an id with another text are judged by their own
    text.  The texts are not moved for the documents that have no copies.
    """
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return _without_copies(docs, width, percent)
    # Number the distinct pairs of id and text in the order of the ids, and work on these numbers.
    pair = ["doc_id", F.xxhash64("text").alias("text_hash")]
    numbers = with_position(docs.where("doc_id IS NOT NULL").select(*pair).distinct(), ["doc_id", "text_hash"], "number")
    rows = docs.select(*pair, "text", F.struct("*").alias("row")).join(numbers, ["doc_id", "text_hash"])
    rows = stored(rows.select(F.col("number").alias("doc_id"), "text", "row").dropDuplicates(["doc_id"]), "numbered-documents")
    return _without_copies(rows, width, percent).select("row.*").union(docs.where("doc_id IS NULL"))


def _without_copies(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows that have no near copy with a smaller id; no id repeats."""
    groups = near_duplicates(docs, width, percent)
    copies = stored(groups.where("doc_id != component_id").select("doc_id"), "near-copies")
    # A bitmap of fixed size passes all but a few of the other documents without a join.
    bitmap = docs.sparkSession.sparkContext.broadcast(_id_filter(copies, "doc_id"))

    @F.arrow_udf("boolean")
    def may_be_copy(places: pa.Array) -> pa.Array:
        return _passes(bitmap.value, places)

    checked = docs.where(may_be_copy(_place("doc_id"))).join(copies, "doc_id", "left_anti").select(docs.columns)
    return docs.where(~may_be_copy(_place("doc_id"))).union(checked)


def shingle_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, Jaccard similarity of at least 0.9."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), width=3, percent=90)

"""Hard negatives by exact scores from small lookup tables.

Vectors are turned into whole numbers, and a candidate keeps them as bit planes:
one byte holds one bit of eight dimensions.  For eight dimensions of an anchor, a
table has the sums of all 256 subsets of its components, so a byte looks up what
eight products would add up to.  Lookups of all planes, from the highest down, are
doubled and added and give the full inner product without multiplying.

The candidates stay where they lie.  The anchors come in chunks of bounded size
that are broadcast one after the other; a chunk first finds its anchors'
positives and then, knowing their scores, the negatives below them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import ship_package, stored

# A component x becomes floor(SCALE * x), limited to LARGEST in size.
SCALE = 256
LARGEST = 1 << 40
# Anchors broadcast at once.
CHUNK_ANCHORS = 1 << 14
# Anchors whose lookup tables are held at once, and candidates that meet them at once.
TABLE_ANCHORS = 64
SLICE_ROWS = 4096

FOUND = "anchor_id long, part long, id long, score long"


def quantised(vector: str) -> Column:
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return F.transform(whole, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of whole numbers in two's complement: ``rows x planes x groups`` bytes."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions, the sums of all subsets of the anchors' components: ``groups x 256 x anchors``."""
    groups = math.ceil(anchors.shape[1] / 8)
    padded = np.zeros((len(anchors), groups * 8), dtype=np.int64)
    padded[:, : anchors.shape[1]] = anchors
    tables = np.zeros((groups, 256, len(anchors)), dtype=np.int64)
    for k in range(8):
        # Subsets with dimension k are those without it plus its component.
        tables[:, 1 << k : 2 << k] = tables[:, : 1 << k] + padded.reshape(len(anchors), groups, 8)[:, :, k].T[:, None, :]
    return tables


def inner_products(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Exact inner products, ``rows x anchors``, from bit planes and subset sums."""
    total = np.zeros((len(planes), tables.shape[2]), dtype=np.int64)
    top = planes.shape[1] - 1
    for plane in range(top, -1, -1):
        total += total
        found = reduce(np.add, (table[planes[:, plane, group]] for group, table in enumerate(tables))) if len(tables) else 0
        # The highest plane carries the sign.
        total += -found if plane == top else found
    return total


def _first(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, earlier rows first among equals."""
    if len(rows) <= k:
        return rows
    own = scores[rows]
    limit = np.partition(own, len(own) - k)[len(own) - k]
    above = own > limit
    return np.r_[rows[above], rows[own == limit][: k - above.sum()]]


class _Best:
    """The ``k`` best candidates of each anchor and part seen by a task so far."""

    def __init__(self, k: int):
        self.k, self.columns = k, [np.zeros(0, dtype=np.int64)] * 4

    def add(self, found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> None:
        if not found:
            return
        sizes = [len(ids) for *_, ids, _ in found]
        new = [np.repeat([f[0] for f in found], sizes), np.repeat([f[1] for f in found], sizes)]
        new += [np.concatenate([f[2] for f in found]), np.concatenate([f[3] for f in found])]
        anchor, part, ids, scores = (np.r_[old, own] for old, own in zip(self.columns, new))
        order = np.lexsort((ids, -scores, part, anchor))
        anchor, part = anchor[order], part[order]
        first = np.r_[True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]
        rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
        keep = rank < self.k
        self.columns = [anchor[keep], part[keep], ids[order][keep], scores[order][keep]]


def _search(candidates: DataFrame, anchors: pa.Table, k: int, wanted) -> DataFrame:
    """The ``k`` best candidates of every anchor and part.

    ``wanted(anchor, ids, labels, scores)`` yields each part of an anchor (its row
    number) with the mask of the candidates that it accepts.
    """
    values = anchors["values"].combine_chunks()
    matrix = values.flatten().to_numpy().reshape(len(anchors), -1)
    shared = candidates.sparkSession.sparkContext.broadcast((anchors["id"].to_numpy(), matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, matrix = shared.value
        best = _Best(k)
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            packed = np.frombuffer(b"".join(batch["planes"].to_pylist()), np.uint8)
            for first in range(0, len(anchor_ids), TABLE_ANCHORS) if len(ids) else ():
                tables = subset_sums(matrix[first : first + TABLE_ANCHORS])
                planes = packed.reshape(len(ids), -1, max(len(tables), 1)) if len(packed) else np.zeros((len(ids), 1, 0), np.uint8)
                found = []
                for start in range(0, len(ids), SLICE_ROWS):
                    rows = slice(start, start + SLICE_ROWS)
                    own_ids, own_labels = ids[rows], labels[rows]
                    order = np.argsort(own_ids)
                    own_ids, own_labels = own_ids[order], own_labels[order]
                    scores = inner_products(planes[rows][order], tables).T.copy()
                    for i, own in enumerate(scores):
                        for part, mask in wanted(first + i, own_ids, own_labels, own):
                            chosen = _first(own, np.flatnonzero(mask), k)
                            if len(chosen):
                                found.append((anchor_ids[first + i], part, own_ids[chosen], own[chosen]))
                best.add(found)
        names = ["anchor_id", "part", "id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best.columns], names)

    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "id")
    return candidates.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _chunk_results(
    candidates: DataFrame, anchors: pa.Table, positives: int, negatives: int, lowest: int, highest: int
) -> DataFrame:
    own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()

    def same_label(anchor, ids, labels, scores):
        yield 0, (labels == own_labels[anchor]) & (ids != own_ids[anchor])

    # At most ``positives`` rows per anchor of the chunk.
    near = _search(candidates, anchors, positives, same_label).select("anchor_id", "id", "score").toArrow()
    bounds: dict[int, list[tuple[int, int]]] = {}
    for anchor, positive, score in zip(*(near[name].to_pylist() for name in ("anchor_id", "id", "score"))):
        bounds.setdefault(anchor, []).append((positive, score))

    def between(anchor, ids, labels, scores):
        other = labels != own_labels[anchor]
        for positive, score in bounds.get(int(own_ids[anchor]), ()):
            yield positive, other & (100 * scores >= lowest * score) & (100 * scores <= highest * score)

    found = _search(candidates, anchors, negatives, between)
    pairs = candidates.sparkSession.createDataFrame(near.rename_columns(["anchor_id", "positive_id", "positive_score"]))
    return found.withColumnsRenamed({"part": "positive_id", "id": "negative_id", "score": "negative_score"}).join(
        pairs, ["anchor_id", "positive_id"]
    )


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    chunk_anchors: int = CHUNK_ANCHORS,
) -> DataFrame:
    """Hard negatives for the anchors among ``vectors(id, vector, label)``.

    A score is the inner product of two vectors with whole components.  An
    anchor's positives are its ``positives`` best other rows of the same label;
    for each of them, the ``negatives`` best rows of another label are returned
    whose score is ``lowest`` to ``highest`` percent of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller id.  Every row is scored.

    Rows without an id or label and vectors that are null or hold null or
    non-finite components take no part.  Of rows that repeat an id, the one with
    the smallest label and vector counts.  Only vectors of equal length meet.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(F.col("id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), quantised("vector").alias("values")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )
    rows = stored(rows.withColumn("length", F.size("values")), "scored-vectors")
    results = []
    largest = F.max(F.array_max(F.transform("values", F.abs))).alias("largest")
    lengths = rows.groupBy("length").agg(largest, F.count(F.when(is_anchor, 1)).alias("anchors")).where("anchors > 0")
    for length, most, anchors in lengths.orderBy("length").toLocalIterator():
        own = rows.where(F.col("length") == length)
        planes = int(most or 0).bit_length() + 1

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
                packed = pa.array([row.tobytes() for row in pack_planes(values, planes)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], packed], ["id", "label", "planes"])

        candidates = stored(own.mapInArrow(pack, "id long, label long, planes binary"), "bit-planes")
        chunks = math.ceil(anchors / chunk_anchors)
        chunk = F.pmod(F.xxhash64("id"), F.lit(chunks))
        for number in range(chunks):
            part = own.where(is_anchor & (chunk == number)).orderBy("id").toArrow()
            if len(part):
                results.append(stored(_chunk_results(candidates, part, positives, negatives, lowest, highest), "hard-negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not results:
        return spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'rank' else 'long'}" for c in columns))
    return reduce(DataFrame.unionByName, results).select(columns)

"""Exact nearest binary codes by incremental multi-index hashing.

A code is cut into segments, and every segment has an index from its value to
the codes that hold it.  If two codes differ in d bits, one of their m
segments differs in at most d // m bits.  A query therefore looks up all
values within radius 0 of its segments, then radius 1, and so on, and checks
the full distance of what it finds.  It stops as soon as no code that is
still unseen can be as near as its k-th best: the result is exact.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.block_search import search_in_blocks, usable_vector
from spendcast.llm.tables import corpus_table
from spendcast.llm.words import flat_ranges

BITS = 64
BLOCK_CODES = 1 << 16
CHUNK_QUERIES = 1 << 12


def sign_code(vector: str) -> Column:
    """One bit per component: whether it is positive.  A vector of more than 64 components is an error."""
    code = F.aggregate(vector, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1) + (x > 0).cast("long"))
    too_long = F.raise_error(F.lit(f"Sign codes hold vectors of up to {BITS} components."))
    return F.when(F.size(vector) > BITS, too_long).otherwise(code)


def _nearest_codes(k: int):
    def search(block: pa.Table, chunk: pa.Table) -> pa.Table:
        ids, codes = block["id"].to_numpy(), block["code"].to_numpy().view(np.uint64)
        by_id = np.argsort(ids)
        ids, codes = ids[by_id], codes[by_id]
        # Segments about as long as the index is deep hold one code per value on average.
        segments = max(1, min(8, round(BITS / max(1.0, np.log2(len(codes))))))
        edges = np.linspace(0, BITS, segments + 1).astype(int)
        indexes = []
        for low, high in zip(edges[:-1], edges[1:]):
            values = (codes >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
            order = np.argsort(values, kind="stable")
            indexes.append((low, int(high - low), values[order], order))
        flips: dict[tuple[int, int], np.ndarray] = {}
        out = []
        for query_id, code in zip(chunk["id"].to_numpy(), chunk["code"].to_numpy().view(np.uint64)):
            seen = np.zeros(len(codes), dtype=bool)
            near, distance = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            done = False
            for radius in range(max(w for _, w, _, _ in indexes) + 1):
                for number, (low, width, values, order) in enumerate(indexes):
                    if (width, radius) not in flips:
                        flips[width, radius] = np.array(
                            [sum(1 << b for b in bits) for bits in combinations(range(width), radius)], dtype=np.uint64
                        )
                    probes = ((code >> np.uint64(low)) & np.uint64((1 << width) - 1)) ^ flips[width, radius]
                    first = np.searchsorted(values, probes)
                    last = np.searchsorted(values, probes, side="right")
                    new = order[flat_ranges(first, last - first)]
                    new = new[~seen[new] & (ids[new] != query_id)]
                    seen[new] = True
                    near = np.r_[near, new]
                    distance = np.r_[distance, np.bitwise_count(codes[new] ^ code)]
                    best = np.lexsort((near, distance))[:k]
                    near, distance = near[best], distance[best]
                    # Unseen codes differ in more than `radius` bits in the segments searched so far, and in the others by `radius` at least.
                    unseen = segments * radius + number + 1
                    done = len(near) == k and distance[-1] < unseen
                    if done:
                        break
                if done:
                    break
            out.append((np.full(len(near), query_id), ids[near], distance.astype(float)))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    return search


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``codes(id, code)`` for every query row, by Hamming distance.

    ``code`` is a 64-bit integer.  A query does not find its own id; ties go
    to the smaller id.  Returns ``query_id, rank, id, distance``; with fewer
    than ``k`` other rows, all of them.  Rows without an id or a code take no
    part, rows that repeat an id count once.
    """
    rows = codes.where("id IS NOT NULL AND code IS NOT NULL").dropDuplicates(["id"])
    # Of equal codes, only the smallest ids can be among the nearest of any query.
    first_of_code = Window.partitionBy("code").orderBy("id")
    rows = rows.withColumn("query", is_query).withColumn("copy", F.row_number().over(first_of_code))
    few = rows.where((F.col("copy") <= k + 1) | F.col("query")).select(
        F.col("id").cast("long"), "code", "query", F.lit(0).alias("all")
    )
    found = search_in_blocks(few, F.col("query"), k, _nearest_codes(k), "all", BLOCK_CODES, CHUNK_QUERIES)
    return found.select("query_id", "rank", "id", F.col("score").cast("int").alias("distance"))


def nearest_embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest sign codes among all embeddings, for every embedding whose id is divisible by 20."""
    codes = (
        corpus_table(spark, base_dir, "embeddings")
        .where(usable_vector("embedding"))
        .select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    )
    return nearest_codes(codes, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")

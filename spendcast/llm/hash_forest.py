"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives each vector a long string of bits, one per random
hyperplane, and keeps the strings in a sorted array.  A query descends to its
longest common prefix in each tree; all trees then ascend together, one bit
at a time, and every step adds the vectors that share the shorter prefix.

A step count fixed in advance would be too long for easy queries and too
short for hard ones.  The angle to the k-th best vector so far tells how
likely a nearer one is to share no prefix of the present length in any tree;
the ascent ends once that chance is small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.block_search import search_in_blocks, usable_vector
from spendcast.llm.tables import corpus_table
from spendcast.llm.words import flat_ranges

TREES = 32
PREFIX_BITS = 32
BLOCK_VECTORS = 1 << 14
CHUNK_QUERIES = 1 << 12
# Accepted chance to miss a vector as near as the k-th best.
MISS = 0.04


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(table), -1)


def _nearest_vectors(k: int, miss: float, seed: int):
    def search(block: pa.Table, chunk: pa.Table) -> pa.Table:
        ids, vectors = block["id"].to_numpy(), _matrix(block)
        queries = _matrix(chunk)
        planes = np.random.default_rng(seed).standard_normal((TREES, vectors.shape[1], PREFIX_BITS))
        weight = np.uint64(1) << np.arange(PREFIX_BITS - 1, -1, -1, dtype=np.uint64)
        levels = np.arange(PREFIX_BITS, -1, -1, dtype=np.uint64)
        rest = (np.uint64(1) << (PREFIX_BITS - levels)) - np.uint64(1)
        orders, first, last = [], [], []
        for tree in planes:
            strings = (vectors @ tree > 0) @ weight
            order = np.argsort(strings)
            own = ((queries @ tree > 0) @ weight)[:, None]
            orders.append(order)
            first.append(np.searchsorted(strings[order], own & ~rest))
            last.append(np.searchsorted(strings[order], own | rest, side="right"))
        order = np.concatenate(orders)
        shift = np.arange(TREES) * len(ids)
        first, last = np.stack(first, axis=2) + shift, np.stack(last, axis=2) + shift
        norms = np.linalg.norm(vectors, axis=1)
        squares = norms**2
        out = []
        for q, (query_id, query) in enumerate(zip(chunk["id"].to_numpy(), queries)):
            seen = ids == query_id
            found, rough = np.zeros(0, dtype=np.int64), np.zeros(0)
            for step, level in enumerate(levels):
                # Each tree adds what lies left and right of its last range.
                low, high = first[q, step], last[q, step]
                if step:
                    inner = first[q, step - 1], last[q, step - 1]
                    low, high = np.r_[low, inner[1]], np.r_[inner[0], high]
                new = order[flat_ranges(low, high - low)]
                new = np.unique(new[~seen[new]]) if len(new) < len(ids) // 8 else np.flatnonzero(
                    (np.bincount(new, minlength=len(ids)) > 0) & ~seen
                )
                if not len(new):
                    continue
                seen[new] = True
                found = np.r_[found, new]
                rough = np.r_[rough, squares[new] - 2 * (vectors[new] @ query)]
                if len(found) < k:
                    continue
                near = np.argpartition(rough, k - 1)[:k]
                cosine = vectors[found[near]] @ query / norms[found[near]] / np.linalg.norm(query)
                agree = 1 - np.arccos(np.clip(cosine.min(), -1, 1)) / np.pi
                if (1 - agree ** float(level)) ** TREES <= miss:
                    break
            if len(found) > k:
                # Keep all that may tie with the k-th, then measure exactly.
                limit = np.partition(rough, k - 1)[k - 1]
                found = found[rough <= limit + 1e-9 * (1 + abs(limit) + query @ query)]
            exact = np.sqrt(((vectors[found] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[found], exact))[:k]
            out.append((np.full(len(best), query_id), ids[found[best]], exact[best]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, miss: float = MISS, seed: int = 11) -> DataFrame:
    """About the ``k`` nearest rows of ``vectors(id, vector)`` for every query row, by Euclidean distance.

    Returns ``query_id, rank, id, score`` with the exact distance of the
    original vectors in double precision.  A query does not find its own id;
    ties go to the smaller id; with fewer than ``k`` other rows, all are
    returned.  Rows without an id and vectors that are null, zero or hold null
    or non-finite components take no part.  Only vectors of equal length are
    compared.  Rows that repeat an id count once.
    """
    rows = (
        vectors.where(F.col("id").isNotNull() & usable_vector("vector"))
        .dropDuplicates(["id"])
        .select(F.col("id").cast("long"), "vector", F.size("vector").alias("length"))
    )
    return search_in_blocks(rows, is_query, k, _nearest_vectors(k, miss, seed), "length", BLOCK_VECTORS, CHUNK_QUERIES)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = corpus_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    return nearest_vectors(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")

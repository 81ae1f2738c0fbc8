"""Exhaustive pairing of a query set with all rows, block by block.

The rows are dealt into blocks and the queries into chunks of bounded size,
and every block meets every chunk in one task.  A search function answers the
chunk's queries from its block, with whatever index it builds there; the best
answers of all blocks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import stored

ANSWERS = "query_id long, id long, score double"


def search_in_blocks(
    rows: DataFrame,
    is_query: Column,
    k: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    group: str,
    block_rows: int,
    chunk_queries: int,
) -> DataFrame:
    """The ``k`` best rows for every query row: ``query_id, rank, id, score``.

    ``rows`` has an ``id`` and whatever ``search(block, queries)`` needs; it
    returns ``query_id, id, score`` with at least the block's ``k`` best rows
    of each query, lowest score first.  Only rows equal in ``group`` meet.
    Ties go to the smaller id.
    """
    rows = stored(rows, "search-rows")
    queries = stored(rows.where(is_query), "search-queries")
    blocks = max(1, math.ceil(rows.count() / block_rows))
    chunks = max(1, math.ceil(queries.count() / chunk_queries))
    place = F.xxhash64("id", F.lit(1))
    dealt_rows = rows.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    )
    dealt_queries = queries.withColumn("chunk", F.pmod(place, F.lit(chunks)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    keys = [group, "block", "chunk"]

    def answer(block: pa.Table, chunk: pa.Table) -> pa.Table:
        if not len(block) or not len(chunk):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return search(block, chunk)

    found = dealt_rows.groupBy(*keys).cogroup(dealt_queries.groupBy(*keys)).applyInArrow(answer, ANSWERS)
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def usable_vector(vector: str) -> Column:
    """Whether a vector has only finite components, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))

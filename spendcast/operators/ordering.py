"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the ordering key, each
row gets its index inside its partition from ``monotonically_increasing_id``
(partition index in the high bits, row index in the low 33 bits), and a
table with one row per partition supplies the offsets.  That table is
bounded by the partition count, so broadcasting it is always safe.  The
tagged rows are checkpointed so both uses see the same ids even after an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the order of ``order`` (a unique key)."""
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) for c in order]
    tagged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_off")
    )

"""Mixing sources to target weights by temperature.

A source's weight in the mixture is its share of all tokens raised to an
exponent, then normalised.  An exponent of 1 keeps the corpus as it is, 0
makes all sources equal.  The exponent is found by bisection: the lowest one
whose mixture repeats no source more often than allowed, or the one whose
weights have a wanted entropy.

The weights are then realised within a token budget.  Each source is read in
epochs; every epoch is a fresh permutation of the source's blocks and of the
documents within each block, so the last, incomplete epoch is a uniform part
of the source.  Only per-block token counts are ordered per source, never the
documents of a source, so a source that holds most of the corpus costs no
more than its share.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import corpus_table, stored

# Blocks that each source is dealt into; the documents of one block are ordered by one task.
BLOCKS = 1024
# Columns that the mixture adds; columns of these names in the input are replaced.
READING_ORDER = ("epoch", "block_order", "doc_order")


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """Exponent found and the weight of every source, by source."""

    exponent: float
    weights: dict[str | None, float]

    @property
    def entropy(self) -> float:
        return -sum(w * math.log(w) for w in self.weights.values() if w > 0)


def tempered(tokens: dict[str | None, int], exponent: float) -> Mixture:
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items() if n > 0}
    norm = sum(raised.values())
    return Mixture(exponent, {s: w / norm for s, w in raised.items()})


def covering_budget(tokens: dict[str | None, int], mixture: Mixture) -> int:
    """Fewest tokens with which the mixture reads every source once in full."""
    return max((math.ceil(tokens[s] / w) for s, w in mixture.weights.items()), default=0)


def solve_mixture(
    tokens: dict[str | None, int],
    budget: int | None,
    max_repeats: float | None = None,
    entropy: float | None = None,
    rounds: int = 60,
) -> Mixture:
    """Bisect the exponent between 0 and 1.

    With ``max_repeats``, the flattest mixture in which ``budget`` tokens read
    no source more than so many times; with ``entropy``, the mixture whose
    weights have that entropy in nats.  Without a budget, each mixture gets
    just enough tokens to read every source in full.  A target out of reach
    gives the nearest end of the range.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")

    def too_flat(mixture: Mixture) -> bool:
        if entropy is not None:
            return mixture.entropy > entropy
        spent = covering_budget(tokens, mixture) if budget is None else budget
        return any(w * spent > max_repeats * tokens[s] for s, w in mixture.weights.items())

    low, high = 0.0, 1.0
    if not too_flat(tempered(tokens, low)):
        return tempered(tokens, low)
    for _ in range(rounds):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(tempered(tokens, middle)) else (low, middle)
    return tempered(tokens, high)


def source_tokens(docs: DataFrame) -> dict[str | None, int]:
    """Tokens per source; one row per source reaches the driver."""
    rows = docs.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()
    return {r["source"]: r["n"] for r in rows}


def _block_order(seed: int, epoch: Column) -> Column:
    """Place of a document's block in the permutation of its source's blocks."""
    return F.xxhash64(F.lit(seed), epoch, F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(BLOCKS)))


def _doc_order(seed: int, epoch: Column) -> Column:
    """Place of a document within its block."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), epoch)


def _quotas(counted: DataFrame, tokens: dict, mixture: Mixture, budget: int, seed: int) -> DataFrame:
    """One row per source: its full epochs, and where in the next epoch its tokens run out.

    The last epoch reads all blocks before ``last_block`` and, of that block,
    the documents up to ``last_doc``.
    """
    shares = {s: divmod(round(w * budget), tokens[s]) for s, w in mixture.weights.items()}
    quotas = F.broadcast(
        counted.sparkSession.createDataFrame(
            [(s, full, rest) for s, (full, rest) in shares.items()], "of string, full_epochs long, rest long"
        )
    )
    rows = (
        counted.join(quotas, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("block_order", _block_order(seed, F.col("full_epochs")))
        .withColumn("doc_order", _doc_order(seed, F.col("full_epochs")))
    )
    so_far = Window.partitionBy("of").orderBy("block_order").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        rows.groupBy("of", "rest", "block_order")
        .agg(F.sum("n_tokens").alias("in_block"))
        .withColumn("before", F.coalesce(F.sum("in_block").over(so_far), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("in_block") >= F.col("rest")))
        .select(F.col("of").alias("cut_of"), F.col("block_order").alias("last_block"), "before")
    )
    in_cut = rows.join(
        F.broadcast(cut), F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("block_order") == F.col("last_block"))
    )
    within = Window.partitionBy("of").orderBy("doc_order").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        in_cut.withColumn("reached", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .where(F.col("reached") < F.col("rest"))
        .groupBy(F.col("of").alias("cut_of"), "last_block")
        .agg(F.max("doc_order").alias("last_doc"))
    )
    found = {r["cut_of"]: (r["last_block"], r["last_doc"]) for r in ends.collect()}
    wordless = [(s, 1, None, None) for s in tokens if s not in shares]
    return counted.sparkSession.createDataFrame(
        [(s, full, *found.get(s, (None, None))) for s, (full, _) in shares.items()] + wordless,
        "of string, full_epochs long, last_block long, last_doc long",
    )


def realise(docs: DataFrame, counted: DataFrame, mixture: Mixture, budget: int, seed: int = 17) -> DataFrame:
    """Draw ``budget`` tokens from ``docs(doc_id, source)`` by the mixture's weights.

    ``counted(doc_id, source, n_tokens)`` has the token counts of the same
    rows.  Returns all columns of ``docs`` once for every epoch that reads the
    row, and ``epoch, block_order, doc_order``: sorting a source by these three
    gives its reading order.  A source gets its weight of the budget to within
    one document; one without any token is read once.  The documents themselves
    are not shuffled.
    """
    quotas = F.broadcast(_quotas(counted, source_tokens(counted), mixture, budget, seed))  # one row per source
    block, doc = _block_order(seed, F.col("full_epochs")), _doc_order(seed, F.col("full_epochs"))
    in_last = (block < F.col("last_block")) | ((block == F.col("last_block")) & (doc <= F.col("last_doc")))
    epochs = F.col("full_epochs") + F.when(in_last, 1).otherwise(0)
    return (
        docs.select("doc_id", F.col("source").cast("string"), F.struct("*").alias("row"))
        .join(quotas, F.col("source").eqNullSafe(F.col("of")))
        .where(epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), epochs - 1)))
        .withColumn("block_order", _block_order(seed, F.col("epoch")))
        .withColumn("doc_order", _doc_order(seed, F.col("epoch")))
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in READING_ORDER], *READING_ORDER)
    )


def mix_documents(docs: DataFrame, max_repeats: float = 4.0, budget: int | None = None) -> DataFrame:
    """Read ``docs(doc_id, source, text, ...)`` in the flattest mixture that repeats no source too often.

    ``budget`` is in words; without one, the mixture has as many as it takes to
    read every document at least once.  Returns the rows of ``docs`` once per
    epoch with ``epoch, block_order, doc_order``.

    * Documents with a null source form a source of their own.
    * Null and empty texts have no tokens; they come along with every epoch
      that reaches their place.  A source without any token is read once.
    * Rows that repeat a ``doc_id``, or have none, share one place in the
      order and are read together.
    * An empty table gives an empty result.
    """
    counted = stored(
        docs.select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("n_tokens")),
        "mixing-counts",
    )
    tokens = source_tokens(counted)
    mixture = solve_mixture(tokens, budget, max_repeats=max_repeats)
    return realise(docs, counted, mixture, covering_budget(tokens, mixture) if budget is None else budget)


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading plan that covers all documents and repeats no source more than four times."""
    docs = corpus_table(spark, base_dir, "documents")
    return mix_documents(docs).select("doc_id", "source", "epoch", "block_order", "doc_order")

"""Language-model scores from a log-frequency Bloom filter.

The model is a bigram model that backs off to word frequencies.  Word counts
are exact.  Bigram counts are rounded down to powers of two and kept in a
Bloom filter: a bigram seen 2**q times is entered q + 1 times, as (bigram, 1)
to (bigram, q + 1), so one seen once has a level too.  A lookup probes the
levels one after the other until one is missing, so frequent bigrams cost a
few probes more than others.

Texts become blocks of word numbers with a list of the block's distinct words.
Each block's distinct bigrams are dealt into hash ranges; the task of a range
counts its words and bigrams, tells the blocks about their words and builds its
part of the filter.  More text makes more parts, not larger ones, so the filter
has room for every bigram at any size.

The parts are broadcast in groups of bounded size, one group after the other, and
every block probes the group for its own bigrams.  A corpus whose filter fits in
one group needs one pass.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.language_id import in_fold
from spendcast.llm.tables import corpus_table, release_memory, stored
from spendcast.llm.words import hashed_words, mix

BLOCK_TOKENS = 1 << 18
TOKENS_PER_RANGE = 1 << 19
# Bytes of the filter that are broadcast at once.
FILTER_BYTES = 1 << 25
BITS_PER_ENTRY = 20
PROBES = 6
# Bigrams are looked up in slices of this many, so that the working arrays stay small.
SLICE = 1 << 15
DISCOUNT = 0.75
SMOOTHING = 0.1
# Words with more than this share of a block's tokens are hot in it.  The bigrams that begin with
# a word hot in an eighth of all blocks are dealt one by one, so that no range gets all of them.
HOT_SHARE = 1 / 1024
HOT_BLOCKS = 1 / 8
# Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)

BLOCK = "block string, doc_ids array<long>, held_out binary, sizes binary, words binary, tokens binary, hot array<long>, n_tokens long"


@contextmanager
def _one_row_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python one by one: a block has megabytes, and a usual batch would hold thousands of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _merged(parts: list[tuple]) -> tuple:
    """One block from slices of ``(doc_ids, held_out, sizes, hashes)``."""
    ids, held, sizes, hashes = zip(*parts)
    words, tokens, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    hot = words[counts > HOT_SHARE * counts.sum()].view(np.int64)
    return (
        uuid.uuid4().hex,
        [i for part in ids for i in part],
        np.concatenate(held).astype(np.uint8).tobytes(),
        np.concatenate(sizes).astype(np.int64).tobytes(),
        words.tobytes(),
        _to_planes(tokens.astype(np.uint32)),
        hot.tolist(),
        int(counts.sum()),
    )


def word_blocks(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, held_out)`` as blocks of word numbers; every text ends with ``END``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def flush() -> pa.RecordBatch:
            kinds = [pa.string(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
            names = [c.split()[0] for c in BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(_merged(parts), kinds)], names)

        for batch in batches:
            ids, held = batch["doc_id"].to_pylist(), batch["held_out"].to_numpy(zero_copy_only=False)
            for first, hashes, offsets in hashed_words(batch["text"]):
                last = first + len(offsets) - 1
                parts.append((ids[first:last], held[first:last], np.diff(offsets) + 1, np.insert(hashes, offsets[1:], END)))
                size += len(hashes) + last - first
                if size >= BLOCK_TOKENS:
                    yield flush()
                    parts, size = [], 0
                    release_memory()
        if parts:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "held_out").mapInArrow(build, BLOCK)


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _numbers(value: bytes | pa.BinaryScalar, kind) -> np.ndarray:
    """Numbers kept as bytes; those of an Arrow value are not copied."""
    return np.frombuffer(value.as_buffer() if isinstance(value, pa.BinaryScalar) else value, kind)


def _to_planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all next ones, and so on: bytes that are zero in most values then compress to nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(value: pa.BinaryScalar, kind=np.uint32) -> np.ndarray:
    return _numbers(value, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _previous(tokens: np.ndarray, end: int) -> np.ndarray:
    """The token before each token; the end of the text before stands in front of the first."""
    before = np.empty_like(tokens)
    before[:1], before[1:] = end, tokens[:-1]
    return before


def _pairs(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The bigram that each token of a block ends, as two word numbers in one value."""
    pairs = _previous(tokens, int(np.searchsorted(words, END))).astype(np.uint64)
    pairs <<= np.uint64(32)
    pairs |= tokens
    return pairs


def _distinct(pairs: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for these, sorting is faster than ``np.unique``."""
    pairs = np.sort(pairs)
    return pairs[np.r_[True, pairs[1:] != pairs[:-1]]]


def _split(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)


def _ranges(words: np.ndarray, context: np.ndarray, word: np.ndarray, ranges: int, hot: np.ndarray) -> np.ndarray:
    """The range of each bigram: that of its first word, or one of its own if that word is hot."""
    part = _range_of(words, ranges).astype(np.int32)[context]
    split = np.flatnonzero(np.isin(words, hot)[context])
    part[split] = _range_of(mix(words[context[split]] + mix(words[word[split]])), ranges)
    return part


def _bigrams(blocks: DataFrame, ranges: int, hot: np.ndarray) -> DataFrame:
    """Distinct bigrams of each block with their counts in its training texts, packed by range."""

    def deal(batches):
        for batch in batches:
            for i in range(len(batch)):
                # One block at a time, so that only its arrays are in memory.
                row = {name: batch[name][i] for name in batch.schema.names}
                words, tokens = _numbers(row["words"], np.uint64), _from_planes(row["tokens"])
                learn = np.repeat(_numbers(row["held_out"], np.uint8) == 0, _numbers(row["sizes"], np.int64))
                pairs = _pairs(words, tokens)
                learned, times = np.unique(pairs[learn], return_counts=True)
                pairs = _distinct(pairs)
                counts = np.zeros(len(pairs), dtype=np.uint32)
                counts[np.searchsorted(pairs, learned)] = times
                context, word = _split(pairs)
                part = _ranges(words, context, word, ranges, hot)
                order = np.argsort(part.astype(np.uint16) if ranges < 1 << 16 else part, kind="stable")
                context, word, part = words[context], words[word], part[order]
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
                spans = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                # Within a range the pairs are still sorted by context, so each context is sent once.
                columns = [[], [], [], []]
                for span in spans:
                    first = np.flatnonzero(np.r_[True, context[span][1:] != context[span][:-1]])
                    columns[0].append(context[span][first].tobytes())
                    columns[1].append(np.diff(np.r_[first, len(span)]).astype(np.uint32).tobytes())
                    columns[2].append((word[span] >> np.uint64(32)).astype(np.uint32).tobytes())
                    columns[3].append(counts[span].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"].as_py()] * len(spans), pa.string()),
                        pa.array(part[cuts[:-1]].astype(np.int32)),
                        *(pa.array(c, pa.binary()) for c in columns),
                    ],
                    ["block", "range", "contexts", "runs", "next", "counts"],
                )
                release_memory()

    return blocks.select("block", "words", "tokens", "held_out", "sizes").mapInArrow(
        deal, "block string, range int, contexts binary, runs binary, next binary, counts binary"
    )


def _bits(context: np.ndarray, following: np.ndarray, level: int, size: int | np.ndarray) -> np.ndarray:
    """Bit numbers of ``(bigram, level)`` in a filter part of ``size`` bits, one row per probe."""
    one = mix(context + following * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level))
    two = mix(one) | np.uint64(1)
    return (one + np.arange(PROBES, dtype=np.uint64)[:, None] * two) % np.asarray(size, dtype=np.uint64)


def _filter(context: np.ndarray, following: np.ndarray, levels: np.ndarray, bits_per_entry: int) -> np.ndarray:
    """A filter part that holds each bigram with levels 1 to its own, eight bits to a byte."""
    size = 8 * max(1, math.ceil(int(levels.sum()) * bits_per_entry / 8))
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at = np.flatnonzero(levels >= level)
        for low in range(0, len(at), SLICE):
            some = at[low : low + SLICE]
            bits[_bits(context[some], following[some], level, size)] = True
    return np.packbits(bits, bitorder="little")


def _looked_up(
    joined: np.ndarray, sizes: np.ndarray, part: np.ndarray, context: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """The highest level of each bigram in its filter part, 0 for bigrams that it lacks.

    ``joined`` has the bytes of all parts, one after the other, and ``sizes`` their bits.
    """
    starts = np.cumsum(sizes) - sizes
    found = np.zeros(len(context), dtype=np.uint8)
    for low in range(0, len(context), SLICE):
        left, level = np.arange(low, min(low + SLICE, len(context))), 0
        while len(left):
            level += 1
            at = _bits(context[left], following[left], level, sizes[part[left]]) + starts[part[left]]
            left = left[((joined[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)]
            found[left] = level
    return found


LEARNED = (
    "block string, range int, seen binary, mass binary, filter binary, "
    "hot_words array<long>, hot_seen array<long>, hot_mass array<double>, n_tokens long, n_words long"
)


def _learned(hot: np.ndarray):
    """Count the words and bigrams of a range and build its part of the filter.

    Each block gets the training counts and backoff masses of its words, in the
    order in which it sent them.  One more row, without a block, has the filter
    part, the range's totals and its share of the hot words.
    """

    def learn(table: pa.Table) -> pa.Table:
        sent = table["contexts"].to_pylist()
        contexts, runs, following, counts = (
            _numbers(b"".join(values), kind)
            for values, kind in (
                (sent, np.uint64),
                *((table[c].to_pylist(), np.uint32) for c in ("runs", "next", "counts")),
            )
        )
        word_cuts = np.cumsum([len(c) // 8 for c in sent])[:-1]
        words, which = np.unique(contexts, return_inverse=True)
        pairs, asked = np.unique(np.repeat(which, runs).astype(np.uint64) << np.uint64(32) | following, return_inverse=True)
        total = np.bincount(asked, weights=counts).astype(np.int64)
        context, following = (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF)
        seen = np.bincount(context, weights=total, minlength=len(words)).astype(np.int64)
        kept = total > 0
        levels = 1 + np.floor(np.log2(total[kept])).astype(np.int64)
        mass = np.bincount(context[kept], weights=2.0 ** (levels - 1) - DISCOUNT, minlength=len(words))
        bits = _filter(words[context[kept]], following[kept], levels, BITS_PER_ENTRY)
        split = np.isin(words, hot)
        own = [w[~split[w]] for w in np.split(which, word_cuts)]
        none = [None] * len(own)
        columns = [
            [*table["block"].to_pylist(), None],
            [*table["range"].to_pylist(), table["range"][0].as_py()],
            [*(_to_planes(seen[w]) for w in own), None],
            [*(_to_planes(mass[w]) for w in own), None],
            [*none, bits.tobytes()],
            [*none, words[split].view(np.int64).tolist()],
            [*none, seen[split].tolist()],
            [*none, mass[split].tolist()],
            [*none, int(seen.sum())],
            [*none, int((seen[~split] > 0).sum())],
        ]
        long, double = pa.int64(), pa.float64()
        kinds = [pa.string(), pa.int32(), *[pa.binary()] * 3, pa.list_(long), pa.list_(long), pa.list_(double), long, long]
        names = [c.split()[0] for c in LEARNED.split(", ")]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return learn


def _probed(blocks: DataFrame, learned: DataFrame, ranges: int, hot: np.ndarray, group: range) -> DataFrame:
    """Broadcast the filter parts of some ranges and look up every block's bigrams in them.

    Returns ``block, range, levels`` with the first range of the group, and the levels of
    the block's distinct bigrams that belong to the group, in their order.
    """
    held = learned.where(F.col("block").isNull() & F.col("range").between(group.start, group.stop - 1))
    held = held.select("range", "filter").toArrow()
    parts = {r.as_py(): _numbers(own, np.uint8) for r, own in zip(held["range"], held["filter"])}
    # A range without any bigram has eight empty bits.
    in_order = [parts.get(r, np.zeros(1, dtype=np.uint8)) for r in group]
    sizes = np.array([8 * len(own) for own in in_order], dtype=np.uint64)
    shared = blocks.sparkSession.sparkContext.broadcast(np.concatenate(in_order))
    del held, parts, in_order

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, tokens = _numbers(batch["words"][i], np.uint64), _from_planes(batch["tokens"][i])
                context, word = _split(_distinct(_pairs(words, tokens)))
                part = _ranges(words, context, word, ranges, hot) - group.start
                own = np.flatnonzero((part >= 0) & (part < len(group)))
                levels = _looked_up(shared.value, sizes, part[own], words[context[own]], words[word[own]] >> np.uint64(32))
                columns = [pa.array([batch["block"][i].as_py()]), pa.array([group.start], pa.int32()), pa.array([levels.tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "range", "levels"])
                release_memory()

    with _one_row_batches(blocks.sparkSession):
        levels = blocks.select("block", "words", "tokens").mapInArrow(probe, "block string, range int, levels binary")
        found = stored(levels, "bigram-levels")
    shared.unpersist()
    return found


def _filter_groups(sizes: dict[int, int], ranges: int) -> list[range]:
    """Consecutive ranges whose filter parts have at most ``FILTER_BYTES`` together, or a single range."""
    groups, start, held = [], 0, 0
    for r in range(ranges):
        size = sizes.get(r, 1)
        if r > start and held + size > FILTER_BYTES:
            groups.append(range(start, r))
            start, held = r, 0
        held += size
    return [*groups, range(start, ranges)]


SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text, held_out)`` with a model of the rows not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, both scores as log10 probabilities.  ``base_score`` uses smoothed
    word frequencies alone.  A null text counts as empty; it has one token,
    the end.  Rows that repeat a ``doc_id`` or have none are scored one by
    one.  An empty table gives an empty result.
    """
    blocks = stored(word_blocks(docs), "scoring-blocks")
    size = blocks.agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("blocks")).first()
    ranges = max(1, math.ceil((size["tokens"] or 0) / TOKENS_PER_RANGE))
    # There can be no more than 1 / (HOT_SHARE * HOT_BLOCKS) of these words.
    often = blocks.select(F.explode("hot").alias("word")).groupBy("word").count().where(F.col("count") >= HOT_BLOCKS * size["blocks"])
    hot = np.sort(np.array([r["word"] for r in often.collect()], dtype=np.int64).view(np.uint64))
    with _one_row_batches(docs.sparkSession):
        learned = stored(_bigrams(blocks, ranges, hot).groupBy("range").applyInArrow(_learned(hot), LEARNED), "scoring-model")
    parts = learned.where("block IS NULL")
    groups = _filter_groups(dict(parts.select("range", F.octet_length("filter")).collect()), ranges)
    levels_found = reduce(DataFrame.unionByName, [_probed(blocks, learned, ranges, hot, group) for group in groups])
    hot_seen, hot_mass = np.zeros(len(hot), dtype=np.int64), np.zeros(len(hot))
    shares = parts.select(F.inline(F.arrays_zip("hot_words", "hot_seen", "hot_mass")))
    for word, seen, mass in shares.groupBy("hot_words").agg(F.sum("hot_seen"), F.sum("hot_mass")).collect():
        at = np.searchsorted(hot, np.int64(word).view(np.uint64))
        hot_seen[at], hot_mass[at] = seen, mass
    totals = parts.agg(F.sum("n_tokens").alias("tokens"), F.sum("n_words").alias("words")).first()
    train_tokens = totals["tokens"] or 0
    n_words = (totals["words"] or 0) + int((hot_seen > 0).sum())

    def score(blocks_: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: blocks_[c][0] for c in ("doc_ids", "held_out", "sizes", "words", "tokens")}
        words, tokens = _numbers(row["words"], np.uint64), _from_planes(row["tokens"])
        answers = answers.sort_by("range")
        probed, answers = answers.filter(pc.is_valid(answers["levels"])), answers.filter(pc.is_valid(answers["seen"]))
        seen, mass = np.zeros(len(words), dtype=np.int64), np.zeros(len(words))
        # Every word stands before another or an end, so the ranges' answers cover all words but the hot ones.
        own = ~np.isin(words, hot)
        seen[own] = np.concatenate([_from_planes(part, np.int64) for part in answers["seen"]])
        mass[own] = np.concatenate([_from_planes(part, np.float64) for part in answers["mass"]])
        at = np.searchsorted(hot, words[~own])
        seen[~own], mass[~own] = hot_seen[at], hot_mass[at]
        frequency = (seen + SMOOTHING) / (train_tokens + SMOOTHING * (n_words + 1))
        # A word never met as a context leaves everything to the frequencies.
        rest = 1 - mass / np.maximum(seen, 1)
        lengths = _numbers(row["sizes"], np.int64)
        pairs = _pairs(words, tokens)
        distinct = _distinct(pairs)
        context, word = _split(distinct)
        part = _ranges(words, context, word, ranges, hot)
        levels = np.empty(len(context), dtype=np.uint8)
        for group, found in zip(groups, probed["levels"]):
            levels[(part >= group.start) & (part < group.stop)] = _numbers(found, np.uint8)
        share = np.where(levels > 0, 2.0**levels / 2 - DISCOUNT, 0) / np.maximum(seen[context], 1)
        likelihood = np.log10(np.minimum(share * (seen[context] > 0) + rest[context] * frequency[word], 1))
        scores = np.empty(len(tokens))
        for low in range(0, len(tokens), SLICE):
            scores[low : low + SLICE] = likelihood[np.searchsorted(distinct, pairs[low : low + SLICE])]
        begin = np.cumsum(lengths) - lengths
        return pa.table(
            {
                "doc_id": row["doc_ids"].values,
                "held_out": pa.array(_numbers(row["held_out"], np.uint8) > 0),
                "n_tokens": lengths,
                "n_known": np.add.reduceat((seen[tokens] > 0).astype(np.int64), begin),
                "base_score": np.add.reduceat(np.log10(frequency)[tokens], begin),
                "score": np.add.reduceat(scores, begin),
            }
        )

    texts = blocks.select("block", "doc_ids", "held_out", "sizes", "words", "tokens")
    answers = learned.where("block IS NOT NULL").select("block", "range", "seen", "mass")
    answers = answers.unionByName(levels_found, allowMissingColumns=True)
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORED)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them."""
    docs = corpus_table(spark, base_dir, "documents")
    return score_documents(docs.select("doc_id", "text", in_fold("doc_id", 10, 0).alias("held_out")))

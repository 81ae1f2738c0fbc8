"""Quality rules learned as a decision list.

Every text gets a few counts, such as symbols, capitals and repeated words.
From labelled documents, sequential covering then learns an ordered list of
rules for poor texts.  A rule is a conjunction of thresholds on the counts'
shares: it is grown on two thirds of the rows by adding the condition with the
greatest information gain, pruned on the last third, and the rows it covers are
taken away before the next one is grown.  The list becomes one ordered Spark
conditional expression, which anybody can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import corpus_table, ship_package, stored
from spendcast.llm.words import flat_ranges, hash_spans, mix, text_buffers, text_slices, word_spans

# Length of the word windows whose repetition is counted.
WINDOW = 8
# Rows that the rules are learned from: the labelled ones whose ids have the smallest hashes.
SAMPLE_ROWS = 20_000
# Words below which a text is too short to keep, and the share of repeated words above which it goes.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_digits", "n_echoes")
# Counts that the rules look at, each as a share of another count.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _is("#*$%&|<>")
MARKS = _is("!\"'()+,-./:;=?@[\\]^_`{}~")
CAPITALS = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _is("0123456789")
# Every byte but those that continue a character.
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once; the first occurrence counts too."""
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    found = np.zeros(len(hashes), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _text_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of COUNTS per text; ``bounds`` are the texts' offsets in ``data``."""
    n = len(bounds) - 1
    starts, ends = word_spans(data, bounds)
    first = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(n), np.diff(first))

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[bounds])

    in_word = np.zeros(len(data), dtype=bool)
    in_word[flat_ranges(starts, ends - starts)] = True
    words = hash_spans(data, starts, ends, fold_case=False) if len(starts) else np.zeros(0, dtype=np.uint64)
    # Equal words, windows and lines of different texts must differ.
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= WINDOW:
        windows = np.zeros(len(words) - WINDOW + 1, dtype=np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(windows)]
        inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :])
        twice = inside[_repeats(mix(windows[inside]) + salt[owner[inside]])]
        np.add.at(repeated, twice, 1)
        np.add.at(repeated, twice + WINDOW, -1)
    repeated = np.cumsum(repeated[:-1]) > 0

    echoes = np.zeros(len(words), dtype=bool)
    echoes[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_owner = np.sort(np.concatenate([np.arange(n), np.searchsorted(bounds, breaks, side="right") - 1]))
    # A line ends before its break, or where its text ends.
    line_ends = np.r_[line_starts[1:], len(data)]
    broken = np.r_[line_owner[1:] == line_owner[:-1], False]
    line_ends = np.where(broken, line_ends - 1, bounds[line_owner + 1])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[filled], line_ends[filled], line_owner[filled]
    lines = np.bincount(line_owner, minlength=n)
    keys = hash_spans(data, line_starts, line_ends, fold_case=False) + salt[line_owner] if len(line_starts) else np.zeros(0, np.uint64)
    _, kept = np.unique(keys, return_index=True)
    distinct = np.bincount(line_owner[kept], minlength=n)

    return np.stack(
        [
            np.diff(first),
            per_text(FIRST_BYTES[data] & in_word),
            per_text(SYMBOLS[data]),
            lines - distinct,
            np.bincount(owner[repeated], minlength=n),
            lines,
            per_text(CAPITALS[data]),
            per_text(MARKS[data]),
            per_text(DIGITS[data]),
            np.bincount(owner[echoes], minlength=n),
        ],
        axis=1,
    )


def text_counts(text: Column) -> Column:
    """Struct of COUNTS for a text column, over its whole texts; a null text has none of anything."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        data, offsets = text_buffers(texts)
        out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
        for first, last in text_slices(offsets):
            out[first:last] = _text_counts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        return pa.StructArray.from_arrays([pa.array(column) for column in out.T.copy()], list(COUNTS))

    return count(text)


# ------------------------------------------------------------------ the decision list


@dataclass(frozen=True)
class Condition:
    share: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.share] > self.threshold if self.above else values[self.share] <= self.threshold

    def column(self) -> Column:
        part, whole = SHARES[self.share]
        share = F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
        return share > self.threshold if self.above else share <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules for poor texts, in order; a text that no rule covers is good."""

    rules: tuple[tuple[Condition, ...], ...]

    def first_rule(self) -> Column:
        """Number of the first rule that covers a row, from 1; null if none does."""
        verdict = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            covered = F.lit(True)
            for condition in rule:
                covered = covered & condition.column()
            verdict = F.when(covered, number).otherwise(verdict)
        return verdict


def _covered(rule: tuple[Condition, ...], values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), dtype=bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def _best_condition(values: dict[str, np.ndarray], poor: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the greatest information gain on the given rows."""
    p, n = poor.sum(), (~poor).sum()
    before = np.log2(p / (p + n))
    best, chosen = 0.0, None
    for share, column in values.items():
        order = np.argsort(column, kind="stable")
        own = column[order]
        cuts = np.flatnonzero(own[1:] > own[:-1])
        if not len(cuts):
            continue
        low_poor = np.cumsum(poor[order])[cuts]
        low = cuts + 1
        for above, hits, size in ((False, low_poor, low), (True, p - low_poor, len(own) - low)):
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - before)
            at = int(gain.argmax())
            if gain[at] > best + 1e-9:
                best = gain[at]
                chosen = Condition(share, above, float((own[cuts[at]] + own[cuts[at] + 1]) / 2))
    return best, chosen


def _grow_rule(values: dict[str, np.ndarray], poor: np.ndarray, max_conditions: int) -> tuple[Condition, ...]:
    rule: tuple[Condition, ...] = ()
    rows = np.ones(len(poor), dtype=bool)
    while len(rule) < max_conditions and poor[rows].any() and not poor[rows].all():
        _, condition = _best_condition({k: v[rows] for k, v in values.items()}, poor[rows])
        if condition is None:
            break
        rule += (condition,)
        rows &= condition.holds(values)
    return rule


def _worth(rule: tuple[Condition, ...], values: dict[str, np.ndarray], poor: np.ndarray) -> float:
    covered = _covered(rule, values)
    hits = (covered & poor).sum()
    return (2 * hits - covered.sum()) / covered.sum() if covered.any() else -1.0


def learn_rules(
    values: dict[str, np.ndarray],
    poor: np.ndarray,
    min_precision: float = 0.95,
    min_rows: int = 5,
    max_conditions: int = 4,
    max_rules: int = 16,
) -> DecisionList:
    """Sequential covering of the poor rows.

    A rule is only taken if at least ``min_precision`` of all rows that it covers,
    and at least ``min_rows``, are poor; the first rule that fails ends the list.
    """
    rules: list[tuple[Condition, ...]] = []
    to_prune = np.arange(len(poor)) % 3 == 2
    while len(rules) < max_rules and poor.sum() >= min_rows:
        grow = {k: v[~to_prune] for k, v in values.items()}
        prune = {k: v[to_prune] for k, v in values.items()}
        if not poor[~to_prune].any():
            break
        rule = _grow_rule(grow, poor[~to_prune], max_conditions)
        # Drop last conditions as long as the rule gets no worse on rows that it was not grown on.
        choices = [rule[:k] for k in range(1, len(rule) + 1)]
        if not choices:
            break
        rule = max(choices, key=lambda r: (_worth(r, prune, poor[to_prune]), -len(r)))
        covered = _covered(rule, values)
        hits = (covered & poor).sum()
        if hits < min_rows or hits < min_precision * covered.sum():
            break
        rules.append(rule)
        values, poor, to_prune = {k: v[~covered] for k, v in values.items()}, poor[~covered], to_prune[~covered]
    return DecisionList(tuple(rules))


def fit_rules(counted: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DecisionList:
    """Learn from ``counted`` rows with a ``quality`` label; 0 is poor.

    The rules come from at most ``sample_rows`` labelled rows, those whose ids
    have the smallest hashes.  Rows that fail the fixed rules are left out.
    """
    place = F.xxhash64("doc_id")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (
        counted.where(~base_failed())
        .join(known, "doc_id")
        .orderBy(place, "doc_id", *COUNTS)
        .limit(sample_rows)
        .select("quality", *COUNTS)
        .toArrow()
    )
    counts = {name: rows[name].to_numpy().astype(np.float64) for name in COUNTS}
    values = {k: np.where(counts[b] > 0, counts[a] / np.maximum(counts[b], 1), 0.0) for k, (a, b) in SHARES.items()}
    return learn_rules(values, rows["quality"].to_numpy() == 0)


def base_failed() -> Column:
    """Whether a text is too short or repeats too much of itself, whatever was learned."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict of every row of ``docs(doc_id, text)``, learned from ``labels(doc_id, quality)``.

    Returns ``doc_id``, the COUNTS, ``base_failed``, ``kept`` and ``rule`` (number of the
    learned rule that rejects the text, or null).  A null text counts as
    empty and fails.  Without labels of both kinds nothing is learned, and all
    texts that pass the fixed rules are kept.  Rows that repeat an id are judged
    one by one; a document with several labels counts as poor if one says so.
    """
    ship_package(docs.sparkSession)
    counted = docs.select("doc_id", text_counts(F.col("text").cast("string")).alias("counts")).select("doc_id", "counts.*")
    counted = stored(counted, "text-counts")
    rule = fit_rules(counted, labels, sample_rows).first_rule()
    return counted.withColumn("base_failed", base_failed()).withColumn("rule", F.when(~F.col("base_failed"), rule)).select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict of every document, learned from the labelled ones."""
    return judge(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))

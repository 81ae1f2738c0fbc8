"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit, a binary classifier
over letter n-grams tells the languages whose codeword has a one from the
others.  A text's language is the one whose codeword agrees best with all
classifiers at once, each bit weighted by the loss of its margin, so a single
wrong bit does not decide.  If two codewords fit about equally well, the text
is flagged as ambiguous.

The classifiers are naive Bayes log-odds, so training is one pass that counts
n-grams per language over all labelled documents; what reaches the driver is
one count per language and n-gram bucket, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.tables import corpus_table
from spendcast.llm.words import mix, text_buffers, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 16
# Up to this many languages, the code has one bit for every way to split them in two.
MAX_EXHAUSTIVE = 5


def _letter_table() -> np.ndarray:
    """Lower-cased letters and all bytes of non-ASCII characters; anything else is a space."""
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.where(((lower >= 97) & (lower <= 122)) | (lower >= 128), lower, 32).astype(np.uint32)


LETTERS = _letter_table()


def gram_buckets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bucket of the three-byte n-gram that starts at each byte; 0 where none does.

    N-grams neither cross the rows' ``bounds`` nor start with two spaces.
    """
    grams = np.zeros(len(data), dtype=np.uint32)
    if len(data) < 3:
        return grams
    b = LETTERS[data]
    packed = b[:-2] | (b[1:-1] << np.uint32(8)) | (b[2:] << np.uint32(16))
    spread = (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)
    grams[:-2] = np.where((b[:-2] == 32) & (b[1:-1] == 32), 0, np.maximum(spread, 1))
    for back in (1, 2):
        ends = bounds[1:] - back
        grams[ends[ends >= 0]] = 0
    return grams


def codewords(n: int) -> np.ndarray:
    """Rows of +1 and -1, one per language, that differ in many places.

    Few languages get every split into two camps; more get pseudo-random
    splits, 12 for each doubling of their number.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= MAX_EXHAUSTIVE:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    bits = 12 * int(np.ceil(np.log2(n)))
    ranks = mix(np.arange(n * bits, dtype=np.uint64) + np.uint64(1)).reshape(n, bits).argsort(axis=0).argsort(axis=0)
    return np.where(ranks < n // 2, 1.0, -1.0)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords and the log-odds of every n-gram for every bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    # Margins of texts with few n-grams shrink towards zero, as if this many neutral ones were added.
    prior_grams: float = 10.0
    # Steepness of the loss in the mean log-odds.
    scale: float = 8.0
    # Below this probability of the best language, the text is ambiguous.
    clear: float = 0.6

    def decode(self, sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language index and its probability, from each text's summed log-odds."""
        margins = self.scale * sums / (counts + self.prior_grams)[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]).sum(axis=2)
        fit = np.exp(losses.min(axis=1, keepdims=True) - losses)
        best = losses.argmin(axis=1)
        return best, fit[np.arange(len(best)), best] / fit.sum(axis=1)

    def predict(self, texts: Column) -> Column:
        """Struct ``lang_pred, score, ambiguous`` for a text column, over its whole texts.

        Null texts and texts without a letter get ``und``, score 0 and are
        ambiguous.  So does every text if no language was learned.
        """

        @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
        def identify(column: pa.Array, has_letter: pa.Array) -> pa.Array:
            data, offsets = text_buffers(column)
            sums = np.zeros((len(column), self.codes.shape[1]))
            counts = np.zeros(len(column))
            for first, last in text_slices(offsets):
                bounds = offsets[first : last + 1] - offsets[first]
                grams = gram_buckets(data[offsets[first] : offsets[last]], bounds)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    at = bounds[filled]
                    sums[first + filled] = np.add.reduceat(self.weights[grams], at, axis=0)
                    counts[first + filled] = np.add.reduceat((grams > 0).astype(np.int64), at)
            known = has_letter.fill_null(False).to_numpy(zero_copy_only=False) & bool(self.languages)
            best, score = np.zeros(len(column), int), np.zeros(len(column))
            if known.any():
                best[known], score[known] = self.decode(sums[known], counts[known])
            names = np.array([*self.languages, UNKNOWN], dtype=object)[np.where(known, best, -1)]
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(score), pa.array(score < self.clear)],
                ["lang_pred", "score", "ambiguous"],
            )

        return identify(texts, texts.rlike(r"\p{L}"))


def fit(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``labelled(text, lang)`` that have both values."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            data, offsets = text_buffers(batch["text"])
            for first, last in text_slices(offsets):
                bounds = offsets[first : last + 1] - offsets[first]
                grams = gram_buckets(data[offsets[first] : offsets[last]], bounds)
                owner = np.repeat(codes[first:last], np.diff(bounds))
                found = np.bincount(owner * BUCKETS + grams, minlength=len(names) * BUCKETS)
                for name, counts in zip(names, found.reshape(-1, BUCKETS)):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                ["lang", "gram", "n"],
            )

    counted = (
        labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(counted["lang"].to_pylist()))
    counts = np.zeros((len(languages), BUCKETS))
    row = np.searchsorted(np.array(languages, dtype=object), counted["lang"].to_numpy()) if languages else []
    counts[row, counted["gram"].to_numpy()] = counted["n"].to_numpy()
    counts[:, 0] = 0
    codes = codewords(len(languages))
    # Every language weighs the same in its camp, however many documents it has.
    share = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    one, zero = (codes > 0).T @ share, (codes < 0).T @ share
    camp_sizes = (codes > 0).sum(axis=0)[:, None], (codes < 0).sum(axis=0)[:, None]
    weights = (np.log(one / camp_sizes[0]) - np.log(zero / camp_sizes[1])).T.astype(np.float32)
    weights[0] = 0
    return LanguageModel(tuple(languages), codes, np.ascontiguousarray(weights))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id's text falls in ``fold``; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every row of ``docs(doc_id, text, lang)``, learned from two thirds of them.

    Documents in the held-out third never train the model.  Returns ``doc_id,
    held_out, lang_pred, score, ambiguous``, one row per input row.
    """
    held_out = in_fold("doc_id", 3, 1)
    model = fit(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.predict(F.col("text").cast("string")).alias("language")
    ).select("doc_id", "held_out", "language.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out documents marked."""
    return identify_languages(corpus_table(spark, base_dir, "documents"))

import math
import re
from collections import Counter

import numpy as np
import pytest

from spendcast.llm import ngram_scoring
from spendcast.llm.ngram_scoring import score_documents

DISCOUNT = 0.75


def expected(rows):
    """The model with exact sets in place of the filter."""
    tokens = {}
    for doc_id, text, _ in rows:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        tokens[doc_id] = [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]
    train = [tokens[i] for i, _, held in rows if not held]
    words = Counter(t for ts in train for t in ts)
    pairs = Counter(p for ts in train for p in zip([None, *ts], ts))
    stored = {p: 2 ** int(math.log2(n)) - DISCOUNT for p, n in pairs.items()}
    mass = Counter()
    for (before, _), n in stored.items():
        mass[before] += n
    total = sum(words.values())

    def frequency(w):
        return (words[w] + 0.1) / (total + 0.1 * (len(words) + 1))

    def likelihood(v, w):
        if not words[v]:
            return frequency(w)
        return stored.get((v, w), 0) / words[v] + (1 - mass[v] / words[v]) * frequency(w)

    return {
        i: (
            len(ts), sum(words[t] > 0 for t in ts), total,
            sum(math.log10(frequency(t)) for t in ts),
            sum(math.log10(likelihood(v, w)) for v, w in zip([None, *ts], ts)),
        )
        for i, ts in tokens.items()
    }


@pytest.mark.parametrize("tokens_per_range,block_tokens", [(1 << 21, 1 << 21), (300, 500)])
def test_scores_equal_those_of_the_exact_model(spark, monkeypatch, tokens_per_range, block_tokens):
    monkeypatch.setattr(ngram_scoring, "TOKENS_PER_RANGE", tokens_per_range)
    monkeypatch.setattr(ngram_scoring, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(ngram_scoring, "BITS_PER_ENTRY", 60)
    # Small ranges also come in several broadcast groups.
    monkeypatch.setattr(ngram_scoring, "FILTER_BYTES", tokens_per_range * 20)
    rng = np.random.default_rng(8)
    words = [f"W{int(i)}" for i in rng.zipf(1.5, 4000) % 300]
    rows = [(i, " ".join(words[i * 20 : i * 20 + 20]), i % 10 == 3) for i in range(200)]
    rows += [(900, None, False), (901, "", True), (902, " \t", False), (903, "only unseen words", True), (904, "the same " * 3000, False)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, held_out boolean, block int").repartition(4)
    got = {r["doc_id"]: r for r in score_documents(docs).collect()}
    want = expected(rows)
    assert set(got) == set(want)
    for i, (n_tokens, n_known, total, base, score) in want.items():
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n_tokens, n_known, total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] == pytest.approx(score, abs=0.5 if n_tokens < 100 else 5)
    exact = sum(abs(got[i]["score"] - want[i][4]) < 1e-6 for i in want)
    assert exact > 0.95 * len(want)


def test_a_bigram_seen_once_beats_an_unseen_one(spark):
    rows = [(1, "a b", False), (2, "c d", False), (3, "a b", True), (4, "a d", True)]
    got = {r["doc_id"]: r["score"] for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[3] > got[4]
    assert got == pytest.approx({i: want[4] for i, want in expected(rows).items()})


def test_no_bigram_is_left_out_for_lack_of_room(spark, monkeypatch):
    # A million ranges with large entries: the filter has to grow with them.
    monkeypatch.setattr(ngram_scoring, "TOKENS_PER_RANGE", 1 / (1 << 14))
    monkeypatch.setattr(ngram_scoring, "BITS_PER_ENTRY", 2000)
    rows = [(1, "a b c " * 20, False), (2, "a b", True), (3, "b a", True)]
    got = {r["doc_id"]: r["score"] for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got == pytest.approx({i: want[4] for i, want in expected(rows).items()})


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", False)] * 3 + [(None, "a b", True)], "doc_id long, text string, held_out boolean")
    got = score_documents(docs).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0, 1, 1, 1]
    assert len({round(r["score"], 9) for r in got}) == 1
    assert score_documents(docs.limit(0)).count() == 0

import re
from collections import Counter

import numpy as np

from spendcast.llm.quality_rules import SHARES, judge, learn_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """The same counts, computed word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def made_up_texts(rng):
    """Invented texts with repeated lines and windows, odd spaces and characters of every length."""
    vocabulary = ["a", "b", "é", "日本", "😀x", "#", "A<b>", "w%", "the", "x y", "\x1f"]
    gaps = [" ", "  ", "\t", "\n", "\n\n", " \n", "\r\n", "\x0b"]
    for _ in range(300):
        some = rng.choice(vocabulary, rng.integers(1, 6))
        yield "".join(rng.choice(some) + rng.choice(gaps, p=[0.6, 0.05, 0.05, 0.1, 0.05, 0.05, 0.05, 0.05]) for _ in range(rng.integers(0, 60)))


def test_counts_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " ", "\n", "one", "\nsame\nsame", "same\nsame \nsame", "w " * 9, "long" * 30000, "x y " * 200000, *made_up_texts(rng)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in judge(docs, labels).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        counts = plain_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts, text
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        # Nothing is learned without labels.
        assert r["kept"] == (not r["base_failed"])


def test_rules_find_the_poor_texts(spark):
    # Made-up texts: poor ones have symbols on a third of their words or shout.
    rng = np.random.default_rng(7)

    def text(kind):
        words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) for _ in range(60)]
        if kind == 1:
            words = [w + "#" if i % 3 == 0 else w for i, w in enumerate(words)]
        if kind == 2:
            words = [w.upper() for w in words]
        return " ".join(words)

    kinds = [int(k) for k in rng.choice(3, 900, p=[0.8, 0.1, 0.1])]
    docs = spark.createDataFrame([(i, text(k)) for i, k in enumerate(kinds)] + [(5, text(1))], "doc_id long, text string")
    labels = [(i, int(k == 0)) for i, k in enumerate(kinds) if i % 2] + [(1, None), (None, 0), (10_000, 0)]
    got = judge(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == 901
    held_out = [r for r in got if r["doc_id"] % 2 == 0]
    assert sum(r["kept"] == (kinds[r["doc_id"]] == 0) for r in held_out) >= 0.99 * len(held_out)
    assert all((r["rule"] is None) == r["kept"] for r in got)


def test_noise_gives_no_rules():
    rng = np.random.default_rng(9)
    values = {name: rng.random(600) for name in SHARES}
    assert learn_rules(values, rng.random(600) < 0.3).rules == ()
    assert learn_rules(values, np.zeros(600, dtype=bool)).rules == ()
    none = {name: np.zeros(0) for name in SHARES}
    assert learn_rules(none, np.zeros(0, dtype=bool)).rules == ()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0

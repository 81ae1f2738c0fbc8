import random
import re

import pytest

from spendcast.llm import jaccard_join
from spendcast.llm.jaccard_join import near_duplicates


def brute_force(rows, width, percent):
    """Compare every pair of documents and follow the links."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        grams = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = grams or ({tuple(words)} if words else set())
    label = {d: d for d in sets}
    changed = True
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return {d: (len(sets[d]), label[d]) for d in sets}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("width,percent,block_sets", [(3, 90, 4096), (5, 80, 4096), (3, 90, 5)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, width, percent, block_sets):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(jaccard_join, "HASHES_PER_RANGE", 100 * block_sets)
    rng = random.Random(7)
    passage = [f"shared{i}" for i in range(40)]
    texts = [None, "", " \t\n", "one", "One", "two words", "two  words", "a b c", "A b\tc", "a b c d"]
    for length in (8, 12, 14, 25, 60, 200):
        for _ in range(4):
            base = [f"w{rng.randrange(400)}" for _ in range(length)]
            texts.append(" ".join(base))
            texts += [" ".join(edited(rng, base, rng.randrange(1 + length // 20))) for _ in range(4)]
            texts += [" ".join(base[: -rng.randrange(1, 3)]), " ".join(base + ["tail"])]
            texts.append(" ".join(base + passage))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, width, percent).collect()}
    want = brute_force(rows, width, percent)
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows)


def test_rows_without_id_repeated_ids_and_clashing_columns(spark):
    rows = [(None, "a b c d", 1, "x"), (5, "a b c d", 2, "x"), (5, "q r s t u", 3, None), (7, "a b c d", 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int, component_id string")
    got = sorted(((r["doc_id"] or -1, r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, 3, 90).collect()))
    assert got == [(-1, 2, None), (5, 2, 5), (5, 3, 5), (7, 2, 5)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    result = near_duplicates(docs)
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert result.count() == 0

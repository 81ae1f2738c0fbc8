import math
from collections import Counter, defaultdict

import pytest

from spendcast.llm.mixing import mix_documents, solve_mixture, tempered

SIZES = {"large": 600, "middle": 200, "small": 40, None: 20}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (f"{source}-{i}", source, " ".join(["word"] * (1 + i % 9)), i) for source, n in SIZES.items() for i in range(n)
    ]
    return spark.createDataFrame(rows, "doc_id string, source string, text string, epochs int").repartition(6)


def words(rows):
    return Counter({s: sum(len(r["text"].split()) for r in rows if r["source"] == s) for s in SIZES})


def test_exponent_meets_entropy_and_repeat_limit():
    tokens = {"a": 9000, "b": 900, "c": 100}
    assert solve_mixture(tokens, 10000, entropy=0.8).entropy == pytest.approx(0.8, abs=1e-9)
    mixture = solve_mixture(tokens, 10000, max_repeats=3)
    assert max(w * 10000 / tokens[s] for s, w in mixture.weights.items()) == pytest.approx(3)
    assert solve_mixture(tokens, 10000, max_repeats=1000).exponent == 0
    assert solve_mixture(tokens, 10000, entropy=9).exponent == 0 or math.isclose(
        solve_mixture(tokens, 10000, entropy=9).exponent, 1
    )
    assert tempered({"a": 3, "b": 0}, 0.5).weights == {"a": 1.0}


def test_every_document_is_read_and_small_sources_repeat(docs):
    rows = mix_documents(docs, max_repeats=3).collect()
    epochs = defaultdict(set)
    for r in rows:
        assert r["epoch"] not in epochs[r["doc_id"]]
        epochs[r["doc_id"]].add(r["epoch"])
    assert len(epochs) == sum(SIZES.values())
    assert all(e == set(range(len(e))) for e in epochs.values())
    own, read = words(docs.collect()), words(rows)
    repeats = {s: read[s] / own[s] for s in SIZES}
    assert repeats["large"] == pytest.approx(1, abs=0.02)
    assert repeats[None] == pytest.approx(3, abs=0.1)
    assert repeats["large"] < repeats["middle"] < repeats["small"] < repeats[None] + 0.01


def test_budget_is_met_within_a_document_per_source(docs):
    own = words(docs.collect())
    rows = mix_documents(docs, max_repeats=2, budget=1500).collect()
    weights = solve_mixture(dict(own), 1500, max_repeats=2).weights
    for source, n in words(rows).items():
        assert 0 <= n - round(weights[source] * 1500) < 9
    again = mix_documents(docs.repartition(3), max_repeats=2, budget=1500).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", "x y"), (1, "a", "x y"), (None, "a", "z"), (2, "b", ""), (3, None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = Counter((r["doc_id"], r["source"]) for r in mix_documents(docs, max_repeats=1).collect())
    assert got == {(1, "a"): 3, (None, "a"): 1, (3, None): 1, (2, "b"): 1}
    wordless = docs.where("doc_id = 2")
    assert [r["epoch"] for r in mix_documents(wordless).collect()] == [0]
    assert mix_documents(docs.limit(0)).count() == 0

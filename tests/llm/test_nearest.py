import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.llm import hamming_search, hash_forest
from spendcast.llm.hamming_search import nearest_codes
from spendcast.llm.hash_forest import nearest_vectors


def as_lists(rows, value):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r[value], r["id"]))
    return out


def test_codes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "BLOCK_CODES", 300)
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**63), 2**63, 300)
    flips = np.array([0, 1, 3, 1 << 40, -(2**63)])
    codes = np.r_[base, base[:200] ^ rng.choice(flips, 200), np.full(80, base[0]), [0, -1]]
    rows = [(int(i), int(c)) for i, c in enumerate(codes)] + [(5, int(codes[5])), (None, 7), (9000, None)]
    table = spark.createDataFrame(rows, "id long, code long").repartition(3)
    got = as_lists(nearest_codes(table, F.col("id") % 20 == 0, k=10).collect(), "distance")
    for q in range(0, len(codes), 20):
        apart = [((int(codes[q]) ^ int(c)) & (2**64 - 1)).bit_count() for c in codes]
        assert got.pop(q) == sorted((d, i) for i, d in enumerate(apart) if i != q)[:10]
    assert not got


def test_longer_vectors_are_not_cut_to_a_code(spark):
    codes = spark.createDataFrame([([1.0] * 64,), ([-1.0] * 63 + [1.0],)], "v array<double>").select(hamming_search.sign_code("v"))
    assert [r[0] for r in codes.collect()] == [-1, 1]
    with pytest.raises(Exception, match="up to 64 components"):
        spark.createDataFrame([([1.0] * 65,)], "v array<double>").select(hamming_search.sign_code("v")).collect()


def brute_force(vectors, q, k):
    apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
    return sorted((d, i) for i, d in enumerate(apart) if i != q)[:k]


def test_vectors_recall_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "BLOCK_VECTORS", 900)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((2000, 24)).astype(np.float32).astype(float)
    vectors[1500:1600] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 24), (3000, None), (3100, [0.0] * 24), (3200, [float("nan")] + [1.0] * 23), (3300, []), (3400, [None] + [1.0] * 23)]
    table = spark.createDataFrame(rows + odd + [(3500, [1.0, 2.0])], "id long, vector array<float>")
    got = as_lists(nearest_vectors(table, F.col("id") % 100 == 0).collect(), "score")
    assert set(got) == set(range(0, 2000, 100))
    assert got[0] == [(0.0, i) for i in range(1500, 1510)]
    hits = 0
    for q, found in got.items():
        want = brute_force(vectors, q, 10)
        hits += len({i for _, i in want} & {i for _, i in found})
        assert all(d == np.sqrt(((vectors[i] - vectors[q]) ** 2).sum()) for d, i in found)
    assert hits >= 0.9 * 10 * len(got)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [-1.0, 0.0])], "id long, vector array<double>")
    assert as_lists(nearest_vectors(table, F.col("id") == 0).collect(), "score") == {0: [(2.0, 2), (5**0.5, 1)]}
    assert nearest_vectors(table.limit(0), F.col("id") == 0).count() == 0
    codes = table.select("id", F.lit(1).cast("long").alias("code"))
    assert as_lists(nearest_codes(codes, F.col("id") == 1).collect(), "distance") == {1: [(0, 0), (0, 2)]}
    assert nearest_codes(codes.limit(0), F.col("id") == 1).count() == 0

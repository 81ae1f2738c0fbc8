import hashlib

import pytest
from pyspark.sql import functions as F

from spendcast.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes):
    """Root of a list of nodes and the siblings of each, level by level, computed plainly."""
    siblings = [[] for _ in nodes]
    inside = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k, node in enumerate(run):
                for leaf_index in inside[i + k]:
                    siblings[leaf_index].append((k, [n for j, n in enumerate(run) if j != k]))
            above.append(h(*run))
            members.append(sum(inside[i : i + 2], []))
        nodes, inside = above, members
    return nodes[0], siblings


def expected(rows, tampered):
    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    trees = []
    for key in sorted(groups):
        own = sorted(groups[key], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, siblings), top in zip(trees, tops):
        for row, path in zip(own, siblings):
            node = leaf(tampered(row))
            for place, others in path + top:
                node = h(*others, node) if place else h(node, *others)
            proof = h(*[n for _, others in path + top for n in others])
            out.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("span", [2, 10])
def test_manifest_equals_a_plain_tree(spark, span):
    sizes = {"en": 37, "de": 9, None: 5, "ö": 1, "": 2}
    # Made-up documents with nulls, repeated ids and equal rows.
    rows = [
        (i * 3 % 101, None if i % 5 == 0 else f"s{i % 3}", lang, None if i % 4 == 0 else i, None if i % 7 == 0 else "é" * i, "x")
        for lang, n in sizes.items()
        for i in range(n)
    ] + [(None, None, None, None, None, None), (3, "s", "en", 1, "", "x"), (3, "s", "en", 1, "", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    altered = {"n_chars": F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = [tuple(r) for r in merkle.manifest(docs, altered, span=span).collect()]
    want = expected(rows, lambda r: (*r[:3], r[3] + 1, r[4]) if r[0] is not None and r[0] % 2 == 0 and r[3] is not None else r)
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r[6] for r in got} == {True, False}


def test_single_row_and_none(spark):
    docs = spark.createDataFrame([(7, "s", "en", 3, "abc", "x")], SCHEMA)
    (row,) = merkle.manifest(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == h("")
    assert merkle.manifest(docs.limit(0)).count() == 0

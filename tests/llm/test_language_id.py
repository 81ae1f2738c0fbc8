import numpy as np

from spendcast.llm.language_id import UNKNOWN, codewords, fit, identify_languages

# Made-up sentences in three invented spelling styles, so that the tests need no real corpus.
STYLES = {"aa": "thon wher inge", "bb": "schu unge kein", "cc": "ciño llaro quez"}


def rows(n):
    rng = np.random.default_rng(3)
    out = []
    for i in range(n):
        lang = sorted(STYLES)[i % 3]
        parts = STYLES[lang].split()
        out.append((i, " ".join("".join(rng.choice(parts, 2)) for _ in range(12)), lang))
    return out


def test_held_out_documents_are_recognised(spark):
    data = rows(150) + [(900, None, "aa"), (901, "", "bb"), (902, "12 + 3 = ?", "cc"), (903, "Thonwher " * 30000, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string").repartition(4)
    got = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert len(got) == len(data)
    held = [i for i, _, _ in data[:150] if got[i]["held_out"]]
    assert 30 < len(held) < 70
    assert all(got[i]["lang_pred"] == data[i][2] and not got[i]["ambiguous"] for i in held)
    for i in (900, 901, 902):
        assert (got[i]["lang_pred"], got[i]["score"]) == (UNKNOWN, 0.0)
    assert got[903]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_labels_of_held_out_documents_are_not_used(spark):
    data = rows(150)
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    first = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    changed = [(i, t, "zz" if first[i]["held_out"] else lang) for i, t, lang in data]
    again = identify_languages(spark.createDataFrame(changed, "doc_id long, text string, lang string"))
    assert {r["doc_id"]: r for r in again.collect()} == first


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None), (None, None, None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in identify_languages(docs).collect()] == [UNKNOWN, UNKNOWN]
    assert identify_languages(docs.limit(0)).count() == 0


def test_one_language_and_many(spark):
    one = fit(spark.createDataFrame([("thon wher", "aa")], "text string, lang string"))
    assert one.languages == ("aa",) and one.codes.shape == (1, 0)
    for n in (2, 3, 5, 6, 40):
        codes = codewords(n)
        apart = (codes[:, None] != codes[None]).sum(axis=2) + 99 * np.eye(n, dtype=int)
        assert apart.min() >= max(1, 2 ** (n - 2) if n <= 5 else codes.shape[1] // 5)
        assert (np.abs(codes.sum(axis=0)) < n).all()

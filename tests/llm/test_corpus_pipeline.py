from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def apply(spark, name, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    return dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")


def test_languages_that_cannot_be_told_go(spark):
    rows = [(i, "wherethon thinge other thing " * 3, "en", "a", 1) for i in range(20)]
    rows += [(i, "schunge keinen unger schule " * 3, "de", "a", 1) for i in range(20, 40)]
    rows += [(90, None, "en", "a", 1), (91, "12 34", "de", None, None), (92, "", None, "a", 0)]
    kept = apply(spark, "language identification", rows)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))


def test_one_of_each_group_stays(spark):
    base = [f"w{i}" for i in range(100)]
    near = " ".join(base[:98] + ["x", "y"])
    rows = [(5, " ".join(base), "en", "a", 1), (3, near, "en", "a", 1), (9, " ".join(base), None, None, None)]
    rows += [(7, "quite another text here", "en", "a", 1)] * 2 + [(8, None, "en", "a", 1), (None, near, "en", "a", 1)]
    kept = [r["doc_id"] for r in apply(spark, "near duplicates", rows).collect()]
    assert Counter(kept) == {3: 1, 7: 1, 8: 1, None: 1}


def test_repeated_ids_with_other_texts_stay(spark):
    # Made-up rows: id 4 has a copy of document 1 and a text of its own, id 2 the same text twice.
    words = [f"w{i}" for i in range(60)]
    copied, own, other = " ".join(words), " ".join(words[::-1]), " ".join(words[::7])
    rows = [(1, copied, "en", "a", 1), (4, copied, "en", "b", 1), (4, own, "en", "c", 1), (2, other, "en", "d", 1)]
    rows += [(2, other, "en", "d", 1), (None, own, "en", "e", 1)]
    kept = apply(spark, "near duplicates", rows)
    assert sorted((r["doc_id"] or 0, r["source"]) for r in kept.collect()) == [(0, "e"), (1, "a"), (2, "d"), (4, "c")]
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]


def test_empty_tables_pass_every_stage(spark):
    for name, _ in corpus_pipeline.STAGES:
        assert apply(spark, name, []).count() == 0


def test_every_document_is_mixed_in(spark):
    rows = [(i, "some words here", "en", "large" if i < 90 else "small", 1) for i in range(100)]
    read = Counter(r["doc_id"] for r in apply(spark, "source mixing", rows).collect())
    assert set(read) == set(range(100))
    assert sum(read[i] for i in range(90, 100)) > 15 and sum(read[i] for i in range(90)) <= 91


def test_whole_run(spark, sf001):
    tokens = corpus_pipeline.run(spark, sf001)
    ids = {r["doc_id"] for r in tokens.select("doc_id").collect()}
    assert 700 < len(ids) < 1000
    assert tokens.where("n_tokens = 0 OR NOT restored").isEmpty()
    # No two rows share a place in the reading order, and a document's readings lie epochs apart.
    assert tokens.count() == tokens.select("epoch", "block_order", "doc_order").distinct().count()
    assert tokens.count() == tokens.select("doc_id", "epoch").distinct().count() > len(ids)

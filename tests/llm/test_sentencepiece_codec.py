import random
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece

from spendcast.llm.sentencepiece_codec import Decoder, Encoder, default_model_path, encode_documents, load_model

# Made-up texts with runs of spaces, control characters, characters outside the vocabulary and the space mark.
ODD = [
    "", " ", "Hello world", "  two  spaces ", "a\tb\r\nc", "ﬁ Ａ é ①", "日本語 テキスト", "▁x a▁b", "x​y\xa0z",
    "<s> </s> <unk>", "\x00a", "🙂 🙂🙂", " " * 40 + "x", " " * 33, "a" * 300, "1234567   890", "\U0001F9FF" * 5,
]


@pytest.fixture(scope="module")
def model():
    return load_model(default_model_path())


@pytest.fixture(scope="module")
def reference():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


def random_texts(reference, n):
    rng = random.Random(5)
    pieces = [reference.id_to_piece(i).replace("▁", " ") for i in range(259, reference.get_piece_size())]
    letters = "etaoin shrdlu  ETAOIN\n.,0123é"
    return ["".join(rng.choices(pieces, k=30)) for _ in range(n)] + ["".join(rng.choices(letters, k=80)) for _ in range(n)]


def test_ids_equal_those_of_the_library(model, reference):
    texts = ODD + random_texts(reference, 1500)
    ids = Encoder(model).encode(pa.array([*texts, None])).to_pylist()
    assert ids[-1] is None
    assert ids[:-1] == reference.encode(texts)


def test_long_words_equal_those_of_the_library(model, reference):
    rng = random.Random(5)
    words = ["over", "the", "Fluss", "données", "数据", "ключ", "x9", "=", "ing", "qz"]
    texts = ["".join(rng.choices(words, k=40_000)), "".join(rng.choices("ACGT", k=60_000)), "ab" * 3000]
    got = Encoder(model).encode(pa.array(texts)).to_pylist()
    assert got == [reference.encode(t) for t in texts]


def test_encoding_takes_little_memory(model):
    rng = random.Random(5)
    texts = pa.array(["".join(rng.choices("etaoinshrdlu  ", k=1000)) for _ in range(2000)])
    encoder = Encoder(model)
    encoder.encode(texts[:10])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


def test_decoding_gives_the_text_back(model, reference):
    texts = [t for t in ODD if "▁" not in t] + random_texts(reference, 50)
    ids = Encoder(model).encode(pa.array(texts))
    assert Decoder(model).decode(ids).to_pylist() == texts
    broken = pa.array([[model.byte_ids[0xC3], 1, model.byte_ids[0x28]]], pa.list_(pa.int32()))
    assert Decoder(model).decode(broken).to_pylist() == ["�("]


def test_documents(spark, model, reference):
    rows = [(1, "one text", "x"), (1, "one text", "y"), (None, None, None), (2, "", None), (3, "long word " * 40000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(2)
    got = {(r["doc_id"]): r for r in encode_documents(docs, model).collect()}
    assert got[1]["token_ids"] == reference.encode("one text") and got[1]["restored"]
    assert (got[None]["n_tokens"], got[None]["token_ids"], got[None]["restored"]) == (None, None, None)
    assert (got[2]["n_tokens"], got[2]["token_ids"], got[2]["restored"]) == (0, [], True)
    assert got[3]["token_ids"] == reference.encode("long word " * 40000)
    assert encode_documents(docs.limit(0), model).count() == 0

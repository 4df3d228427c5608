"""Token ids against the tokenizer library, for whole texts and for stitched chunks."""

import os
import random

import pytest

from motiflane.llm import byte_bpe


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS), "rb") as lines:
        return byte_bpe._encodings(lines.read())[0]


def odd_texts():
    rng = random.Random(3)
    letters = "aé 1\n\t'.!l漢\U0001f600s  "
    yield from (None, "", " ", "\n\n\n", "<|endoftext|>", "it's we'll", "x" * 5000, " " * 3000 + "y", "a\n\n" * 900)
    for size in (10, 700, 1500, 4000, 9000):
        yield "".join(rng.choice(letters) for _ in range(size))
        yield "".join(rng.choice(["word ", "they'll ", "12 ", "\n\n  ", "… "]) for _ in range(size // 4))


@pytest.mark.parametrize("chunk_chars", [600, 1000, 16_384])
def test_ids_equal_the_library_and_decode_to_the_text(spark, encoding, chunk_chars):
    texts = list(odd_texts())
    # "ids" and "start" are names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, start string")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, chunk_chars=chunk_chars)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_repeated_rows_null_ids_and_empty_table(spark):
    long = "one two " * 400
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, None)], "doc_id long, text string")
    rows = byte_bpe.encode_texts(docs, chunk_chars=600).collect()
    assert sorted((r.doc_id or 0, len(r.ids) > 0) for r in rows) == [(0, False), (0, True), (1, True), (1, True)]
    assert byte_bpe.encode_texts(docs.limit(0)).count() == 0

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm.bpe import _encode_short, encode_documents, encode_long, encoder, word_tokenizer

ALPHABET = ["a", "b", "the", "er", " ", "\n", "'s", "'", "!", "1", "É", "é", "ß", "中", "\U0001f600", "\x1c", "\x0b", "\x0c", "\x85", " ", "<|endoftext|>", "T", "|>"]
TEXTS = st.lists(st.sampled_from(ALPHABET), max_size=60).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_words_encode_like_whole_texts(texts):
    enc = encoder(word_tokenizer())
    whole = [enc.ids(t) for t in texts]
    ids, decoded = enc.encode_all(pa.array(["left out", *texts], pa.string()).slice(1))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == whole
    assert decoded.to_pylist() == enc.tokenizer.decode_batch(whole, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.one_of(TEXTS, st.text(st.sampled_from("aberthins'!"), max_size=200)), st.integers(1, 40))
def test_pieces_join_to_the_encoding_of_the_whole(text, size):
    enc = encoder(word_tokenizer())
    cuts = [text[i : i + size] for i in range(0, len(text), size)] or [""]
    assert encode_long(enc, [(t, enc.tokens(t)) for t in cuts]).tolist() == enc.ids(text)


def test_no_words_are_kept_after_a_task():
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(["some words", None])], names=["doc_id", "text"])
    encoded = _encode_short(word_tokenizer())(iter([batch]))
    assert len(next(encoded)) == 2 and encoder(word_tokenizer())._ids
    assert next(encoded, None) is None and not encoder(word_tokenizer())._ids


def test_documents_with_long_and_odd_rows(spark):
    rng = random.Random(2)
    unsplit = "".join(rng.choices("abcdefghilmnoprstu", k=3000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "It's fine."), (4, "It's fine."), (None, "é"), (5, unsplit), (5, unsplit), (6, "word " * 900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    enc = encoder(word_tokenizer())
    found = encode_documents(docs, word_tokenizer(), long_chars=1000, piece_chars=170).collect()
    expected = [(i, np.array(enc.ids(t or ""), "<u4").tobytes(), enc.decode(np.array(enc.ids(t or "")))) for i, t in rows]
    assert sorted(((r.doc_id, bytes(r.ids), r.decoded) for r in found), key=repr) == sorted(expected, key=repr)
    assert encode_documents(docs.limit(0), word_tokenizer()).count() == 0

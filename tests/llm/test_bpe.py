"""Byte-pair encoding: equal to the public tokenizers library, for any lexicon size."""

from __future__ import annotations

import hashlib
import json
import os
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as file:
    ENCODER = bpe.Encoder(json.load(file))


def same(text: str) -> None:
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    ids = ENCODER.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
    assert ENCODER.decode(ids) == LIBRARY.decode(want, skip_special_tokens=False)


@given(st.text())
@settings(max_examples=300, deadline=None)
def test_any_text(text):
    same(text)


@given(st.text("abcdeinorstuzéñ '!.,1\x1d\nΣ", max_size=60))
@settings(max_examples=300, deadline=None)
def test_word_like_text(text):
    same(text)


def test_special_tokens_and_long_words():
    same("so<|endoftext|> it <|startoftext|>ends <|endoftext")
    same("ab" * 3000 + " " + "!?" * 2000)
    same("ΑΣ ΑΣΑ İ İ é ﬁ")


def test_every_character():
    different = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and (c < 0x3000 or c % 97 == 0) and np.frombuffer(ENCODER.encode(f"a{chr(c)}b"), "<u4").tolist() != LIBRARY.encode(f"a{chr(c)}b", add_special_tokens=False).ids]
    assert different == []


def test_lexicon_finds_its_words_only(scratch):
    words = {w.encode(): (i + 1).to_bytes(4, "little") * (i % 3 + 1) for i, w in enumerate(["a", "ab", "abc", "bc", "éa", "tap", "taps", "top", "tops"])}
    path = os.path.join(scratch, "lexicon")
    with open(path, "wb") as file:
        file.write(bpe.compile_lexicon(words))
    lexicon = bpe.Lexicon(path)
    assert {w: lexicon.find(w) for w in words} == words
    assert [lexicon.find(x) for x in (b"", b"t", b"ta", b"tapss", b"x", "é".encode())] == [None] * 6


def test_lexicon_shares_suffixes():
    one, two = ({w.encode(): b"\1\0\0\0" for w in ws} for ws in (["xabcdefgh"], ["xabcdefgh", "yabcdefgh"]))
    assert len(bpe.compile_lexicon(two)) - len(bpe.compile_lexicon(one)) < 40


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_jobs(spark, size):
    texts = [None, "", "Hello, hello world's end", "Hello, hello world's end", "\n \t", "x" * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")], "doc_id bigint, text string, ids string")
    rows = {r.doc_id: r for r in bpe.encode(docs, PATH, decode=True, lexicon_words=size).collect()}
    for i, text in [*enumerate(texts), (None, "no id")]:
        want = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert rows[i].decoded == LIBRARY.decode(want, skip_special_tokens=False)


def test_documents(spark, sf_small):
    rows = bpe.encode_documents(spark, sf_small, PATH).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        ids = LIBRARY.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_no_documents(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id bigint, text string"), PATH).collect() == []

"""SentencePiece ids and texts: equal to the public library's on whole texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marquee.llm import sentence_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
with open(PATH, "rb") as file:
    TABLE = sentence_pieces.WordTable(file.read())


def same(text: str) -> None:
    ids, decoded = TABLE.encode([text])
    want = LIBRARY.encode(text, add_bos=True, add_eos=True)
    assert np.frombuffer(ids[0], "<u4").tolist() == want, repr(text)
    assert decoded[0] == LIBRARY.decode(want), repr(text)


@given(st.text())
@settings(max_examples=500, deadline=None)
def test_any_text(text):
    same(text)


@given(st.text("ab ▁\n\t　 é中\U0001f9ff<s>/0xAF", max_size=40))
@settings(max_examples=1000, deadline=None)
def test_text_with_markers_and_white_space(text):
    same(text)


def test_long_texts():
    same(" " * 5000 + "x" * 20_000 + " y" * 3000)
    same("中文字" * 5000 + "\x00 <s> </s> <unk> <0x41>")


def test_table_starts_anew(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "TABLE_CHARS", 10)
    for text in ("one two three", "two three four", "", "one"):
        same(text)


def test_jobs(spark):
    texts = [None, "", " ", "Hello, hello world", "Hello, hello world"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash")], "doc_id bigint, text string, ids string")
    rows = {r.doc_id: r for r in sentence_pieces.encode(docs, PATH).collect()}
    for i, text in [*enumerate(texts), (None, "no id")]:
        want = LIBRARY.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want and rows[i].decoded == LIBRARY.decode(want)
    assert sentence_pieces.encode(docs.limit(0), PATH).collect() == []


def test_documents(spark, sf_small):
    rows = sentence_pieces.encode_documents(spark, sf_small).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        ids = LIBRARY.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids).encode()).hexdigest()

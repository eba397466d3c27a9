"""SentencePiece encoding with a table of distinct marked words.

The tokenizer writes white space as a marker in front of the next word.  No
piece of its vocabulary has a marker behind another character, so pieces never
reach from one marked word into the next, and a text's ids are those of its
marked words in line.  Every task keeps a table of the distinct marked words it
has met.  Each is segmented and decoded once, and a text is put together by
looking up its words by position.

A table for all tasks would have to be joined with every position of every
text, which means shuffling several times the corpus.  Tables of their own need
no shuffle, and a lost task only has to start its own again.

Works with BPE models that keep all white space, put a marker in front of the
text and normalise nothing else; others are refused.

Null texts count as empty and give the begin and end ids alone.  Repeated rows,
repeated ids and null ids are encoded row by row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marquee.llm.texts import read_documents, small_batches, text_bytes

MARKER = "▁"
#: Markers with what follows up to the next one.
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
#: Characters of marked words that a task keeps before it starts a new table.
TABLE_CHARS = 1 << 24


class WordTable:
    """Ids and texts of the distinct marked words met so far."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self._model.encode(" a  b ", out_type=str) != self._model.encode(f"{MARKER}a{MARKER * 2}b{MARKER}", out_type=str):
            raise ValueError("the model's pieces don't end where white space begins")
        self._begin, self._end = (np.array([x], "<u4").tobytes() for x in (self._model.bos_id(), self._model.eos_id()))
        self._clear()

    def _clear(self) -> None:
        self._ids: dict[str, bytes] = {}
        self._texts: dict[str, str] = {}
        self._chars = 0

    def _segment(self, words: list[str]) -> None:
        """Enter new words.  The model puts a marker in front of what it encodes, and takes it off what it decodes."""
        found = self._model.encode([word[1:] for word in words], num_threads=1)
        found = [ids or [self._model.piece_to_id(MARKER)] for ids in found]
        self._ids.update(zip(words, (np.array(ids, "<u4").tobytes() for ids in found)))
        self._texts.update(zip(words, (" " + text for text in self._model.decode(found, num_threads=1))))
        self._chars += sum(map(len, words))

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """The ids of each text as little-endian unsigned 32-bit integers, and the text that they decode to."""
        if self._chars > TABLE_CHARS:
            self._clear()
        marked = [MARKED_WORD.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        new = set().union(*marked).difference(self._ids)
        if new:
            self._segment(list(new))
        ids = [b"".join([self._begin, *map(self._ids.__getitem__, words), self._end]) for words in marked]
        return ids, ["".join(map(self._texts.__getitem__, words))[1:] for words in marked]


@lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    """One table for each Python worker; it serves later tasks too."""
    return WordTable(model)


def encode(docs: DataFrame, model_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with begin and end ids, and decode the ids again.

    Returns ``key``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and ``decoded``.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in small_batches(batches, 1 << 21):
            ids, decoded = table.encode([x.decode("utf-8", "replace") for x in text_bytes(batch.column(1))])
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.string())})

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string").withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode all documents and report the length and digests of both results.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(read_documents(spark, folder), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

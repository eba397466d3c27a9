"""Byte-pair encoding with a transducer of frequent words.

The words that occur most often in the corpus are compiled, together with
their token ids, into a minimal acyclic automaton: words share their prefixes
and their suffixes, and the arcs passed on the way to a word add up to its
number, which leads to its ids.  Executors memory-map that file, so all Python
workers of a machine share one copy.  A word that the automaton lacks is merged
step by step by the tokenizer's own merge table, so the result never depends on
which words were frequent.

Works with tokenizer files that hold a byte-level BPE with word ends, lower
case, and words split by the pattern below.

Null texts count as empty and give no tokens.  Repeated rows, repeated ids and
null ids are encoded row by row.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import sys
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import read_documents, saved, share_file, small_batches

#: Letters and numbers of Unicode 16, which the tokenizer knows and Python's tables may lack.
NEWER = {
    "L": [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)],
    "N": [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)],
}

#: Lower case of sigma, wherever it stands, and of capitals that Unicode 16 and 17 added.
NEWER_LOWER = {0x3A3: 0x3C3, 0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
NEWER_LOWER |= {c: c + 0x20 for c in range(0x10D50, 0x10D66)} | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}


def characters(group: str) -> str:
    """The characters of a Unicode category group (``L`` letters, ``N`` numbers), as ranges for a pattern."""
    newer = {c for first, last in NEWER[group] for c in range(first, last + 1)}
    inside = [unicodedata.category(chr(c))[0] == group or c in newer for c in range(sys.maxunicode + 1)]
    edges = [c for c in range(1, len(inside)) if inside[c] != inside[c - 1]]
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2]))


LETTERS, NUMBERS = characters("L"), characters("N")
#: Control characters that Python takes for white space but the tokenizer doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
#: What the tokenizer treats as one word; applied to text without white space.
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}]+")
CACHED_CHUNKS = 700_000
LONG_WORD = 200
SHORT_WORD = 20
LEXICON_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


SYMBOLS = byte_symbols()


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """Compile words and their ids (as bytes) into one automaton file.

    The words are added in order.  As soon as no later word can pass through a
    state, it is replaced by an equal finished state if there is one.
    """
    finished: dict[tuple, int] = {}
    open_states: list[list] = [[False, []]]  # [whether a word ends here, arcs as (byte, state)]
    previous = b""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            ends, arcs = open_states.pop()
            state = finished.setdefault((ends, tuple(arcs)), len(finished))
            open_states[-1][1].append((previous[len(open_states) - 1], state))

    ordered = sorted(entries)
    for word in ordered:
        close(len(os.path.commonprefix([previous, word])))
        open_states += [[False, []] for _ in range(len(word) - len(open_states) + 1)]
        open_states[-1][0] = True
        previous = word
    close(0)
    ends, arcs = open_states[0]
    finished[(ends, tuple(arcs), "root")] = len(finished)

    first, final, labels, targets, skips, below = [0], [], bytearray(), [], [], []
    for ends, arcs, *_ in finished:
        passed = int(ends)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skips.append(passed)  # words that come before those behind this arc
            passed += below[target]
        below.append(passed)
        final.append(int(ends))
        first.append(len(targets))
    ids = [entries[word] for word in ordered]
    starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
    tables = [np.asarray(x, "<u4") for x in (first, final, targets, skips, starts)]
    header = np.array([len(x) for x in tables], "<u4")
    return b"".join([header.tobytes(), *(x.tobytes() for x in tables), b"".join(ids), bytes(labels)])


class Lexicon:
    """A compiled lexicon file, memory-mapped."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = np.frombuffer(self._map, "<u4", 5).tolist()
        at, tables = 20, []
        for size in sizes:
            tables.append(memoryview(self._map)[at : at + 4 * size].cast("I"))
            at += 4 * size
        self._first, self._final, self._targets, self._skips, self._starts = tables
        self._ids = at
        self._labels = at + 4 * self._starts[-1]
        self._entrances: dict[bytes, tuple[int, int]] = {}  # where the first three bytes of a word lead

    def find(self, word: bytes) -> bytes | None:
        """The ids of a word, or None if the lexicon lacks it."""
        find, first, labels = self._map.find, self._first, self._labels
        state, number = self._entrances.get(word[:3], (len(self._final) - 1, 0))
        for i in range(3 if word[:3] in self._entrances else 0, len(word)):
            arc = find(word[i : i + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            number += self._skips[arc]
            state = self._targets[arc]
            if i == 2:
                self._entrances[word[:3]] = state, number
        if not self._final[state]:
            return None
        return self._map[self._ids + 4 * self._starts[number] : self._ids + 4 * self._starts[number + 1]]


class Merger:
    """Applies a tokenizer's merge table to single words."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"]

    def ids(self, word: bytes) -> bytes:
        """Merge the neighbours that come first in the merge table until none is left."""
        parts = [SYMBOLS[b] for b in word]
        parts[-1] += self.end
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while len(parts) > LONG_WORD and (best := min(ranks)) < never:  # all equal pairs at once
            merged, i = [], 0
            while i < len(parts):
                step = 2 if i < len(ranks) and ranks[i] == best else 1
                merged.append("".join(parts[i : i + step]))
                i += step
            parts = merged
            ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return array("I", [self.vocabulary[part] for part in parts]).tobytes()

    @cached_property
    def _tables(self) -> tuple[np.ndarray, ...]:
        """Pairs of ids in order, their ranks, the id each rank merges into, and the ids of single bytes (row 1: at a word's end)."""
        ids, size = self.vocabulary, self._padding + 1
        pairs = np.array([ids[a] * size + ids[b] for a, b in self.ranks], np.int64)
        order = np.argsort(pairs)
        merged = np.array([ids[a + b] for a, b in self.ranks], np.int64)
        return pairs[order], order, merged, np.array([[ids[x] for x in SYMBOLS], [ids[x + self.end] for x in SYMBOLS]], np.int64)

    @cached_property
    def _padding(self) -> int:
        return max(self.vocabulary.values()) + 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks, *_ = self._tables
        wanted = left * (self._padding + 1) + right
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where(pairs[at] == wanted, ranks[at], len(ranks))

    def ids_of_all(self, words: list[bytes]) -> list[bytes]:
        """What ``ids`` gives for each of many words; the short ones take their merges side by side."""
        short = [word for word in words if len(word) <= SHORT_WORD]
        if not short:
            return list(map(self.ids, words))
        _, _, merged, symbols = self._tables
        lengths = np.fromiter(map(len, short), np.int64, len(short))
        columns = np.arange(lengths.max() + 1)
        grid = np.full((len(short), len(columns)), self._padding)
        grid[columns < lengths[:, None]] = symbols[0][np.frombuffer(b"".join(short), np.uint8)]
        grid[np.arange(len(short)), lengths - 1] = symbols[1][[word[-1] for word in short]]
        ranks, live, final = self._ranks(grid[:, :-1], grid[:, 1:]), np.arange(len(short)), grid.copy()
        while len(live):
            best = ranks.argmin(1)
            rank = np.take_along_axis(ranks, best[:, None], 1)[:, 0]
            going = rank < len(merged)
            final[live[~going]] = grid[~going]
            live, grid, ranks, best, rank = (x[going] for x in (live, grid, ranks, best, rank))
            rows, moved = np.arange(len(live)), columns + (columns > best[:, None])
            grid = np.take_along_axis(grid, np.minimum(moved, columns[-1]), 1)
            grid[rows, best] = merged[rank]
            ranks = np.take_along_axis(ranks, np.minimum(moved[:, :-1], columns[-1] - 1), 1)
            for at in (best, np.maximum(best - 1, 0)):
                ranks[rows, at] = self._ranks(grid[rows, at], grid[rows, at + 1])
        kept = final != self._padding
        ids, ends = final[kept].astype("<u4").tobytes(), (4 * kept.sum(1).cumsum()).tolist()
        found = iter([ids[a:b] for a, b in zip([0, *ends], ends)])
        return [next(found) if len(word) <= SHORT_WORD else self.ids(word) for word in words]


def split_words(chunk: str) -> list[str]:
    """Normalise a chunk without white space and split it into the tokenizer's words."""
    if not chunk.isascii():
        chunk = unicodedata.normalize("NFC", chunk).translate(NEWER_LOWER)
    return WORD.findall(chunk.lower())


def split_chunks(text: str) -> list[str]:
    """The runs of a text between white space."""
    return [x for x in WHITE_SPACE.split(text) if x] if SEPARATORS.search(text) else text.split()


class Encoder:
    """Encodes texts and decodes ids with one tokenizer file."""

    def __init__(self, tokenizer: dict, lexicon: Lexicon | None = None):
        self._merger = Merger(tokenizer)
        self._lexicon = lexicon
        special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self._special = {token: number.to_bytes(4, "little") for token, number in special.items()}
        self._known = dict(self._special)  # ids of the chunks met so far
        named = self._merger.vocabulary | special
        self._tokens = [""] * (max(named.values()) + 1)
        for token, number in named.items():
            self._tokens[number] = token
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None

    def _chunks(self, text: str) -> list[str]:
        """The special tokens of a text and the chunks between them."""
        parts = self._marks.split(text) if self._marks else [text]
        if len(parts) == 1:
            return split_chunks(text)
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else split_chunks(part))]

    def _learn(self, chunks: set[str]) -> None:
        """Look up the words of new chunks in the lexicon, and merge those that it lacks together."""
        words = {chunk: split_words(chunk) for chunk in chunks}
        ids = dict.fromkeys(word for found in words.values() for word in found)
        if self._lexicon:
            ids = {word: self._lexicon.find(word.encode()) for word in ids}
        unseen = [word for word, found in ids.items() if found is None]
        ids.update(zip(unseen, self._merger.ids_of_all([word.encode() for word in unseen])))
        self._known.update((chunk, b"".join([ids[word] for word in found])) for chunk, found in words.items())

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > CACHED_CHUNKS:
            self._known = dict(self._special)
        chunks = list(map(self._chunks, texts))
        new = set().union(*chunks).difference(self._known)
        self._learn(new)
        ids = [b"".join(map(self._known.__getitem__, x)) for x in chunks]
        for chunk in new:
            if len(chunk) >= 100:
                del self._known[chunk]
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary spells them, separated by spaces."""
        return " ".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _encoder(lexicon: str, tokenizer) -> Encoder:
    """One encoder for each Python worker; what it has cached serves later tasks too."""
    return Encoder(tokenizer.value, Lexicon(SparkFiles.get(lexicon)))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each normalised word occurs in a table with the one column ``text``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: Counter = Counter()

        def words() -> pa.RecordBatch:
            found: Counter = Counter()
            for chunk, n in chunks.items():
                for word in split_words(chunk):
                    found[word] += n
            chunks.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                chunks.update(split_chunks(text or ""))
            if len(chunks) > CACHED_CHUNKS:
                yield words()
        yield words()

    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def encode(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text", decode: bool = False, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text and, on request, decode the ids again.

    Returns ``key``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and, with ``decode``, ``decoded``.  Compiled are the words that make up at
    least one in ``lexicon_words`` of all words, so there are at most that many
    of them; the number changes the speed, never the ids.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = {k: v for k, v in json.load(file).items() if k in ("model", "added_tokens")}
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    counts = saved(count_words(rows.select("text")), "word-counts")
    least = (counts.agg(F.sum("n")).first()[0] or 0) / max(lexicon_words, 1)
    frequent = counts.where(F.col("n") >= least).select("word").collect() if lexicon_words else []
    merger = Merger(tokenizer)
    entries = {word: merger.ids(word) for word in (row.word.encode() for row in frequent)}
    lexicon, shared = share_file(spark, "lexicon", compile_lexicon(entries)), spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lexicon, shared)
        for batch in small_batches(batches, 1 << 21):
            ids = encoder.encode_all([x or "" for x in batch.column(1).to_pylist()])
            out = {"key": batch.column(0), "ids": pa.array(ids, pa.binary())}
            if decode:
                out["decoded"] = pa.array(map(encoder.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(out)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary" + ", decoded string" * decode).withColumnRenamed("key", key)


def encode_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode all documents and report the length and digests of both results.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(read_documents(spark, folder), path, decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

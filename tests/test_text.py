"""Text functions: CSV fields, white-space tokens and strip against Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import WHITESPACE_CHARS, split_tokens, strip_ws
from marquee.sources.movie_files import parse_delimited
from tests.brute import csv_fields

# Odd CSV lines, made up for the test: quotes, padding, empty and ragged fields.
ODD_LINES = [
    "",
    " ",
    ",,",
    "a",
    "a,b,",
    '" Delta, ""The"" (2005) ",2005,7.0,extra',
    'ab"c,d',
    '"a"b"c,d',
    '""',
    '"",x',
    "　pad ,\ttab\t, in ner ",
    "mid,name,year,rank",
    "1,Ψυχή 🌙 (2020),2020",
    '"M" tail,2',
    "x,�,y",
]


def test_csv_fields_match_python_reader(spark):
    rows = [(i, s) for i, s in enumerate(ODD_LINES)]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    names = ("f0", "f1", "f2", "f3", "f4")
    got = {r.line_no: r for r in parse_delimited(lines, names).collect()}
    for i, line in enumerate(ODD_LINES):
        want = csv_fields(line)
        row = got[i]
        assert row.n_fields == len(want), line
        for j, name in enumerate(names):
            expected = want[j].strip() if j < len(want) else None
            assert row[name] == expected, (line, j)


def test_unclosed_quote_fails_the_job(spark):
    lines = spark.createDataFrame([(1, "ok,line"), (2, 'x,"never closed')], "line_no bigint, line string")
    with pytest.raises(Exception, match="unclosed quote"):
        parse_delimited(lines, ("a", "b")).collect()


def test_escaped_quote_at_end_is_unclosed(spark):
    lines = spark.createDataFrame([(1, '"a""')], "line_no bigint, line string")
    with pytest.raises(Exception, match="unclosed quote"):
        parse_delimited(lines, ("a",)).collect()


def test_whitespace_set_is_python_isspace():
    assert sorted(WHITESPACE_CHARS) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


def test_tokens_and_strip_match_python(spark):
    samples = ["17 4711", "  a\tb  ", "x y　z", "", "   ", " one two\x1cthree\x1f"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select(split_tokens(F.col("s")).alias("t"), strip_ws(F.col("s")).alias("p")).collect()
    for s, row in zip(samples, got):
        assert row.t == s.split()
        assert row.p == s.strip()


def _unclosed(line: str) -> bool:
    """Python's reader runs an unclosed quoted field on into the next line."""
    import csv

    first = next(csv.reader([line + "\n", "next"]), [])
    return any("\n" in field for field in first)


def test_random_lines_match_python_reader(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", ",", ",", '"', '"', " ", "\t", "é", "\u3000", "Ψ", "7"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    names = tuple(f"f{i}" for i in range(16))
    good = [(i, line) for i, line in enumerate(lines) if not _unclosed(line)]
    bad = [line for line in lines if _unclosed(line)]
    assert good and bad
    got = {r.line_no: r for r in parse_delimited(spark.createDataFrame(good, "line_no bigint, line string"), names).collect()}
    for i, line in good:
        want = csv_fields(line)
        assert got[i].n_fields == len(want), line
        for j, name in enumerate(names[: len(want)]):
            assert got[i][name] == want[j].strip(), (line, j)
    for line in bad[:3]:
        with pytest.raises(Exception, match="unclosed quote"):
            parse_delimited(spark.createDataFrame([(0, line)], "line_no bigint, line string"), names).collect()

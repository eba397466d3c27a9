"""Records over several lines: the same as Python's csv reader gives, however the text is split."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from marquee.plans import movie_documents as M
from marquee.sources.movie_files import parse_delimited
from marquee.sources.quoted_records import UnclosedQuoteError, read_quoted_records


def plain(text: str) -> list[list[str]]:
    """Stripped fields of every record; line breaks inside quotes read as line feeds."""
    csv.field_size_limit(1 << 24)
    read = csv.reader(io.StringIO(text.replace("\r\n", "\n").replace("\r", "\n"), newline=""))
    return [[field.strip() for field in row] for row in read]


def some_text(rng: random.Random, records: int) -> str:
    """Records made up of fields with quotes, commas and line breaks in all places where they may be."""
    inner = ["a", "é", ",", '""', "\n", "\r\n", "\r", " ", "b"]
    quoted = lambda: '"' + "".join(rng.choices(inner, k=rng.randrange(9))) + '"' + rng.choice(["", "", "tail", 'x"y'])
    bare = lambda: rng.choice(["", "word", '5" disc', "two words", " padded ", 'in"side"'])
    return "".join(",".join(rng.choice([quoted, bare])() for _ in range(rng.randrange(1, 5))) + rng.choice(["\n", "\r\n"]) for _ in range(records))


@pytest.mark.parametrize("split_bytes", ["40", "1m"])
def test_records_equal_the_csv_reader(spark, scratch, split_bytes):
    rng = random.Random(split_bytes)
    parts = [some_text(rng, 40), "", some_text(rng, 1), some_text(rng, 15).rstrip("\r\n")]
    for i, part in enumerate(parts):
        with open(os.path.join(scratch, f"part-{i}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(part)
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        fields = tuple("abcdefgh")
        rows = parse_delimited(read_quoted_records(spark, scratch), fields).orderBy("line_no").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = [record for part in parts for record in plain(part)]
    assert [[row[name] for name in fields[: row.n_fields]] for row in rows] == want


def test_long_fields(spark, scratch):
    text = '1,"' + 'x ""y"",\n' * 30_000 + '",2001\n2,"' + '""' * 50_000 + '",\n'
    with open(os.path.join(scratch, "long.csv"), "w") as file:
        file.write(text)
    rows = parse_delimited(read_quoted_records(spark, scratch), ("id", "name", "year")).orderBy("line_no").collect()
    assert [[r.id, r.name, r.year] for r in rows] == plain(text)


def test_open_quote_fails_and_keeps_the_collection(spark, scratch):
    os.makedirs(f"{scratch}/text/movie_lines")
    path = f"{scratch}/text/movie_lines/part.csv"
    with open(path, "w") as file:
        file.write('1,"Two\nlines",2001\n')
    assert [r.name for r in M.load_text_documents(spark, f"{scratch}/text", f"{scratch}/store", multiline=True).collect()] == ["Two\nlines"]
    with open(path, "a") as file:
        file.write('2,"never\nclosed,2002\n')
    with pytest.raises(UnclosedQuoteError, match="line 3"):
        M.load_text_documents(spark, f"{scratch}/text", f"{scratch}/store", multiline=True)
    assert M.read_collection(spark, f"{scratch}/store").count() == 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        M.load_text_documents(spark, f"{scratch}/nowhere", multiline=True)

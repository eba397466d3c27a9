"""Careers, frequent co-stars and word search against plain loops over the documents."""

from __future__ import annotations

import itertools
import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from marquee.plans import movie_documents as M
from tests.conftest import write_lines


@pytest.fixture(scope="module")
def odd_files(spark, tmp_path_factory):
    """Made-up files with repeated entries, unknown ids, accents and odd years and ratings."""
    folder = str(tmp_path_factory.mktemp("odd-files"))
    write_lines(spark, folder, "movie_lines", ["1,Winter Élan,1999,7.5", "2,The winter-lantern 2,2003,8", "3,Lantern,199,x", "4,,2010,", "5,LANTERN lantern,2001,.5", "01,Other,١٩٩٩,6.25"])
    write_lines(spark, folder, "person_lines", ["1,Ann,Winter,F", "2,Bo,Lee,M", "3,Zoë,Élan,F", "01,Cy,Lantern-Lee,M", "2,Bob,Lee,M"])
    write_lines(spark, folder, "director_lines", ["1,Dee,Winter", "9,No,Movie"])
    write_lines(spark, folder, "cast_lines", [f"{p},{m},r" for p, m in ["11", "11", "21", "12", "22", "23", "33", "34", ("01", "1"), ("01", "2"), "17", "81", ("3", "01")]])
    write_lines(spark, folder, "movie_director_lines", ["1,1", "1,1", "1,4", "7,1"])
    return folder


@pytest.fixture(scope="module", params=["odd", "given"])
def folder(request, odd_files, sf_small):
    return odd_files if request.param == "odd" else sf_small


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [row.asDict(recursive=True) for row in M.movie_documents(spark, folder).collect()]


def test_careers(spark, folder, documents):
    want = {}
    for kind, array, key in (("person", "cast", "pid"), ("director", "directors", "did")):
        for doc in documents:
            for entry in {e[key]: e for e in doc[array]}.values():
                want.setdefault((kind, entry[key], entry["fname"], entry["lname"]), []).append(doc)
    got = {tuple(r[:4]): tuple(r[4:]) for r in M.career_summaries(spark, folder).collect()}
    assert got.keys() == want.keys()
    for person, docs in want.items():
        years = [int(d["year"]) for d in docs if re.fullmatch("[0-9]{4}", d["year"] or "")]
        ranks = [float(d["rank"]) for d in docs if re.fullmatch(r"[0-9]+(\.[0-9]+)?", str(d["rank"] or ""))]
        mean = pytest.approx(sum(ranks) / len(ranks)) if ranks else None
        assert got[person] == (len(docs), min(years, default=None), max(years, default=None), len(ranks), mean)


def shared_movies(casts, least):
    pairs = {}
    for movie, cast in casts.items():
        for pair in itertools.combinations(sorted(cast), 2):
            pairs.setdefault(pair, []).append(movie)
    return {pair: sorted(movies) for pair, movies in pairs.items() if len(movies) >= least}


def test_frequent_costars(spark, folder, documents):
    names = {e["pid"]: f"{e['fname']} {e['lname']}" for d in documents for e in d["cast"]}
    want = shared_movies({d["_id"]: {e["pid"] for e in d["cast"]} for d in documents}, 2)
    rows = M.frequent_costars(spark, folder).collect()
    assert sorted(rows) == sorted((a, b, names[a], names[b], len(movies), movies) for (a, b), movies in want.items())


def words_of(text):
    """Runs of letters, marks and decimal digits in lower case."""
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text or "").lower().split()


def test_search(spark, folder, documents, scratch):
    held = {}
    for d in documents:
        fields = [d["name"], *[e[part] for e in [*d["cast"], *d["directors"]] for part in ("fname", "lname")]]
        held[d["_id"]] = Counter(w for field in fields for w in words_of(field))
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    M.index_document_words(spark, folder, f"{scratch}/index")
    for text in ("winter lantern", "LANTERN, élan! lantern", "...", "nowhere"):
        want = {}
        for word in set(words_of(text)):
            holders = sum(word in c for c in held.values())
            for i, c in held.items():
                if word in c:
                    weight = 2.2 * c[word] / (c[word] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                    want[i] = want.get(i, 0) + math.log(1 + (len(held) - holders + 0.5) / (holders + 0.5)) * weight
        got = {r._id: r.score for r in M.search_documents(spark, folder, text, f"{scratch}/index").collect()}
        assert got == pytest.approx(want)
    assert M.search_documents(spark, folder).count() > 0

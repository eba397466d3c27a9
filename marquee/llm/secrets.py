"""Secrets in texts: known forms, and strings too random to be words.

Assignments to names such as ``password``, access keys and long hexadecimal
numbers are found by pattern.  Beyond these, a window slides over every long
string of key characters, and the Shannon entropy of the characters in it is
kept up to date as one enters and one leaves.  The fewer characters a kind of
string draws from, the lower its threshold.  Words, numbers, placeholders and
UUIDs within a string are let through, but not what stands beside them.

Everything runs as SQL functions.  Null texts count as empty; each row is
searched by itself, repeated or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans
from marquee.llm.texts import read_documents

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
#: What is assigned, at the end of an assignment.
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)$"""
BASE = list(PATTERNS)
WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Characters of each class and the bits per character from which a window is taken for random.
CLASSES = {"hex": ("0123456789abcdef", 3.0), "key": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.6)}
#: The same for keys whose letters are all of one case, with digits and without.  About 1 % of random keys of 20 characters stay below.
ONE_CASE, ONE_CASE_LETTERS = 3.4, 3.2
#: Letters that can be spoken: at most five consonants in line.
SPOKEN = r"(?=[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{0,5}+(?:[aeiouyAEIOUY]++[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{0,5}+)*+(?![A-Za-z]))"
#: Parts that are never secret: UUIDs, placeholders, one character over and over, words (also joined by capitals) and short numbers.
ORDINARY = "|".join([
    r"(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|example|placeholder|changeme|0123456789|abcdefgh)",
    r"(.)\1{4,}+",
    rf"(?<![A-Za-z0-9])(?:{SPOKEN}(?:[A-Z]?[a-z]++|[A-Z]++)|[A-Z]?[a-z]{{2,}}+(?:[A-Z]{{1,6}}+[a-z]{{2,}}+)++)(?:[0-9]{{1,4}}+)?(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])[0-9]{1,8}+(?![A-Za-z0-9])",
    "[/_+-]",
])
#: Characters besides ordinary parts that make a string worth a look.
LEAST_LEFT = 12


def highest_entropy(string: Column, alphabet: str) -> Column:
    """The highest entropy, in bits per character, of any window of a string.

    The entropy of a window is log2(w) - sum(n * log2(n)) / w over the counts n
    of its characters, so a step changes two terms of the sum.
    """
    numbers = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c))
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("seen"), F.lit(1e9).alias("least"))
    pairs = F.arrays_zip(numbers.alias("enters"), F.concat(F.array_repeat(F.lit(None).cast("int"), WINDOW), numbers).alias("leaves"))

    def step(so_far: Column, pair: Column) -> Column:
        enters, leaves = pair["enters"], pair["leaves"]
        old_in, old_out = F.get(so_far["counts"], enters), F.get(so_far["counts"], leaves)
        same = F.coalesce(enters == leaves, F.lit(False))
        total = F.when(same, so_far["total"]).otherwise(so_far["total"] + term(old_in + 1) - term(old_in) + F.coalesce(term(old_out - 1) - term(old_out), F.lit(0.0)) * F.when(leaves.isNull(), 0).otherwise(1))
        counts = F.transform(so_far["counts"], lambda n, i: n + F.when(i == enters, 1).otherwise(0) - F.when(i == leaves, 1).otherwise(0))
        seen = so_far["seen"] + 1
        moved = F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"), F.when(seen >= WINDOW, F.least(so_far["least"], total)).otherwise(so_far["least"]).alias("least"))
        return F.when(enters.isNull(), so_far).otherwise(moved)

    return F.aggregate(pairs, start, step, lambda so_far: F.log2(F.lit(float(WINDOW))) - so_far["least"] / WINDOW)


def looks_random(match: Column) -> Column:
    """Whether a string has a window above the threshold of its class and isn't made of ordinary parts."""
    (hexadecimal, few), (key, many) = CLASSES["hex"], CLASSES["key"]
    left = F.regexp_replace(match, ORDINARY, "")
    least = F.when(left.rlike("^(?:[a-z]+|[A-Z]+)$"), ONE_CASE_LETTERS).when(left.rlike("^(?:[a-z0-9]+|[A-Z0-9]+)$"), ONE_CASE).otherwise(many)
    random = F.when(match.rlike("^[0-9a-fA-F]+$"), highest_entropy(F.lower(match), hexadecimal) >= few).otherwise(left.rlike("[A-Za-z]") & (highest_entropy(match, key) >= least))
    return F.when(F.length(left) < LEAST_LEFT, False).otherwise(random)


def secrets(text: Column) -> Column:
    """All secrets in a text, in order, each with kind, start and end."""
    checks = {"assign": lambda match: F.length(F.regexp_extract(match, ASSIGNED, 1)) >= 6}
    known = [spans.find(text, pattern, i, kind, checks.get(kind, lambda match: F.lit(True))) for i, (kind, pattern) in enumerate(PATTERNS.items())]
    return spans.ordered(*known, spans.find(text, CANDIDATE, len(known), "random", looks_random))


def find_secrets(docs: DataFrame, *, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of each text to ``docs``, in place of a column of that name."""
    return docs.withColumn(into, secrets(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the places of secrets in all documents."""
    found = find_secrets(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets")
    spotted = F.col("secrets")
    return found.select(
        "doc_id",
        *[spans.count(spotted, kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(spans.listed(spans.of_kinds(spotted, BASE)).cast("binary"), 256).alias("base_sha256"),
        spans.listed(spotted).alias("spans"),
    )

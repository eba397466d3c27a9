"""Personal data in texts: patterns, checksums and context.

A regular expression proposes each span and a check confirms it: the Luhn sum
for card numbers, the remainder modulo 97 for bank accounts, the number of
digits for phones, the range of each part for addresses.  Words shortly before
or after a span raise or lower its score.  Numbers that have no checksum, such as social
security numbers, count only with such words.

Everything runs as SQL functions.  Null texts count as empty; each row is
searched by itself, repeated or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans
from marquee.llm.texts import read_documents

#: Countries by the number of characters after the first four of their bank account numbers.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV", 18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "AO|CV|GW|LY|MZ|PT|ST", 22: "DZ|IR|IS|TR", 23: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    24: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}
#: Patterns never give back what they took (``++``), so no text makes them slow or overflow the stack.
#: A match may start where the last one ended or a run of its characters begins.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?:{'|'.join(rf'(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}+' for n, countries in ACCOUNT_LENGTHS.items())})(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Kinds that need nothing but their pattern and check.
BASE = ["email", "ip", "card", "phone"]
#: Score of each kind without context, words that confirm it, and words that speak against it.
CONTEXT = {
    "email": (0.9, "mail|contact|write to", "example"),
    "ip": (0.6, r"\bip\b|address|host|server|login", "version|release|section"),
    "card": (0.8, "card|visa|master|credit|debit|payment", "order|isbn|serial"),
    "phone": (0.7, "phone|call|tel|mobile|fax|contact", "order|serial"),
    "iban": (0.8, "iban|bank|account|transfer", "serial"),
    "ssn": (0.4, r"\bssn\b|social security|tax", "order|serial|part"),
}
LEAST_SCORE = 0.6


def digits(match: Column) -> Column:
    """The digits of a match."""
    return F.regexp_replace(match, "[^0-9]", "")


def has_account_checksum(match: Column) -> Column:
    """Whether a bank account number leaves 1 when divided by 97, letters read as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c < "A", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(c < "A", 10).otherwise(100) + value(c)) % 97).cast("int")) == 1


CHECKS = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$"),
    "card": lambda match: F.length(digits(match)).between(14, 19) & F.call_function("luhn_check", digits(match)),
    "phone": lambda match: F.length(digits(match)).between(10, 15),
    "iban": has_account_checksum,
    "ssn": lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
}


def in_context(kind: str):
    """The score of a match, given the text around it."""
    base, for_it, against = CONTEXT[kind]

    def score(match: Column, around: Column) -> Column:
        near = F.lower(around)
        return F.round(F.lit(base) + F.when(near.rlike(for_it), (1 - base) * 0.75).otherwise(0.0) - F.when(near.rlike(against), 0.3).otherwise(0.0), 3)

    return score


def personal_data(text: Column) -> Column:
    """All personal data in a text, in order, each with kind, start, end and score."""
    return spans.ordered(*[spans.find(text, pattern, i, kind, CHECKS[kind], in_context(kind), 0.0 if kind in BASE else LEAST_SCORE) for i, (kind, pattern) in enumerate(PATTERNS.items())])


def find_personal_data(docs: DataFrame, *, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add the personal data of each text to ``docs``, in place of a column of that name."""
    return docs.withColumn(into, personal_data(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the places of personal data in all documents."""
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "personal_data")
    spotted = F.col("personal_data")
    return found.select(
        "doc_id",
        *[spans.count(spotted, kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(spans.listed(spans.of_kinds(spotted, BASE)).cast("binary"), 256).alias("base_sha256"),
        spans.listed(spotted).alias("spans"),
        F.transform(spotted, lambda span: span["score"]).alias("scores"),
    )

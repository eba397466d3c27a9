"""Expressions for raw text: white space, tokens, CSV fields, numbers.

Every function returns a native Spark expression, either as a Column or, for
the wide per-field CSV logic, as SQL text for ``selectExpr`` (one call per
column when the plan is built).  Either way the work runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space: every Unicode White_Space character plus the four information
# separators U+001C..U+001F (the set Python's str.isspace accepts).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# One CSV field, matched on the line with a comma put in front, so every
# field (the first included) starts with its own separator.  Alternatives, in
# order: a quoted field closed by its quote (doubled quotes inside) and any
# text up to the next comma; an unquoted non-empty field; an empty field; a
# quoted field that never closes (kept so it can be reported).  The
# possessive quantifiers stop backtracking from splitting an escaped quote.
CSV_FIELD_PATTERN = r',("(?:[^"]|"")*+"[^,]*|[^",][^,]*|(?=,|$)|"[\s\S]*+)'

_QUOTED_HEAD = r'^"((?:[^"]|"")*+)"'
_QUOTED_TAIL = r'^"(?:[^"]|"")*+"([\s\S]*)$'

_INT_PATTERN = r"^[+-]?[0-9]+$"
# Decimal number as written by common float formatters, plus nan / inf words.
_FLOAT_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))$"
)

_INTEGERS = {"byte": "8-bit integer", "short": "16-bit integer", "integer": "32-bit integer", "long": "64-bit integer"}


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_chars(text: str) -> str:
    """``text`` as a Spark SQL string literal written with \\u escapes."""
    return "'" + "".join(f"\\u{ord(c):04x}" for c in text) + "'"


def csv_fields_sql(line: str, line_no: str) -> str:
    """SQL for the raw CSV fields of column ``line``, failing on an unclosed quote."""
    raw = f"regexp_extract_all(concat(',', {line}), {sql_literal(CSV_FIELD_PATTERN)}, 1)"
    unclosed = f"exists({raw}, x -> startswith(x, '\"') AND NOT x RLIKE {sql_literal(_QUOTED_HEAD)})"
    fail = f"raise_error(concat('unclosed quote in line ', cast({line_no} AS STRING)))"
    return f"CASE WHEN NOT {unclosed} THEN {raw} ELSE {fail} END"


def csv_field_sql(raw: str, line: str, i: int) -> str:
    """SQL for field ``i`` (0-based) of a raw field array: decoded, stripped, null if absent."""
    item = f"get({raw}, {i})"
    quoted = (
        f"concat(replace(regexp_extract({item}, {sql_literal(_QUOTED_HEAD)}, 1), '\"\"', '\"'), "
        f"regexp_extract({item}, {sql_literal(_QUOTED_TAIL)}, 1))"
    )
    value = f"CASE WHEN startswith({item}, '\"') THEN {quoted} ELSE {item} END"
    count = f"CASE WHEN {line} = '' THEN 0 ELSE size({raw}) END"
    return f"CASE WHEN {count} > {i} THEN btrim({value}, {_sql_chars(WHITESPACE_CHARS)}) END"


def strip_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (null stays null)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def split_tokens(col: Column) -> Column:
    """Split on runs of Unicode white space; never yields empty tokens.

    Every white-space character is first mapped to a plain space with
    ``translate`` (a per-character table lookup), so the split itself is on
    one literal character; empty pieces from runs and ends are removed.
    """
    spaced = F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def is_int_text(col: Column) -> Column:
    """Decimal integer text: optional sign, ASCII digits, leading zeros allowed."""
    return col.rlike(_INT_PATTERN)


def int_value(col: Column) -> Column:
    """Integer value of decimal text as a 64-bit integer, null when it is none."""
    return F.when(is_int_text(col), col.try_cast("bigint"))


def token_value(token: Column, kind: T.DataType, name: str) -> Column:
    """A token as a value of type ``kind``, failing the job when it is none; ``name`` tells what it was for.

    Integers are decimal digits with an optional sign and must fit their type;
    floats are decimal numbers, nan or inf; text stays as it is.  Other types
    take what Spark can cast.
    """
    if isinstance(kind, T.StringType):
        return token
    if isinstance(kind, T.IntegralType):
        what, value = _INTEGERS[kind.typeName()], F.when(is_int_text(token), token.try_cast(kind))
    elif isinstance(kind, T.FractionalType) and not isinstance(kind, T.DecimalType):
        what, value = "number", F.when(token.rlike(_FLOAT_PATTERN), token.try_cast("double").cast(kind))
    else:
        what, value = kind.simpleString(), token.try_cast(kind)
    return F.coalesce(value, F.raise_error(F.concat(F.lit(f"not a {what} {name}: "), token)))

"""Column expressions for topic records.

A record value is UTF-8 text made of a section code, the separator ``||`` and the
article text.  Decoding splits at the first separator only, so text may itself
contain ``||``.  Nothing here raises on bad input: malformed records get a
problem label instead, so a stream keeps running.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.functions.text import col_of

SEP = "||"

# Problem labels, in the order they are tested.
NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
NO_SEPARATOR = "no_separator"
BAD_CODE = "bad_code"


def value_text(value: str | Column) -> Column:
    """The record value as a string, null when it is not valid UTF-8."""
    raw = col_of(value).cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def _sep_pos(text: Column) -> Column:
    return F.instr(text, SEP)


def code_part(text: Column) -> Column:
    """Everything before the first separator, unchanged; null without one."""
    pos = _sep_pos(text)
    return F.when(pos > 0, F.substring(text, F.lit(1), pos - 1))


def text_part(text: Column) -> Column:
    """Everything after the first separator; null without one."""
    pos = _sep_pos(text)
    return F.when(pos > 0, F.substring(text, pos + 2, F.lit(2**31 - 1)))


def strict_code(raw_code: Column) -> Column:
    """Optionally signed decimal integer with surrounding spaces removed, in int range."""
    trimmed = F.trim(raw_code)
    # \z, not $: a Java ``$`` would also match before a final line break.
    return F.when(trimmed.rlike("^[+-]?[0-9]+\\z"), trimmed.try_cast("int"))


def digits_code(raw_code: Column) -> Column:
    """Only the ASCII digits of a dirty code, as int; null when none remain or out of range."""
    digits = F.regexp_replace(raw_code, "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def problem(value: str | Column) -> Column:
    """First problem of a record: null value, invalid UTF-8, no separator, bad code."""
    v = col_of(value)
    text = value_text(v)
    return (
        F.when(v.isNull(), F.lit(NULL_VALUE))
        .when(text.isNull(), F.lit(INVALID_UTF8))
        .when(_sep_pos(text) == 0, F.lit(NO_SEPARATOR))
        .when(strict_code(code_part(text)).isNull(), F.lit(BAD_CODE))
    )


def encode_value(code: str | Column, text: str | Column) -> Column:
    """UTF-8 bytes of code in decimal (empty when null), ``||``, then the text."""
    return F.encode(
        F.concat(F.coalesce(col_of(code).cast("string"), F.lit("")), F.lit(SEP), col_of(text)),
        "UTF-8",
    )


def encode_key(key: str | Column) -> Column:
    """A record key: the value as decimal text in UTF-8."""
    return F.encode(col_of(key).cast("string"), "UTF-8")

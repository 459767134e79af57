"""Text column expressions shared by the line, word and retail jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside the JVM with whole-stage code generation and never calls Python per row.
The tokenizers follow the conventions of Java's ``String.split``: trailing
empty tokens are dropped, inner and leading ones stay, and an empty string
gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smokesignal.functions.util import as_col

# Java regex for a single whitespace character: space, tab, LF, VT, FF, CR.
WHITESPACE_CHAR = r"[ \t\n\x0B\f\r]"

# Java regex for a run of characters that are not ASCII letters, digits or '_'.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"

# Characters that Java's String.trim removes: U+0000 up to and including U+0020.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(col: str | Column) -> Column:
    """Strip every character up to U+0020 from both ends, like ``String.trim``.

    Spark's ``trim`` removes only spaces, so tabs and control characters would
    survive it.
    """
    return F.regexp_replace(as_col(col), _JAVA_TRIM, "")


def split_keep_inner(col: str | Column, delimiter_regex: str) -> Column:
    """Split like Java's ``String.split(regex)``: drop trailing empty tokens.

    ``''`` gives ``['']``, a string made only of delimiters gives ``[]``, and
    leading or inner empty tokens are kept.  Null stays null.
    """
    c = as_col(col)
    stripped = F.regexp_replace(c, f"(?:{delimiter_regex})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter_regex, -1))
    )


def comma_fields(col: str | Column) -> Column:
    """Fields of a delimited line split at every ',' (quotes mean nothing)."""
    return split_keep_inner(col, ",")


def raw_tokens(col: str | Column) -> Column:
    """Tokens of a line split at every single whitespace character.

    Case and punctuation are kept, as are leading and inner empty tokens.
    """
    return split_keep_inner(col, WHITESPACE_CHAR)


def word_tokens(col: str | Column) -> Column:
    """Lower-cased words: split at runs of non-word characters, no empties.

    Only ASCII letters, digits and underscore form words, so a non-ASCII
    letter separates words (``'Café'`` gives ``'caf'``).
    """
    pieces = F.split(F.lower(as_col(col)), NON_WORD_RUN, -1)
    return F.filter(pieces, lambda w: F.length(w) > 0)


def parse_int(col: str | Column, type_name: str = "int") -> Column:
    """A decimal integer with an optional sign, or null when it is not one.

    Values that overflow the target type also give null.  The input should
    already be trimmed.
    """
    c = as_col(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(type_name))


def parse_decimal(col: str | Column, type_name: str = "double") -> Column:
    """A plain decimal number such as ``4``, ``-4.25``, ``.5`` or ``1e3``.

    Text like ``n/a``, an empty string, ``NaN`` or ``Infinity`` gives null.
    """
    c = as_col(col)
    pattern = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def java_string_hash(col: str | Column) -> Column:
    """Java's ``String.hashCode``: sum of UTF-16 code units times powers of 31.

    The text is encoded as UTF-16BE, cut into four-hex-digit code units and
    folded with ``h = (31 * h + unit) mod 2^32``; the result is then read as a
    signed 32-bit integer.  All of it stays JVM-side.
    """
    units = F.regexp_extract_all(
        F.hex(F.encode(as_col(col), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1
    )
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(1 << 32)),
    )
    signed = F.when(folded >= (1 << 31), folded - (1 << 32)).otherwise(folded)
    return signed.cast("int")


def double_text(col: str | Column) -> Column:
    """Decimal text of the fewest digits that read back as the double.

    Plain below ten million (``101.0``, one digit after the point at least);
    from there on one digit before the point and an exponent (``1.25E20``).
    Infinity is ``Infinity``.
    """
    c = as_col(col)
    forms = [F.format_string(f"%.{digits}e", c) for digits in range(1, 17)]
    shortest = F.filter(F.array(*forms), lambda text: text.cast("double") == c)[0]
    exponent = F.regexp_replace(shortest, r"e\+0?", "E")
    is_large = (F.abs(c) >= 1e7) & (F.abs(c) < float("inf"))
    return F.when(is_large, exponent).otherwise(c.cast("string"))


def alert_message(
    id_col: str = "id", ts_col: str = "timestamp", temp_col: str = "temperature"
) -> Column:
    """``Risk of fire! SensorReading(id=…, timestamp=…, temperature=…)``."""
    return F.concat(
        F.lit("Risk of fire! SensorReading(id="),
        F.col(id_col),
        F.lit(", timestamp="),
        F.col(ts_col).cast("string"),
        F.lit(", temperature="),
        double_text(F.col(temp_col)),
        F.lit(")"),
    )

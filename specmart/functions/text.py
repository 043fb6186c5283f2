"""Text column expressions: blanks, numbers inside free text, CSV fields and output.

All of them are Spark built-ins composed into one expression, so they run in
whole-stage generated code and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_INTEGER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_blank(c: Column) -> Column:
    """NULL, empty, or made only of spaces (U+0020). A tab is not blank."""
    return c.isNull() | (F.trim(c) == "")


def fill_blank_value(c: Column, value: str = "Unknown") -> Column:
    """``value`` for blank text, the text itself, untrimmed, otherwise."""
    return F.when(is_blank(c), F.lit(value)).otherwise(c)


def extract_number(c: Column) -> Column:
    """Keep only ASCII digits and '.', then read a double; NULL if that fails.

    Signs, exponent markers, separators and units are deleted, so '-5' is 5,
    '1e3' is 13 and '1,200 l' is 1200. Empty text and '1.2.3' give NULL.
    """
    return F.regexp_replace(c, "[^0-9.]", "").try_cast("double")


def contains_pattern(c: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Whether the text contains ``pattern``; ASCII case is ignored on request."""
    if ignore_case:
        return F.coalesce(c.rlike("(?i)" + _regex_literal(pattern)), F.lit(False))
    return F.coalesce(c.contains(pattern), F.lit(False))


def quantity_from_text(c: Column, pattern: str = "banana", factor: float = 20.0,
                       ignore_case: bool = False) -> Column:
    """Number in the text, times ``factor`` when the text contains ``pattern``."""
    n = extract_number(c)
    return F.when(contains_pattern(c, pattern, ignore_case), n * F.lit(factor)).otherwise(n)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def split_csv_line(line: Column) -> Column:
    """Array of the raw fields of one CSV line; quotes are still in place.

    A quote opens or closes a quoted part, reading from the left, so a quote that is
    never closed keeps the rest of the line in one field. Lines without a double
    quote take a plain split. In the others, every other piece between quotes is
    unquoted; its commas are marked as ``"c`` and the quotes themselves as ``"q``,
    which no piece can hold, so the marked line splits in linear time.
    """
    marked = F.array_join(
        F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
            i % 2 == 0, F.replace(piece, F.lit(","), F.lit('"c'))).otherwise(piece)), '"q')
    quoted = F.transform(F.split(marked, '"c', -1), lambda field: F.replace(field, F.lit('"q'), F.lit('"')))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote_field(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    n = F.length(field)
    quoted = field.startswith('"') & field.endswith('"') & (n >= 2)
    inner = field.substr(F.lit(2), n - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def unquote_fields(fields: Column) -> Column:
    """``unquote_field`` applied to every element of an array of fields."""
    return F.transform(fields, unquote_field)


def null_if_token(c: Column, tokens: Iterable[str]) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else the text."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def parse_plain_int(c: Column) -> Column:
    """Integer from text that is a plain decimal integer, else NULL."""
    return F.when(c.rlike(_PLAIN_INTEGER), c.try_cast("int"))


def parse_plain_double(c: Column) -> Column:
    """Double from text that is a plain decimal number, else NULL."""
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))


def csv_field(c: Column) -> Column:
    """A value as one CSV field: quoted, with inner quotes doubled, only when it
    holds a comma, a double quote or a line break. NULL becomes an empty field."""
    s = c.cast("string")
    needs_quotes = s.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit(""))


def decimal_text(c: Column, digits: int) -> Column:
    """Plain decimal text of a double holding at most ``digits`` decimals.

    The text is the shortest one that reads back to the same double and always
    has a point: 102.0, 103.95. NaN and NULL give NULL.
    """
    d = c.cast("double")
    fixed = F.format_string(f"%.{digits}f", d) if digits > 0 else F.format_string("%.1f", d)
    trimmed = F.regexp_replace(fixed, "0+$", "")
    text = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string")).otherwise(text)

"""Expressions that split and type delivered CSV lines held as text.

A line is split at commas; a field opening with a double quote runs to its
closing quote, and a doubled quote inside stands for one. Fields bind to the
declared columns by position. The splitting uses Spark's own CSV parser
(``from_csv``); typing of doubles is strict, so only a decimal number or
``NaN`` becomes a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from severitas.schema import DECLARED_NAMES, DOUBLE_NAMES

# A decimal number as written in the delivered files: optional sign, digits
# with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = "NaN"

# One field more than declared, so that a record with extra fields is visible.
_SPLIT_WIDTH = len(DECLARED_NAMES) + 1
_TEXT_FIELDS = ", ".join(f"f{i} string" for i in range(_SPLIT_WIDTH))
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# One field after its separating comma: a quoted field (doubled quotes inside)
# or anything up to the next comma. A quote opens a field only right after a
# comma. Written as an unrolled loop with possessive quantifiers, so very long
# fields match without deep regex recursion.
_FIELD_AFTER_COMMA = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """An empty line (spaces only count as empty)."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """A struct ``f0 .. f49`` of the line's fields as text; empty fields are NULL."""
    return F.from_csv(line, _TEXT_FIELDS, _CSV_OPTIONS)


def field_count(line: Column) -> Column:
    """Number of fields on the line, commas inside quoted fields not counted."""
    return F.size(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1))


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def to_double(text: Column) -> Column:
    """'NaN' gives NaN, a decimal number its value, anything else NULL."""
    return (
        F.when(text == NAN_TEXT, F.lit(float("nan")))
        .when(is_decimal(text), text.try_cast("double"))
    )


def bad_number(text: Column) -> Column:
    """A non-empty field that is neither 'NaN' nor a decimal number."""
    return text.isNotNull() & (text != NAN_TEXT) & ~is_decimal(text)


def typed_record(fields: Column) -> list[Column]:
    """The 49 declared columns, lower-cased and typed, from a split struct."""
    out = []
    for i, name in enumerate(DECLARED_NAMES):
        text = fields[f"f{i}"]
        value = to_double(text) if name in DOUBLE_NAMES else text
        out.append(value.alias(name.lower()))
    return out


def any_bad_number(fields: Column) -> Column:
    flags = [
        bad_number(fields[f"f{i}"])
        for i, name in enumerate(DECLARED_NAMES)
        if name in DOUBLE_NAMES
    ]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def header_matches(fields: Column, count: Column) -> Column:
    """The header's fields equal the declared names, in order and case."""
    out = count == len(DECLARED_NAMES)
    for i, name in enumerate(DECLARED_NAMES):
        out = out & F.coalesce(fields[f"f{i}"] == F.lit(name), F.lit(False))
    return out

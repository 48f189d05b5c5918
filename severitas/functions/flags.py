"""Predicates that turn raw record text and measures into labels and indicators.

All are native Column expressions, so they stay inside whole-stage codegen and
never raise on odd input (ANSI mode included).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "present" for a road feature and "daytime" for a dusk column.
TRUE_TOKEN = "TRUE"
DAY_TOKEN = "Day"

_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal_above(c: str | Column, cutoff: int) -> Column:
    """True when the text, trimmed of spaces, is a whole number above ``cutoff``.

    False for a whole number at most ``cutoff``; NULL for anything else ('3.0',
    '2.5', 'x', '', NULL). Numbers too long for DECIMAL(38) compare by sign.
    """
    text = F.trim(_col(c))
    number = text.try_cast("decimal(38,0)")
    return F.when(
        text.rlike(_WHOLE_NUMBER),
        F.coalesce(number > F.lit(cutoff), ~text.startswith("-")),
    )


def ordinal_label(c: str | Column = "severity", cutoff: int = 2) -> Column:
    """Severe-accident label: severity 3 and 4 are severe."""
    return ordinal_above(c, cutoff)


def is_missing(c: str | Column, is_double: bool, nan_as_missing: bool = True) -> Column:
    """NULL, or NaN in a double column when ``nan_as_missing``; never NULL itself."""
    col = _col(c)
    if is_double and nan_as_missing:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def above(c: str | Column, cutoff: float) -> Column:
    """Strictly above ``cutoff``; NULL for a NULL or NaN measure."""
    col = _col(c)
    return F.when(~F.isnan(col), col > F.lit(cutoff))


def equals_level(c: str | Column, level: str) -> Column:
    """One level against the rest, matched exactly; NULL stays NULL."""
    return _col(c) == F.lit(level)


def is_token(c: str | Column, tokens: str | Iterable[str]) -> Column:
    """True for exactly one of ``tokens`` (case and spaces matter); NULL stays NULL."""
    if isinstance(tokens, str):
        return _col(c) == F.lit(tokens)
    return _col(c).isin(list(tokens))


def text_true(c: str | Column, tokens: str | Iterable[str] = TRUE_TOKEN) -> Column:
    return is_token(c, tokens)


def daytime(c: str | Column, tokens: str | Iterable[str] = DAY_TOKEN) -> Column:
    return is_token(c, tokens)


def as_int(flag: Column) -> Column:
    """A boolean as 0/1, NULL kept."""
    return flag.cast("int")


# A delivered time: "YYYY-MM-DD HH:MM:SS", sometimes with a fraction.
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}):[0-9]{2}:[0-9]{2}"


def hour_of(c: str | Column) -> Column:
    """The hour (0-23) of a delivered time text; NULL when the text is not such a time."""
    hour = F.regexp_extract(_col(c), _TIME_TEXT, 1)
    return F.when(hour != "", hour.cast("int"))

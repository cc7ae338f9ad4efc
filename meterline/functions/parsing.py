"""Strict parsing of text cells: numbers and trip times.

Both parsers are pure Spark expressions, so they stay inside whole-stage
codegen.  Text that does not match returns null instead of raising, which is
what cleaning needs under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, with Unicode's notion of white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

#: A plain ASCII decimal number: optional sign, digits with an optional
#: fraction (or a bare fraction), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: A trip time: yyyy-MM-dd HH:mm:ss, or with T in place of the space.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_blank(text: Column) -> Column:
    """True when a cell is null or holds only white space."""
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def _trimmed_match(text: Column, pattern: str) -> Column:
    """The text without surrounding white space if it then matches
    ``pattern`` (anchored), else null: one regular-expression pass."""
    body = pattern.removeprefix("^").removesuffix("$")
    found = F.regexp_extract(text, rf"(?U)^\s*({body})\s*$", 1)
    return F.when(found != "", found)


def parse_number(text: Column) -> Column:
    """The double value of a numeric cell, or null when it is not a number.

    Blank cells, NA/NaN spellings, units, thousands separators and non-ASCII
    digits all give null.
    """
    return _trimmed_match(text, NUMBER_TEXT).try_cast("double")


def parse_decimal(text: Column, digits: int, scale: int) -> Column:
    """The exact value of a numeric cell as a decimal, or null."""
    return _trimmed_match(text, NUMBER_TEXT).try_cast(f"decimal({digits},{scale})")


def no_nan(value: Column) -> Column:
    """Turn a NaN double into null (Spark treats NaN as a value > 0)."""
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_trip_time(text: Column) -> Column:
    """Parse a trip time into a zone-less timestamp, or null.

    Only ``yyyy-MM-dd HH:mm:ss`` (or ``T`` instead of the space) in ASCII
    digits naming a real calendar time is accepted; surrounding white space is
    ignored.  Built from its parts with ``try_make_timestamp_ntz`` so that no
    session time zone or daylight-saving gap can shift it.
    """
    t = _trimmed_match(text, TIME_TEXT)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    year, month, day = part(1, 4), part(6, 2), part(9, 2)
    hour, minute, second = part(12, 2), part(15, 2), part(18, 2)
    in_range = ((year >= 1) & (hour < 24) & (minute < 60) & (second < 60))
    return F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))

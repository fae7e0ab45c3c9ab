"""Strict parsing of text fields into numbers and instants.

Casts alone are too lenient for line formats (Spark trims white space and
accepts ``1d`` or ``Infinity``), so each parser checks the text's shape with
a regular expression first and then casts; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers, each for a whole field.
INT_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
UTC_SECONDS_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _is(c: Column, pattern: str) -> Column:
    """Whether the whole text has the shape; ``$`` would let a line break at the end pass."""
    return c.rlike(rf"\A{pattern}\z")


def parse_int32(col: Column | str) -> Column:
    """A 32-bit integer written as optional sign and digits, else null."""
    c = _c(col)
    return F.when(_is(c, INT_PATTERN), c.try_cast("int"))


def parse_decimal(col: Column | str, *, trim: bool = False, allow_nan: bool = False) -> Column:
    """A finite decimal number (``3``, ``-0.5``, ``1e3``), else null.
    Numbers too large for a double, such as ``1e999``, are not finite.

    ``trim`` allows white space around the number; ``allow_nan`` also
    accepts the text ``NaN``.
    """
    c = F.regexp_replace(_c(col), r"^\s+|\s+\z", "") if trim else _c(col)
    ok = _is(c, DECIMAL_PATTERN)
    if allow_nan:
        ok = ok | (c == "NaN")
    number = c.try_cast("double")
    return F.when(ok & (F.isnan(number) | (F.abs(number) < float("inf"))), number)


def parse_utc_seconds(col: Column | str) -> Column:
    """An instant written exactly as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC), else null."""
    c = _c(col)
    return F.when(_is(c, UTC_SECONDS_PATTERN),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def epoch_seconds_to_timestamp(col: Column | str) -> Column:
    """Fractional epoch seconds as a UTC instant, rounded to the microsecond."""
    return F.timestamp_micros(F.round(_c(col) * F.lit(1_000_000)).cast("long"))

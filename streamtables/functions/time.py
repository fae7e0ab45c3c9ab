"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_to_instant(name: str) -> Column:
    """A wall-clock ``timestamp_ntz`` column, read as UTC, as an instant."""
    micros = F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
    return F.timestamp_micros(micros)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def floor_time(col: Column | str, seconds: float) -> Column:
    """An instant floored to a multiple of ``seconds`` from the epoch."""
    step = int(round(seconds * 1_000_000))
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def flatten_window(df, window_col: str = "window", start: str = "window_start",
                   end: str = "window_end"):
    """Replace a ``window`` struct column by two plain instant columns."""
    cols = []
    for name in df.columns:
        if name == window_col:
            cols += [F.col(f"{window_col}.start").alias(start), F.col(f"{window_col}.end").alias(end)]
        else:
            cols.append(F.col(name))
    return df.select(*cols)

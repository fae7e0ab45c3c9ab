"""Event-time and arrival-time windows.

Windows are half-open ``[start, end)`` intervals aligned to the epoch, as
Spark's ``window`` makes them. A sliding window expands each row into
``size / slide`` copies before the aggregate; with built-in aggregates the
partial aggregate runs right after that expansion, so the copies never
cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.functions.time import flatten_window


def _seconds(text: str | int | float) -> str:
    return f"{text} seconds" if isinstance(text, (int, float)) else text


def with_event_time(df: DataFrame, col: str, delay: str | None) -> DataFrame:
    """Declare ``col`` as event time with a lateness ``delay`` (streams only)."""
    return df if delay is None else df.withWatermark(col, delay)


def window_of(time_col: str, size: str | int, slide: str | int | None = None) -> Column:
    """The epoch-aligned window(s) containing ``time_col``."""
    if slide is None:
        return F.window(F.col(time_col), _seconds(size))
    return F.window(F.col(time_col), _seconds(size), _seconds(slide))


def windowed(df: DataFrame, time_col: str, size: str | int, keys: Sequence[str | Column],
             measures: Mapping[str, Column], *, slide: str | int | None = None,
             delay: str | None = None, flatten: bool = True) -> DataFrame:
    """Aggregate per window of ``time_col`` and key.

    ``delay`` sets a watermark on ``time_col`` first (on a stream it drops
    rows for windows that have closed and evicts their state); ``None``
    keeps every row and all state. Rows with a null time fall in no window.
    ``flatten`` turns the window struct into ``window_start`` and
    ``window_end``.
    """
    src = with_event_time(df, time_col, delay)
    grouped = src.groupBy(window_of(time_col, size, slide).alias("window"), *keys).agg(
        *[expr.alias(name) for name, expr in measures.items()])
    return flatten_window(grouped) if flatten else grouped


def assign_windows(df: DataFrame, time_col: str, size: str | int, slide: str | int | None = None,
                   *, flatten: bool = True) -> DataFrame:
    """Attach to each row every window that contains it (one row per window)."""
    out = df.select(window_of(time_col, size, slide).alias("window"), *df.columns)
    return flatten_window(out) if flatten else out

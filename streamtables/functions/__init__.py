"""Column expressions: splitting, parsing, decoding and time helpers.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and push down like any other expression.
"""

from streamtables.functions.text import split_all, split_trimmed
from streamtables.functions.parse import (
    parse_decimal, parse_int32, parse_utc_seconds, epoch_seconds_to_timestamp,
)
from streamtables.functions.time import (
    flatten_window, ntz_to_instant, utc_date, floor_time,
)

__all__ = [
    "split_all", "split_trimmed", "parse_decimal", "parse_int32", "parse_utc_seconds",
    "epoch_seconds_to_timestamp", "flatten_window", "ntz_to_instant", "utc_date", "floor_time",
]

"""Splitting text on a literal separator.

Two tokenizers are in use and they differ only at the end of a line:
``split_all`` keeps every token, empty ones included (SQL ``split``);
``split_trimmed`` drops empty tokens at the end of the line, as the JVM's
``String.split`` does, so a line of only separators gives no token while an
empty line gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    """The separator as a literal Java regular expression."""
    return "\\Q" + sep + "\\E"


def split_all(col: Column | str, sep: str = " ") -> Column:
    """Every token between separators, keeping empty ones anywhere."""
    return F.split(F.col(col) if isinstance(col, str) else col, _quoted(sep), -1)


def split_trimmed(col: Column | str, sep: str = " ") -> Column:
    """Tokens with the empty ones at the end of the line removed."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, "(" + _quoted(sep) + ")+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, _quoted(sep), -1)))

"""User-defined keyed state on streams.

``fold_by_key`` runs a user fold over each key's new rows in every
micro-batch, with the key's previous state, and emits what the fold
yields. It is the escape hatch for state a built-in aggregate cannot
express; running sums, counts, means and extremes are cheaper as ordinary
streaming aggregates, whose partial buffers are the state.

The fold gets the key's rows as an iterator of pandas frames (Arrow
batches), so a key with many rows in one batch is streamed through the
fold rather than loaded at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout


def fold_by_key(df: DataFrame, keys: Sequence[str], fold: Callable, output_schema: str,
                state_schema: str, *, mode: str = "update",
                timeout: str = GroupStateTimeout.NoTimeout) -> DataFrame:
    """Apply ``fold(key, frames, state)`` per key and micro-batch.

    ``fold`` should be self-contained (built by a factory, importing only
    what every executor has) so that it can be shipped by value.
    """
    return df.groupBy(*keys).applyInPandasWithState(fold, output_schema, state_schema, mode, timeout)

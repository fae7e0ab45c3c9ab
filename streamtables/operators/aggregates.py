"""Keyed aggregates, numeric profiles and subtotals.

Every aggregate here is a built-in Spark aggregate, so Spark splits it into
a map-side partial and a final merge: only one partial row per key and
task crosses the shuffle, which keeps a hot key (one holding a third of all
rows) from flooding a single reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

Measures = Mapping[str, Column]


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key (a null key is a group of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Measures) -> DataFrame:
    """Several named aggregates in one pass; no keys gives one grand-total row."""
    cols = [expr.alias(name) for name, expr in measures.items()]
    if not keys:
        return df.agg(*cols)
    return df.groupBy(*keys).agg(*cols)


def numeric_profile(df: DataFrame, keys: Sequence[str], stats: Sequence[str] = ("min", "max", "sum", "avg"),
                    columns: Sequence[str] | None = None) -> DataFrame:
    """``<col>_<stat>`` for every numeric column, fused into one aggregate.

    Text, boolean and time columns are skipped; ``columns`` restricts the
    profile to the named numeric columns.
    """
    fns = {"min": F.min, "max": F.max, "sum": F.sum, "avg": F.avg}
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in keys]
    if columns is not None:
        numeric = [c for c in columns if c in numeric]
    measures = {f"{c}_{s}": fns[s](F.col(c)) for c in numeric for s in stats}
    return aggregate(df, keys, measures)


def subtotals(df: DataFrame, keys: Sequence[str], measures: Measures, *,
              kind: str = "rollup", sets: Sequence[Sequence[str]] | None = None,
              level: str = "grouping_id") -> DataFrame:
    """Aggregates at several key levels in one pass, with a level marker.

    ``kind`` is ``rollup`` (every key prefix and the grand total), ``cube``
    (every subset of the keys) or ``sets`` (the given grouping sets). The
    ``level`` column holds ``grouping_id()``: bit ``i`` is set when key
    ``i`` (counted from the right) is rolled up, so a subtotal's null key
    never looks like a real null. One scan and one shuffle serve all levels.
    """
    aggs = [expr.alias(name) for name, expr in measures.items()]
    aggs.append(F.grouping_id().alias(level))
    if kind == "rollup":
        out = df.rollup(*keys).agg(*aggs)
    elif kind == "cube":
        out = df.cube(*keys).agg(*aggs)
    elif kind == "sets":
        if not sets:
            raise ValueError("kind='sets' needs sets")
        out = df.groupingSets([[F.col(k) for k in s] for s in sets], *keys).agg(*aggs)
    else:
        raise ValueError(f"unknown subtotal kind {kind!r}")
    return out.withColumn(level, F.col(level).cast("long"))


def stack_levels(df: DataFrame, keys: Sequence[str], measures: Measures,
                 levels: Sequence[Sequence[str]]) -> DataFrame:
    """Separately grouped levels stacked by a positional union.

    Each level groups by a prefix or subset of ``keys``; the keys it does
    not group by are null-padded with the key's own type. This is the long
    form of :func:`subtotals` and scans the input once per level, so prefer
    ``subtotals`` unless each level must be its own query.
    """
    types = dict(df.dtypes)
    parts = []
    for level in levels:
        grouped = aggregate(df, list(level), measures)
        cols = [F.col(k) if k in level else F.lit(None).cast(types[k]).alias(k) for k in keys]
        parts.append(grouped.select(*cols, *measures.keys()))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out

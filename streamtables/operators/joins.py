"""Joins: dimension lookups and time-bounded (interval) matches.

``enrich`` joins rows to a dimension table. The dimension is broadcast
only after its size is checked against ``broadcast_max_rows``; a larger
dimension takes the ordinary shuffled join. On a stream the dimension is
static and each micro-batch is joined to it without state.

``interval_join`` is the streaming join of two watermarked streams with
equal keys and ``left_time <= right_time <= left_time + within``; Spark
buffers both sides by key and uses the time bound to evict state. It
compares a new row with every buffered row of its key, so where batches
cover much more time than ``within``, a time bucket belongs in the key.
``may_match`` drops stored rows that no such join could match.

``interval_pairs`` is the batch form of the same match. Joining on the
key alone would pair every row of a hot key with every other row of that
key before the time filter; instead both sides are cut into time buckets
of length ``within`` and joined on ``(key, bucket)``. A right row can only
match left rows of its own bucket or the one before, so each right row is
duplicated once and no pair outside a two-bucket neighbourhood is formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def small_enough(dim: DataFrame, max_rows: int) -> bool:
    """True when ``dim`` (a batch table) has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even on a
    dimension that turns out to be large.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def enrich(df: DataFrame, dim: DataFrame, condition: Column, how: str = "inner", *,
           keys: tuple[str, str] | None = None,
           broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``df`` to the dimension ``dim`` on ``condition``.

    ``how`` is ``inner``, ``left_outer`` or ``left_semi`` on a stream, and
    additionally ``right_outer`` or ``full_outer`` on tables. The dimension
    is broadcast when it is proven small.

    A right or full outer join cannot broadcast the dimension directly, and
    a shuffle on a key with only a few values (such as a department number)
    would put all facts in a few tasks. Given the equi-join ``keys``
    (fact column, dimension column), a small dimension is instead broadcast
    into an inner or left outer join, and the dimension rows no fact
    matched are added from the (small) set of matched keys.
    """
    small = broadcast_max_rows is not None and small_enough(dim, broadcast_max_rows)
    if how in ("right_outer", "full_outer") and small and keys is not None:
        fact_key, dim_key = keys
        joined = df.join(F.broadcast(dim), condition, "inner" if how == "right_outer" else "left_outer")
        matched = df.select(F.col(fact_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        lonely = dim.join(matched, dim[dim_key] == matched["__k"], "left_anti")
        padding = [F.lit(None).cast(t).alias(c) for c, t in df.dtypes]
        return joined.unionByName(lonely.select(*padding, *dim.columns))
    if small and how in ("inner", "left_outer", "left_semi", "left_anti"):
        dim = F.broadcast(dim)
    return df.join(dim, condition, how)


def salted_join(left: DataFrame, right: DataFrame, key: str, buckets: int) -> DataFrame:
    """Equi-join on ``key`` with every key spread over ``buckets`` tasks.

    Each left row goes to one bucket chosen by a hash of the whole row
    (repeatable after a failure); each right row is copied into every
    bucket. A key holding a third of all rows then costs ``buckets`` tasks
    instead of one, at the price of ``buckets`` copies of the right side,
    so the smaller side belongs on the right. Works on streams too.
    """
    if buckets <= 1:
        return left.join(right, key)
    salted_left = left.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]),
                                                   F.lit(buckets)).cast("int"))
    salted_right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_left.join(salted_right, [key, "__salt"]).drop("__salt")


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                  times: tuple[str, str], within: str, delays: tuple[str, str] | None = None,
                  how: str = "inner", bucket_seconds: int | None = None) -> DataFrame:
    """Streaming interval join: equal keys and
    ``left_time <= right_time <= left_time + within`` (both ends inclusive).

    ``delays`` sets each side's watermark; outer rows appear once the
    watermark rules out a match.

    With ``bucket_seconds`` rows also join on a time bucket of that length,
    which spreads a hot key over tasks. A right row less than ``within``
    into its bucket is copied to the one before, so unmatched right rows
    cannot be told and ``how`` is ``inner``, ``left_outer`` or ``left_semi``.
    """
    lt, rt = times
    if delays is not None:
        left = left.withWatermark(lt, delays[0])
        right = right.withWatermark(rt, delays[1])
    cond = F.lit(True)
    for lk, rk in keys:
        cond = cond & (left[lk] == right[rk])
    if bucket_seconds is not None:
        if how not in ("inner", "left_outer", "left_semi"):
            raise ValueError(f"a {how} join cannot use time buckets")
        right = right.withColumn("__bucket", _reached_buckets(rt, within, bucket_seconds))
        cond = cond & (_bucket(left[lt], bucket_seconds) == right["__bucket"])
    cond = cond & (right[rt] >= left[lt]) & (right[rt] <= left[lt] + F.expr(f"INTERVAL {within}"))
    return left.join(right, cond, how).drop("__bucket")


def may_match(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, within: str,
              bucket_seconds: int) -> DataFrame:
    """The ``left`` rows that an interval join with ``right`` could match (batch tables).

    Keeps, with their repeats, the rows whose key has a right row in reach of
    their time bucket. Those without any would only fill the join's state.
    """
    reached = right.select(key, _reached_buckets(right_time, within, bucket_seconds).alias("__bucket")).distinct()
    return (left.withColumn("__bucket", _bucket(left_time, bucket_seconds))
            .join(reached, [key, "__bucket"], "left_semi").drop("__bucket"))


def _bucket(time: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)).cast("long")


def _reached_buckets(right_time: str, within: str, seconds: int) -> Column:
    """One row for every bucket in which a right row's matches can lie."""
    earliest = F.col(right_time) - F.expr(f"INTERVAL {within}")
    return F.explode(F.sequence(_bucket(earliest, seconds), _bucket(right_time, seconds)))


def interval_pairs(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                   within_seconds: int) -> DataFrame:
    """All ``(left, right)`` row pairs with equal ``key`` and
    ``left_time <= right_time <= left_time + within_seconds`` (batch tables).

    Column names of the two sides must not clash except ``key``; the output
    has one ``key`` column and every other column of both sides.
    """
    lb = left.where(F.col(left_time).isNotNull()).withColumn("__bucket", _bucket(left_time, within_seconds))
    shifted = (right.where(F.col(right_time).isNotNull())
               .withColumn("__rb", _bucket(right_time, within_seconds))
               .withColumn("__bucket", F.explode(F.array(F.col("__rb"), F.col("__rb") - 1)))
               .drop("__rb"))
    bound = F.expr(f"INTERVAL {within_seconds} SECONDS")
    joined = lb.join(shifted, [key, "__bucket"], "inner")
    return joined.where((F.col(right_time) >= F.col(left_time))
                        & (F.col(right_time) <= F.col(left_time) + bound)).drop("__bucket")

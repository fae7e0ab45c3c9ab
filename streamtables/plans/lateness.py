"""How late rows arrive, to choose watermark delays.

A row's lag is how far it trails the newest event time that had arrived
before it. A watermark with a delay below that lag would have passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.plans.metrics import DECODED_METRICS_SQL, decode_metrics
from streamtables.sources.tables import read_table
from streamtables.streaming import replay

SHARES = {"lag_p50": 500, "lag_p99": 990, "lag_p999": 999}  # in thousandths
BUCKET_MICROS = 1_000_000


def lags(rows: DataFrame, arrival: str, event_time: str) -> DataFrame:
    """The lag of every row in microseconds; rows with equal arrival times don't count for each other."""
    timed = rows.select(F.col(arrival).alias("batch"), F.col(event_time).alias("event_time")).where("event_time is not null")
    newest = replay.batch_watermarks([replay.TimedInput(timed, "event_time", 0)])
    behind = F.unix_micros("watermark") - F.unix_micros("event_time")
    return replay.tag_watermark(timed, newest).select(F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).alias("lag"))


def lag_profile(inputs: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Rows, exact percentiles of the lag, greatest lag and late rows of each input.

    ``inputs`` gives each input's lags and its present delay in seconds.
    Equal lags are counted first. The second that holds a percentile is found
    from counts per second, and only within it are lags sorted, so no task
    sorts an input's lags.
    """
    tagged = None
    for name, (found, delay) in inputs.items():
        part = found.select(F.lit(name).alias("input"), "lag", (F.col("lag") > delay * 1_000_000).alias("late"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = replay.materialize(tagged.groupBy("input", "lag", "late").agg(F.count(F.lit(1)).alias("n"))
                                .withColumn("second", F.floor(F.col("lag") / F.lit(BUCKET_MICROS))))
    totals = counts.groupBy("input").agg(F.sum("n").alias("rows"), F.max("lag").alias("lag_max"),
                                         F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late"))
    over_seconds = Window.partitionBy("input").orderBy("second")
    seconds = (counts.groupBy("input", "second").agg(F.sum("n").alias("here"))
               .withColumn("upto", F.sum("here").over(over_seconds)).join(F.broadcast(totals), "input"))
    reaches = lambda upto, share: F.col(upto) * 1000 >= F.col("rows") * share
    holding = [~reaches("before", s) & reaches("upto", s) for s in SHARES.values()]
    seconds = (seconds.withColumn("before", F.col("upto") - F.col("here")).where(holding[0] | holding[1] | holding[2])
               .select("input", "second", "before", "rows"))  # three a input at most
    within = Window.partitionBy("input", "second").orderBy("lag")
    exact = (counts.drop("late").join(F.broadcast(seconds), ["input", "second"])
             .withColumn("upto", F.col("before") + F.sum("n").over(within))
             .groupBy("input").agg(*[F.min(F.when(reaches("upto", s), F.col("lag"))).alias(name) for name, s in SHARES.items()]))
    return totals.join(exact, "input").select("input", "rows", *SHARES, "lag_max", "late")


def watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far rows trail the newest event time seen, per watermarked input, and how many its present delay loses."""
    table = lambda name: read_table(spark, data_dir, name)
    return lag_profile({
        "metrics": (lags(decode_metrics(table("topic_records")), "record_time", "event_time"), 600),
        "stock_ticks": (lags(table("stock_ticks"), "arrival_time", "tick_time"), 7200),
        "impressions": (lags(table("impressions"), "arrival_time", "impression_time"), 60),
        "ad_clicks": (lags(table("ad_clicks"), "arrival_time", "click_time"), 120)})


# Reference SQL (DuckDB) over views named topic_records, stock_ticks, impressions and ad_clicks.
WATERMARK_LAG_SQL = f"""
WITH e AS (SELECT 'metrics' AS input, record_time AS a, event_time AS t, 600 AS delay FROM ({DECODED_METRICS_SQL})
  UNION ALL SELECT 'stock_ticks', arrival_time, tick_time, 7200 FROM stock_ticks
  UNION ALL SELECT 'impressions', arrival_time, impression_time, 60 FROM impressions
  UNION ALL SELECT 'ad_clicks', arrival_time, click_time, 120 FROM ad_clicks),
b AS (SELECT input, a, max(max(t)) OVER (PARTITION BY input ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM e WHERE t IS NOT NULL GROUP BY input, a),
l AS (SELECT input, delay, greatest(coalesce(epoch_us(newest) - epoch_us(t), 0), 0) AS lag FROM e JOIN b USING (input, a) WHERE t IS NOT NULL)
SELECT input, count(*) AS rows, quantile_disc(lag, 0.5) AS lag_p50, quantile_disc(lag, 0.99) AS lag_p99,
       quantile_disc(lag, 0.999) AS lag_p999, max(lag) AS lag_max, count(*) FILTER (WHERE lag > delay * 1000000::BIGINT) AS late
FROM l GROUP BY input
"""

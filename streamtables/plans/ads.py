"""Ad impressions and clicks: matching, attribution and click-through.

A click is attributed to an impression of the same ad shown at most one
minute earlier (both ends inclusive). The streaming attribution job
watermarks impressions by 1 minute and clicks by 2 minutes.
``attribute_history`` runs that job over stored rows, and
``attribution_replay`` works out the same rows in one batch job.

Popular ads are shown far more often than others. Every batch match goes
through ``interval_pairs``, which joins on (ad, one-minute bucket), so a
hot ad is spread over all its buckets and no pair outside a two-minute
neighbourhood is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.joins import interval_join, interval_pairs, may_match, salted_join
from streamtables.operators.records import sample_rows
from streamtables.operators.windows import windowed
from streamtables.session import run_folder
from streamtables.sources.replays import land_in_order, replay_files, replay_in_order
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming import replay
from streamtables.streaming.sinks import drain, write_stream

WITHIN_SECONDS = 60
PAIR_COLUMNS = ["impressionAdId", "impressionTime", "clickAdId", "clickTime"]
IMP_COLS = ["ad_id", "impression_time", "arrival_time"]
CLK_COLS = ["ad_id", "click_time", "arrival_time"]


def _impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


# ---------------------------------------------------------------- unbounded matching

def match_all(impressions: DataFrame, clicks: DataFrame, buckets: int = 8) -> DataFrame:
    """Every (impression, click) pair of the same ad, however far apart.

    The join is salted: each ad's impressions are spread over ``buckets``
    tasks and its (fewer) clicks copied to each, so a popular ad does not
    land in one task. On streams nothing expires: both sides are kept in
    state forever.
    """
    imp = impressions.select("ad_id", "impression_time")
    clk = clicks.select("ad_id", "click_time")
    return salted_join(imp, clk, "ad_id", buckets).select("ad_id", "impression_time", "click_time")


def match_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both tables as streams and join them without a time bound, in
    append mode, into a Parquet table."""
    work = run_folder(spark, "match_clicks")
    pairs = match_all(stream_table(spark, data_dir, "impressions"), stream_table(spark, data_dir, "ad_clicks"))
    drain(write_stream(pairs, "parquet", mode="append", checkpoint=f"{work}/checkpoint",
                       path=f"{work}/table", trigger="available_now"))
    return spark.read.parquet(f"{work}/table").select("ad_id", "impression_time", "click_time")


def replay_impressions(impressions: DataFrame, files: str, table: str, checkpoint: str, *, n_files: int = 8,
                       files_per_trigger: int = 2) -> None:
    """Offer impressions as a stream in arrival order, ``files_per_trigger``
    files a batch, appending every row once to a Parquet table.

    ``files`` is the folder for the ordered files. The checkpoint makes a
    rerun take only files it has not offered yet.
    """
    stream = replay_in_order(impressions.select(*IMP_COLS), files, "arrival_time", n_files, files_per_trigger)
    drain(write_stream(stream, "parquet", mode="append", checkpoint=checkpoint, path=table, trigger="available_now"))


def impression_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impressions replayed in arrival order, collected into a table."""
    work = run_folder(spark, "impression_replay")
    replay_impressions(_impressions(spark, data_dir), f"{work}/files", f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*IMP_COLS)


# ---------------------------------------------------------------- streaming attribution

def attribution_stream(impressions: DataFrame, clicks: DataFrame, how: str = "inner",
                       bucket_seconds: int | None = None) -> DataFrame:
    """The streaming interval join with watermarks of 1 and 2 minutes."""
    imp = impressions.select(F.col("ad_id").alias("impressionAdId"),
                             F.col("impression_time").alias("impressionTime"))
    clk = clicks.select(F.col("ad_id").alias("clickAdId"), F.col("click_time").alias("clickTime"))
    joined = interval_join(imp, clk, [("impressionAdId", "clickAdId")], ("impressionTime", "clickTime"),
                           "1 minute", delays=("1 minute", "2 minutes"), how=how, bucket_seconds=bucket_seconds)
    if how == "left_semi":
        return joined.select("impressionAdId", "impressionTime")
    return joined.select(*PAIR_COLUMNS)


def run_attribution(impressions: DataFrame, clicks: DataFrame, table: str, checkpoint: str, *,
                    how: str = "inner", trigger: str | None = "available_now", bucket_seconds: int | None = None):
    """The live attribution job: both streams watermarked (1 and 2 minutes),
    matches appended to a Parquet table; join state lives in the checkpoint,
    so a rerun resumes where it stopped. A checkpoint belongs to one
    ``bucket_seconds``. Returns the query."""
    query = write_stream(attribution_stream(impressions, clicks, how, bucket_seconds), "parquet", mode="append",
                         checkpoint=checkpoint, path=table, trigger=trigger)
    if trigger == "available_now":
        drain(query)
    return query


# ---------------------------------------------------------------- batch replay

def timely_rows(impressions: DataFrame, clicks: DataFrame, batch_seconds: int = 10,
                delays: tuple[int, int] = (60, 120), late_by: str = "current"):
    """Rows the live join keeps, and the final watermark.

    Batches are arrival times floored to ``batch_seconds``; a row is late
    when its event time is below its batch's watermark (the smaller of the
    two inputs' greatest earlier event time minus their delays). With
    ``late_by="previous"`` the batch before's watermark counts, and a row at
    exactly that time is late too.
    """
    imp = impressions.withColumn("batch", replay.batch_by_arrival("arrival_time", batch_seconds))
    clk = clicks.withColumn("batch", replay.batch_by_arrival("arrival_time", batch_seconds))
    inputs = [replay.TimedInput(imp, "impression_time", delays[0]),
              replay.TimedInput(clk, "click_time", delays[1])]
    marks, closed_by = replay.watermarks(inputs, late_by=late_by)

    def timely(rows: DataFrame, event_time: str) -> DataFrame:
        above = F.col(event_time) > F.col("watermark")
        if late_by == "current":
            above = above | (F.col(event_time) == F.col("watermark"))
        return replay.tag_watermark(rows, marks).where(F.col("watermark").isNull() | above).drop("batch", "watermark")

    return timely(imp, "impression_time"), timely(clk, "click_time"), closed_by


def late_rows(impressions: DataFrame, clicks: DataFrame, batch_seconds: int = 10,
              delays: tuple[int, int] = (60, 120)) -> DataFrame:
    """Impressions and clicks the attribution stream drops as late: every
    row whose event time is below its batch's watermark, with ``side``,
    the row's columns and that watermark. Repeated rows are listed each time."""
    imp = (impressions.withColumn("batch", replay.batch_by_arrival("arrival_time", batch_seconds))
           .withColumnRenamed("impression_time", "event_time"))
    clk = (clicks.withColumn("batch", replay.batch_by_arrival("arrival_time", batch_seconds))
           .withColumnRenamed("click_time", "event_time"))
    marks, _ = replay.watermarks([replay.TimedInput(imp, "event_time", delays[0]),
                                  replay.TimedInput(clk, "event_time", delays[1])])
    parts = []
    for side, rows in (("impression", imp), ("click", clk)):
        late = (replay.tag_watermark(rows, marks)
                .where(F.col("watermark").isNotNull() & (F.col("event_time") < F.col("watermark"))))
        parts.append(late.select(F.lit(side).alias("side"), "ad_id", "event_time", "arrival_time",
                                 "watermark"))
    return parts[0].unionByName(parts[1])


def late_attribution_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the click attribution stream discards as too late, for monitoring."""
    return late_rows(_impressions(spark, data_dir), _clicks(spark, data_dir))


def _pairs(imp: DataFrame, clk: DataFrame) -> DataFrame:
    left = imp.withColumnRenamed("impressionAdId", "ad_id")
    right = clk.withColumn("ad_id", F.col("clickAdId"))
    return (interval_pairs(left, right, "ad_id", "impressionTime", "clickTime", WITHIN_SECONDS)
            .select(F.col("ad_id").alias("impressionAdId"), "impressionTime", "clickAdId", "clickTime"))


def attribution_replay(impressions: DataFrame, clicks: DataFrame, how: str = "inner", *,
                       late_by: str = "current") -> DataFrame:
    """What the streaming attribution join emits over the whole history.

    ``inner`` gives every matching pair of kept rows; ``left_outer`` adds the
    kept impressions without a click whose match window ended before the
    final watermark; ``right_outer`` adds the kept clicks without an
    impression older than the final watermark; ``full_outer`` adds both;
    ``left_semi`` lists each kept impression with a match once per copy.
    """
    imp, clk, closed = timely_rows(impressions, clicks, late_by=late_by)
    imp = imp.select(F.col("ad_id").alias("impressionAdId"), F.col("impression_time").alias("impressionTime"))
    clk = clk.select(F.col("ad_id").alias("clickAdId"), F.col("click_time").alias("clickTime"))
    pairs = _pairs(imp, clk)
    if how == "inner":
        return pairs
    # The outer forms read the matches up to three times: compute the
    # shuffled interval join once and cut its lineage.
    pairs = replay.materialize(pairs)
    matched_imp = pairs.select("impressionAdId", "impressionTime").distinct()
    if how == "left_semi":
        return imp.join(matched_imp, ["impressionAdId", "impressionTime"], "left_semi")
    parts = [pairs]
    if how in ("left_outer", "full_outer"):
        lonely = (imp.join(matched_imp, ["impressionAdId", "impressionTime"], "left_anti")
                  .where(F.col("impressionTime") + F.expr("INTERVAL 1 MINUTE") < closed))
        parts.append(lonely.select("impressionAdId", "impressionTime",
                                   F.lit(None).cast("long").alias("clickAdId"),
                                   F.lit(None).cast("timestamp").alias("clickTime")))
    if how in ("right_outer", "full_outer"):
        matched_clk = pairs.select("clickAdId", "clickTime").distinct()
        lonely = (clk.join(matched_clk, ["clickAdId", "clickTime"], "left_anti")
                  .where(F.col("clickTime") < closed))
        parts.append(lonely.select(F.lit(None).cast("long").alias("impressionAdId"),
                                   F.lit(None).cast("timestamp").alias("impressionTime"),
                                   "clickAdId", "clickTime"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPLAY_FILES = 3
# Long batches join on ad and time bucket. Ten times the match window: one click in ten is copied.
REPLAY_BUCKET_SECONDS = 10 * WITHIN_SECONDS


def attribute_history(impressions: DataFrame, clicks: DataFrame, work: str, how: str = "inner", *,
                      late_by: str = "current", files: int = REPLAY_FILES) -> DataFrame:
    """Run the live attribution job over stored rows and return the table it wrote.

    Live batches are cut every 10 seconds. Rows that are late by those batches
    are dropped first; the others are replayed in ``files`` stretches of
    arrival time, both sides in step, so the history needs a few large batches
    instead of thousands. State and offsets are in ``work``: when the job
    fails, starting it again with the same checkpoint goes on from there.

    Such a batch covers days, and the join would compare each click with all
    impressions of its ad in them. Where only matches count, the join is
    therefore by time bucket too, and impressions without a click near them
    are left out of its state.
    """
    imp, clk, _ = timely_rows(impressions.select(*IMP_COLS), clicks.select(*CLK_COLS), late_by=late_by)
    bucket_seconds = REPLAY_BUCKET_SECONDS if how in ("inner", "left_semi") else None
    if bucket_seconds:
        # Landing rows in order reads them twice: once to find the stretches.
        imp = replay.materialize(may_match(imp, clk, "ad_id", "impression_time", "click_time", "1 minute",
                                           bucket_seconds))
    both = (imp.withColumn("side", F.lit("impression"))
            .unionByName(clk.withColumn("side", F.lit("click")), allowMissingColumns=True))
    land_in_order(both, f"{work}/files", "arrival_time", files)
    side = lambda name: replay_files(both.sparkSession, f"{work}/files", both.schema).where(F.col("side") == name)
    run_attribution(side("impression"), side("click"), f"{work}/table", f"{work}/checkpoint", how=how,
                    bucket_seconds=bucket_seconds)
    return both.sparkSession.read.parquet(f"{work}/table")


def _attributed(spark: SparkSession, data_dir: str, how: str, late_by: str = "current") -> DataFrame:
    return attribute_history(_impressions(spark, data_dir), _clicks(spark, data_dir),
                             run_folder(spark, f"attribute_clicks_{how}"), how, late_by=late_by)


def attribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks matched to impressions of the same ad shown at most a minute earlier, by the watermarked stream."""
    return _attributed(spark, data_dir, "inner")


def attribute_clicks_spark4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same with rows judged late by the watermark of the batch before, as Spark 4 does."""
    return _attributed(spark, data_dir, "inner", late_by="previous")


def attribute_clicks_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution plus impressions that got no click, once the watermark rules a click out."""
    return _attributed(spark, data_dir, "left_outer")


def attribute_clicks_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution plus clicks that no impression explains, once the watermark rules one out."""
    return _attributed(spark, data_dir, "right_outer")


def attribute_clicks_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer attribution: matches, unclicked impressions and unexplained clicks once the watermark rules a match out."""
    return _attributed(spark, data_dir, "full_outer")


def attribute_clicks_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions that received at least one click within a minute, each kept copy once."""
    return _attributed(spark, data_dir, "left_semi")


# ---------------------------------------------------------------- history reports


def _distinct_pairs(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """(distinct impression row, distinct click row) pairs within a minute."""
    imp = impressions.select(*IMP_COLS).distinct().withColumnRenamed("arrival_time", "imp_arrival")
    clk = clicks.select(*CLK_COLS).distinct().withColumnRenamed("arrival_time", "click_arrival")
    return interval_pairs(imp, clk, "ad_id", "impression_time", "click_time", WITHIN_SECONDS)


def click_through(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct impressions, attributable distinct clicks and their ratio per ad."""
    shown = impressions.select(*IMP_COLS).distinct().groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("impressions"))
    clicked = (_distinct_pairs(impressions, clicks)
               .select("ad_id", "click_time", "click_arrival").distinct()
               .groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    out = shown.join(clicked, "ad_id", "left").fillna(0, ["clicks"])
    return out.select("ad_id", "impressions", F.col("clicks").cast("long").alias("clicks"),
                      (F.col("clicks") / F.col("impressions")).alias("ctr"))


def ad_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad over the whole history: distinct impressions, distinct clicks within a minute of one, and their ratio."""
    return click_through(_impressions(spark, data_dir), _clicks(spark, data_dir))


def unexplained_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct clicks that no impression in the preceding minute explains,
    with ``unknown_ad`` or ``no_recent_impression``."""
    distinct_clicks = clicks.select(*CLK_COLS).distinct()
    explained = (_distinct_pairs(impressions, clicks)
                 .select("ad_id", "click_time", F.col("click_arrival").alias("arrival_time")).distinct())
    lonely = distinct_clicks.join(explained, CLK_COLS, "left_anti")
    shown_ads = impressions.select("ad_id").distinct().withColumn("__shown", F.lit(True))
    out = lonely.join(shown_ads, "ad_id", "left")
    return out.select(*CLK_COLS, F.when(F.col("__shown"), F.lit("no_recent_impression"))
                      .otherwise(F.lit("unknown_ad")).alias("reason"))


def clicks_without_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicks no impression of the same ad in the preceding minute explains, with the reason."""
    return unexplained_clicks(_impressions(spark, data_dir), _clicks(spark, data_dir))


def hourly_attribution(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per hour of impression time: distinct impressions, those clicked within
    a minute, and the number of matching (impression, click) pairs."""
    imp = impressions.select(*IMP_COLS).distinct()
    per_imp = (_distinct_pairs(impressions, clicks)
               .groupBy("ad_id", "impression_time", "imp_arrival")
               .agg(F.count(F.lit(1)).alias("__pairs"))
               .withColumnRenamed("imp_arrival", "arrival_time"))
    tagged = imp.join(per_imp, IMP_COLS, "left")
    out = windowed(tagged, "impression_time", "1 hour", [], {
        "impressions": F.count(F.lit(1)),
        "clicked": F.count(F.col("__pairs")),
        "pairs": F.coalesce(F.sum("__pairs"), F.lit(0)).cast("long"),
    })
    return out.select("window_start", "window_end", "impressions", "clicked", "pairs")


def hourly_ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of impression time: impressions, impressions clicked within a minute, and matching pairs."""
    return hourly_attribution(_impressions(spark, data_dir), _clicks(spark, data_dir))


def sample_clicks(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A tenth of the click stream, each row kept independently."""
    return sample_rows(_clicks(spark, data_dir), 0.1, seed=seed).select(*CLK_COLS)


# Reference SQL (DuckDB) over views named impressions and ad_clicks.
IMPRESSION_REPLAY_SQL = "SELECT ad_id, impression_time, arrival_time FROM impressions"

MATCH_CLICKS_SQL = """
SELECT i.ad_id, i.impression_time, c.click_time FROM impressions i JOIN ad_clicks c USING (ad_id)
"""

_KEPT_SQL = """
WITH ib AS (SELECT *, time_bucket(INTERVAL 10 SECOND, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch FROM impressions),
cb AS (SELECT *, time_bucket(INTERVAL 10 SECOND, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch FROM ad_clicks),
b AS (SELECT batch, max(mi) AS mi, max(mc) AS mc FROM (
        SELECT batch, max(impression_time) AS mi, NULL::TIMESTAMPTZ AS mc FROM ib GROUP BY batch
        UNION ALL SELECT batch, NULL, max(click_time) FROM cb GROUP BY batch) GROUP BY batch),
w AS (SELECT batch,
             max(mi) OVER p - INTERVAL 1 MINUTE AS wi, max(mc) OVER p - INTERVAL 2 MINUTE AS wc
      FROM b WINDOW p AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
wm AS (SELECT batch, CASE WHEN wi IS NULL OR wc IS NULL THEN NULL ELSE least(wi, wc) END AS wm FROM w),
ik AS (SELECT ib.ad_id, ib.impression_time FROM ib JOIN wm USING (batch) WHERE wm IS NULL OR impression_time >= wm),
ck AS (SELECT cb.ad_id, cb.click_time FROM cb JOIN wm USING (batch) WHERE wm IS NULL OR click_time >= wm),
fw AS (SELECT least((SELECT max(impression_time) FROM impressions) - INTERVAL 1 MINUTE,
                    (SELECT max(click_time) FROM ad_clicks) - INTERVAL 2 MINUTE) AS w),
pairs AS (SELECT ik.ad_id AS impressionAdId, ik.impression_time AS impressionTime,
                 ck.ad_id AS clickAdId, ck.click_time AS clickTime
          FROM ik JOIN ck ON ik.ad_id = ck.ad_id AND ck.click_time >= ik.impression_time
                         AND ck.click_time <= ik.impression_time + INTERVAL 1 MINUTE),
li AS (SELECT ad_id AS impressionAdId, impression_time AS impressionTime, NULL::BIGINT AS clickAdId, NULL::TIMESTAMPTZ AS clickTime
       FROM ik WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.impressionAdId = ik.ad_id AND p.impressionTime = ik.impression_time)
         AND impression_time + INTERVAL 1 MINUTE < (SELECT w FROM fw)),
lc AS (SELECT NULL::BIGINT, NULL::TIMESTAMPTZ, ad_id, click_time
       FROM ck WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.clickAdId = ck.ad_id AND p.clickTime = ck.click_time)
         AND click_time < (SELECT w FROM fw))
"""

ATTRIBUTE_CLICKS_SQL = _KEPT_SQL + "SELECT * FROM pairs"
LATE_ATTRIBUTION_ROWS_SQL = _KEPT_SQL + """
SELECT 'impression' AS side, ad_id, impression_time AS event_time, arrival_time, wm AS watermark
FROM ib JOIN wm USING (batch) WHERE impression_time < wm
UNION ALL
SELECT 'click', ad_id, click_time, arrival_time, wm FROM cb JOIN wm USING (batch) WHERE click_time < wm
"""
ATTRIBUTE_CLICKS_SPARK4_SQL = _KEPT_SQL + """,
pm AS (SELECT batch, lag(wm) OVER (ORDER BY batch) AS wm FROM wm)
SELECT i.ad_id AS impressionAdId, impression_time AS impressionTime, c.ad_id AS clickAdId, click_time AS clickTime
FROM (SELECT ib.* FROM ib JOIN pm USING (batch) WHERE wm IS NULL OR impression_time > wm) i
JOIN (SELECT cb.* FROM cb JOIN pm USING (batch) WHERE wm IS NULL OR click_time > wm) c
  ON i.ad_id = c.ad_id AND click_time BETWEEN impression_time AND impression_time + INTERVAL 1 MINUTE
"""
ATTRIBUTE_CLICKS_LEFT_SQL = _KEPT_SQL + "SELECT * FROM pairs UNION ALL SELECT * FROM li"
ATTRIBUTE_CLICKS_RIGHT_SQL = _KEPT_SQL + "SELECT * FROM pairs UNION ALL SELECT * FROM lc"
ATTRIBUTE_CLICKS_FULL_SQL = _KEPT_SQL + "SELECT * FROM pairs UNION ALL SELECT * FROM li UNION ALL SELECT * FROM lc"
ATTRIBUTE_CLICKS_SEMI_SQL = _KEPT_SQL + """
SELECT ad_id AS impressionAdId, impression_time AS impressionTime FROM ik
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.impressionAdId = ik.ad_id AND p.impressionTime = ik.impression_time)
"""

_DISTINCT_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT ad_id, impression_time, arrival_time FROM impressions),
c AS (SELECT DISTINCT ad_id, click_time, arrival_time FROM ad_clicks),
p AS (SELECT i.ad_id, i.impression_time, i.arrival_time AS ia, c.click_time, c.arrival_time AS ca
      FROM i JOIN c ON i.ad_id = c.ad_id AND c.click_time >= i.impression_time
                   AND c.click_time <= i.impression_time + INTERVAL 1 MINUTE)
"""

AD_CLICK_THROUGH_SQL = _DISTINCT_PAIRS_SQL + """,
s AS (SELECT ad_id, count(*) AS impressions FROM i GROUP BY ad_id),
k AS (SELECT ad_id, count(*) AS clicks FROM (SELECT DISTINCT ad_id, click_time, ca FROM p) GROUP BY ad_id)
SELECT s.ad_id, s.impressions, coalesce(k.clicks, 0) AS clicks, coalesce(k.clicks, 0) / s.impressions AS ctr
FROM s LEFT JOIN k USING (ad_id)
"""

CLICKS_WITHOUT_IMPRESSION_SQL = _DISTINCT_PAIRS_SQL + """
SELECT c.ad_id, c.click_time, c.arrival_time,
       CASE WHEN c.ad_id IN (SELECT ad_id FROM impressions) THEN 'no_recent_impression' ELSE 'unknown_ad' END AS reason
FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ad_id = c.ad_id AND p.click_time = c.click_time AND p.ca = c.arrival_time)
"""

HOURLY_AD_ATTRIBUTION_SQL = _DISTINCT_PAIRS_SQL + """,
per AS (SELECT ad_id, impression_time, ia, count(*) AS n FROM p GROUP BY ALL),
t AS (SELECT i.*, per.n FROM i LEFT JOIN per ON i.ad_id = per.ad_id AND i.impression_time = per.impression_time AND i.arrival_time = per.ia)
SELECT time_bucket(INTERVAL 1 HOUR, impression_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 HOUR, impression_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR AS window_end,
       count(*) AS impressions, count(n) AS clicked, CAST(coalesce(sum(n), 0) AS BIGINT) AS pairs
FROM t GROUP BY ALL
"""

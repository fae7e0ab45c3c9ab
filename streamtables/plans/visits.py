"""Visits to the site: a user's clicks without a break of over 30 minutes.

Visits don't depend on the order in which clicks arrive: a late click can
extend a visit or join two. ``click_sessions`` finds them over the whole
history; ``visits_stream`` is the live form, which closes a visit once the
watermark has passed its end. Purchases are credited to the page that the
user clicked last, or to the page on which the visit began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.timelines import latest_before, with_sessions
from streamtables.plans.clicks import ACCEPTED_CLICKS_SQL, accepted_clicks
from streamtables.plans.transactions import UNIQUE_TRANSACTIONS_SQL, decode_transaction_records, first_records
from streamtables.sources.tables import read_table
from streamtables.streaming.replay import materialize
from streamtables.streaming.sinks import write_stream

GAP_SECONDS = 1800
VISIT_COLUMNS = ["userId", "session_start", "session_end", "clicks", "pages"]


def visits(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per visit: its user, first and last click, clicks, different pages and landing page.

    Repeated lines are counted before clicks are sorted, so a user who sends
    the same line over and over costs one row a second and page.
    """
    clicks = accepted_clicks(lines).groupBy("userId", "click_time", "url").agg(F.count(F.lit(1)).alias("clicks"))
    return (with_sessions(clicks, "userId", "click_time", gap_seconds)
            .groupBy("userId", "session_start")
            .agg(F.max("click_time").alias("session_end"), F.sum("clicks").alias("clicks"),
                 F.count_distinct("url").alias("pages"),
                 F.min(F.struct("click_time", "url"))["url"].alias("landing_page")))


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicks as visits that end after 30 minutes without a click."""
    return visits(read_table(spark, data_dir, "click_lines")).select(*VISIT_COLUMNS)


def visits_stream(lines: DataFrame, delay: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Streaming form: visits grow and merge in the state while the watermark allows it.

    Click times are whole seconds, and a session window takes a row in at its
    very end, so the window's gap is the visit's.
    """
    clicks = accepted_clicks(lines).withWatermark("click_time", delay)
    return (clicks.groupBy(F.session_window("click_time", f"{gap_seconds} seconds").alias("window"), "userId")
            .agg(F.min("click_time").alias("session_start"), F.max("click_time").alias("session_end"),
                 F.count(F.lit(1)).alias("clicks"), F.size(F.collect_set("url")).cast("long").alias("pages"))
            .select(*VISIT_COLUMNS))


def run_visits(lines: DataFrame, table: str, checkpoint: str, *, delay: str = "2 hours",
               trigger: str | None = "available_now"):
    """The live job: append each visit once, after the watermark has closed it. Returns the query."""
    return write_stream(visits_stream(lines, delay), "parquet", mode="append", checkpoint=checkpoint, path=table, trigger=trigger)


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction once, with its time as ``purchase_time``."""
    records = decode_transaction_records(read_table(spark, data_dir, "topic_records"))
    return first_records(records).select("transaction_id", "user_id", F.col("event_timestamp").alias("purchase_time"))


def last_clicks(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Each purchase with its user's latest click at or before it, however old, and the url clicked."""
    clicks = accepted_clicks(lines).select(F.col("userId").alias("user_id"), "click_time", "url")
    return latest_before(purchases, clicks, "user_id", "purchase_time", "click_time", ["url"])


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase credited to the page that its user clicked last before buying."""
    return (last_clicks(_purchases(spark, data_dir), read_table(spark, data_dir, "click_lines"))
            .select("transaction_id", "user_id", "purchase_time", "click_time", "url"))


def conversion(found: DataFrame, purchases: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits, buying visits, purchases and the share of buying visits per landing page.

    A purchase belongs to the visit during which it was made or that ended at
    most ``gap_seconds`` before.
    """
    found = materialize(found)
    began = found.select(F.col("userId").alias("user_id"), "session_start", "session_end", "landing_page")
    bought = (latest_before(purchases, began, "user_id", "purchase_time", "session_start", ["session_end", "landing_page"])
              .where(F.unix_micros("purchase_time") - F.unix_micros("session_end") <= gap_seconds * 1_000_000)
              .groupBy("landing_page", "user_id", "session_start").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("landing_page").agg(F.count(F.lit(1)).alias("buying_visits"), F.sum("n").alias("purchases")))
    return (found.groupBy("landing_page").agg(F.count(F.lit(1)).alias("visits"))
            .join(bought, "landing_page", "left").fillna(0, ["buying_visits", "purchases"])
            .select("landing_page", "visits", "buying_visits", "purchases",
                    (F.col("buying_visits") / F.col("visits")).alias("conversion")))


def visit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landing pages lead to purchases: visits, buying visits, purchases and conversion per first page."""
    return conversion(visits(read_table(spark, data_dir, "click_lines")), _purchases(spark, data_dir))


# Reference SQL (DuckDB) over views named click_lines and topic_records.
_VISITS_SQL = f"""
SELECT userId, min(click_time) AS session_start, max(click_time) AS session_end, count(*) AS clicks,
       count(DISTINCT url) AS pages, min({{'t': click_time, 'url': url}}).url AS landing_page
FROM (SELECT *, count(*) FILTER (WHERE opened) OVER (PARTITION BY userId ORDER BY click_time) AS visit
      FROM (SELECT *, coalesce(click_time - lag(click_time) OVER (PARTITION BY userId ORDER BY click_time) > INTERVAL 30 MINUTE, true) AS opened
            FROM ({ACCEPTED_CLICKS_SQL})))
GROUP BY userId, visit
"""

CLICK_SESSIONS_SQL = f"SELECT userId, session_start, session_end, clicks, pages FROM ({_VISITS_SQL})"

PURCHASE_LAST_CLICK_SQL = f"""
WITH c AS (SELECT userId, click_time, min(url) AS url FROM ({ACCEPTED_CLICKS_SQL}) GROUP BY ALL)
SELECT transaction_id, user_id, timezone('UTC', event_timestamp) AS purchase_time, click_time, url
FROM ({UNIQUE_TRANSACTIONS_SQL}) p ASOF LEFT JOIN c
  ON p.user_id = c.userId AND timezone('UTC', p.event_timestamp) >= c.click_time
"""

VISIT_CONVERSION_SQL = f"""
WITH v AS ({_VISITS_SQL}),
b AS (SELECT landing_page, userId, session_start, count(*) AS n
      FROM ({UNIQUE_TRANSACTIONS_SQL}) p JOIN v ON p.user_id = v.userId
       AND timezone('UTC', p.event_timestamp) BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
      GROUP BY ALL)
SELECT landing_page, any_value(total) AS visits, count(n) AS buying_visits, CAST(coalesce(sum(n), 0) AS BIGINT) AS purchases,
       count(n) / any_value(total) AS conversion
FROM (SELECT landing_page, count(*) AS total FROM v GROUP BY ALL) LEFT JOIN b USING (landing_page)
GROUP BY landing_page
"""

"""Amount totals by city and year at several levels (subtotal reports).

Cities compare exactly (case, trailing spaces and accents make different
cities) and a null city or year is a group of its own. Amounts are summed
as 64-bit integers, ignoring null amounts; a group with none sums to null.
Every multi-level result is one aggregate over one scan (Spark expands each
row once per level before the partial aggregate), except the explicit
``*_union`` forms, which stack separately grouped results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.aggregates import stack_levels, subtotals
from streamtables.sources.tables import read_table

KEYS = ["city", "year"]


def _amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_amounts").select("city", "year", "amount")


def _total():
    return {"amount": F.sum(F.col("amount").cast("long"))}


def grouping_sets(amounts: DataFrame) -> DataFrame:
    """Totals per (city, year) and per city, marked by ``grouping_id``."""
    out = subtotals(amounts, KEYS, _total(), kind="sets", sets=[KEYS, ["city"]])
    return out.select("city", "year", "grouping_id", "amount")


def rollup(amounts: DataFrame, *, grand_total: bool = True) -> DataFrame:
    """Details, city subtotals and (optionally) the grand total."""
    out = subtotals(amounts, KEYS, _total(), kind="rollup")
    if not grand_total:
        out = out.where(F.col("grouping_id") != 3)
    return out.select("city", "year", "grouping_id", "amount")


def cube(amounts: DataFrame) -> DataFrame:
    """Every combination of city and year, including year-only subtotals."""
    return subtotals(amounts, KEYS, _total(), kind="cube").select("city", "year", "grouping_id", "amount")


def report_order(rollup_rows: DataFrame) -> DataFrame:
    """Cities descending, years ascending, subtotals after their details,
    grand total last (nulls last on both keys)."""
    return rollup_rows.orderBy(F.col("city").desc_nulls_last(), F.col("year").asc_nulls_last(),
                               F.col("grouping_id").asc())


def city_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount totals per (city, year) and per city, in one aggregate."""
    return grouping_sets(_amounts(spark, data_dir))


def city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount totals per (city, year), per city and overall."""
    return rollup(_amounts(spark, data_dir))


def city_rollup_no_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup without its grand total, filtered by the grouping id; the
    level marker is not output, so rows form a multiset."""
    return rollup(_amounts(spark, data_dir), grand_total=False).select("city", "year", "amount")


def city_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount totals for every combination of city and year."""
    return cube(_amounts(spark, data_dir))


def city_levels_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-year totals stacked on city totals by a positional union."""
    return stack_levels(_amounts(spark, data_dir), KEYS, _total(), [KEYS, ["city"]])


def city_levels_union_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long form of the rollup: three grouped results stacked."""
    return stack_levels(_amounts(spark, data_dir), KEYS, _total(), [KEYS, ["city"], []])


def city_report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city-year rollup in reading order: cities descending, years ascending, subtotals last."""
    return report_order(rollup(_amounts(spark, data_dir)))


# Reference SQL (DuckDB) for the results above, over a view named city_amounts.
CITY_GROUPING_SETS_SQL = """
SELECT city, year, CAST(grouping(city, year) AS BIGINT) AS grouping_id,
       CAST(sum(amount) AS BIGINT) AS amount
FROM city_amounts GROUP BY GROUPING SETS ((city, year), (city))
"""

CITY_ROLLUP_SQL = """
SELECT city, year, CAST(grouping(city, year) AS BIGINT) AS grouping_id,
       CAST(sum(amount) AS BIGINT) AS amount
FROM city_amounts GROUP BY ROLLUP (city, year)
"""

CITY_ROLLUP_NO_TOTAL_SQL = """
SELECT city, year, amount FROM (
  SELECT city, year, grouping(city, year) AS g, CAST(sum(amount) AS BIGINT) AS amount
  FROM city_amounts GROUP BY ROLLUP (city, year)) WHERE g <> 3
"""

CITY_CUBE_SQL = """
SELECT city, year, CAST(grouping(city, year) AS BIGINT) AS grouping_id,
       CAST(sum(amount) AS BIGINT) AS amount
FROM city_amounts GROUP BY CUBE (city, year)
"""

CITY_LEVELS_UNION_SQL = """
SELECT city, year, CAST(sum(amount) AS BIGINT) AS amount FROM city_amounts GROUP BY city, year
UNION ALL
SELECT city, CAST(NULL AS INTEGER), CAST(sum(amount) AS BIGINT) FROM city_amounts GROUP BY city
"""

CITY_LEVELS_UNION_THREE_SQL = CITY_LEVELS_UNION_SQL + """
UNION ALL
SELECT CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(sum(amount) AS BIGINT) FROM city_amounts
"""

CITY_REPORT_SORTED_SQL = CITY_ROLLUP_SQL

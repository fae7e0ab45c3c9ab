import pytest
from pyspark.sql import functions as F

from streamtables.plans import cities
from tests.conftest import assert_same_rows

CASES = [
    (cities.city_grouping_sets, cities.CITY_GROUPING_SETS_SQL),
    (cities.city_rollup, cities.CITY_ROLLUP_SQL),
    (cities.city_rollup_no_total, cities.CITY_ROLLUP_NO_TOTAL_SQL),
    (cities.city_cube, cities.CITY_CUBE_SQL),
    (cities.city_levels_union, cities.CITY_LEVELS_UNION_SQL),
    (cities.city_levels_union_three, cities.CITY_LEVELS_UNION_THREE_SQL),
    (cities.city_report_sorted, cities.CITY_REPORT_SORTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_sales_margins(spark):
    rows = [("Orvane", 2021, 7), ("Orvane", 2022, 11), ("Orvane", 2024, 3), ("Quill Bay", 2021, 40),
            ("Tessaly", 2022, 19), ("Tessaly", 2024, 1)]
    df = spark.createDataFrame(rows, "city string, year int, amount int")
    # Six cells, three cities, three years and the grand total.
    assert cities.cube(df).count() == 13
    assert cities.rollup(df).count() == 10
    assert cities.grouping_sets(df).count() == 9
    assert cities.rollup(df, grand_total=False).count() == 9
    total = cities.rollup(df).where("grouping_id = 3").first()
    assert total.amount == 81
    by_year = {r.year: r.amount for r in cities.cube(df).where("grouping_id = 2").collect()}
    assert by_year == {2021: 47, 2022: 30, 2024: 4}


def test_report_order(spark):
    rows = [("b", 1, 1), ("b", 2, 2), ("a", 1, 3), (None, 1, 4), ("a", None, 5)]
    df = spark.createDataFrame(rows, "city string, year int, amount int")
    got = [(r.city, r.year, r.grouping_id) for r in cities.report_order(cities.rollup(df)).collect()]
    assert got == [("b", 1, 0), ("b", 2, 0), ("b", None, 1), ("a", 1, 0), ("a", None, 0),
                   ("a", None, 1), (None, 1, 0), (None, None, 1), (None, None, 3)]


def test_null_amounts_give_null_total(spark):
    df = spark.createDataFrame([("x", 1, None)], "city string, year int, amount int")
    assert cities.rollup(df).where(F.col("grouping_id") == 3).first().amount is None

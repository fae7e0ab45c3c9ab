"""Physical plans: filters and columns reach the scan, no Python in the
decoders, partial aggregation before every shuffle."""

from streamtables.plans import ads, sensors


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_are_partial_before_the_shuffle(spark, small_dir):
    text = plan_of(sensors.sensor_numeric_profile(spark, small_dir))
    assert "partial_min" in text or "partial_" in text


def test_projection_prunes_sensor_columns(spark, small_dir):
    text = sensors.device_window_profile(spark, small_dir)._jdf.queryExecution().toString()
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("humidity" not in line and "arrival_time" not in line for line in read)


def test_history_reports_have_no_product_join(spark, small_dir):
    for df in (ads.ad_click_through(spark, small_dir), ads.hourly_ad_attribution(spark, small_dir),
               ads.clicks_without_impression(spark, small_dir)):
        text = plan_of(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

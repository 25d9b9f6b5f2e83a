"""Results do not depend on the session time zone: timestamps are zone-free."""

import pytest

from faregate.plans import jobs

ZONE_SENSITIVE = [
    "pair_card_journeys",
    "device_peak_minute",
    "hourly_station_flow",
    "near_duplicate_taps",
    "late_settlement_report",
    "build_metro_taps",
]


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_a_daylight_saving_zone(spark, odd, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _bag(job(spark, odd))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _bag(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other

"""Cleaning and report rules on a small hand-made tap table (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from faregate.operators import audit, cleaning, reports
from tests.fixtures import EDGE_ROWS, edge_taps

DAY1 = dt.date(2018, 9, 1)


def _rows(indices):
    return sorted((EDGE_ROWS[i - 1] for i in indices), key=repr)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedup_counts(spark):
    got = audit.dedup_audit(edge_taps(spark)).first()
    assert (got.n_raw, got.n_clean, got.n_removed) == (16, 14, 2)


def test_metro_filter_bounds_types_and_late_taps(spark):
    clean = cleaning.clean_taps(edge_taps(spark))
    assert _sorted(cleaning.metro_taps(clean, [DAY1])) == _rows([2, 3, 5, 7, 10, 14, 15])
    assert _sorted(cleaning.metro_taps(clean, [DAY1], keep_bus=True)) == _rows([2, 3, 5, 7, 8, 10, 13, 14, 15])


def test_entry_and_exit_split(spark):
    metro = cleaning.metro_taps(cleaning.clean_taps(edge_taps(spark)), [DAY1])
    assert _sorted(cleaning.entry_taps(metro)) == _rows([2, 5])
    assert _sorted(cleaning.exit_taps(metro)) == _rows([3, 7, 10, 15])


def _ordered(df, key):
    return [tuple(r) for r in df.orderBy(F.desc("count"), F.asc_nulls_last(key)).collect()]


def test_station_rankings_keep_null_group_and_exact_names(spark):
    metro = cleaning.metro_taps(cleaning.clean_taps(edge_taps(spark)), [DAY1])
    entries = reports.station_entry_ranking(metro).select("station", "count")
    exits = reports.station_exit_ranking(metro).select("station", "count")
    assert _ordered(entries, "station") == [("North", 1), (None, 1)]
    assert _ordered(exits, "station") == [("South", 2), ("North", 1), (None, 1)]


def test_card_day_wide_arrays_drop_nulls_per_field(spark):
    metro = cleaning.metro_taps(cleaning.clean_taps(edge_taps(spark)), [DAY1])
    wide = reports.card_day_wide(metro).select("card_no", "count", "station_arr")
    assert _ordered(wide, "card_no") == [
        ("A", 2, ["North", "South"]),
        ("B", 2, ["South"]),
        ("C", 1, []),
        ("D", 1, ["North"]),
        (None, 1, ["North"]),
    ]


def test_wide_arrays_follow_tap_time_order(spark):
    metro = cleaning.metro_taps(cleaning.clean_taps(edge_taps(spark)), [DAY1])
    row = reports.card_day_wide(metro).where("card_no = 'A'").first()
    assert row.deal_date_arr == ["2018-09-01 06:14:01", "2018-09-01 06:40:00"]
    assert row.deal_money_arr == ["0", "665"]


def test_spend_day_and_all_days_scopes(spark):
    metro = cleaning.metro_taps(cleaning.clean_taps(edge_taps(spark)))

    def spend(scope):
        df = reports.card_spend_ranking(metro, [DAY1], scope=scope)
        return [
            (r.card_no, r.deal_value_sum, r.deal_money_sum)
            for r in df.orderBy(F.desc_nulls_last("deal_value_sum"), F.asc_nulls_last("card_no")).collect()
        ]

    assert spend("day") == [
        ("A", 700.0, 665.0),
        ("B", 700.0, 700.0),
        ("C", 200.0, 0.0),
        ("D", None, None),
        (None, None, None),
    ]
    assert spend("all_days")[0] == ("A", 1000.0, 950.0)
    assert spend("all_days")[1:] == spend("day")[1:]


def test_top_stations_break_ties_by_name(spark):
    metro = cleaning.metro_taps(cleaning.clean_taps(edge_taps(spark)), [DAY1])
    top = reports.top_stations(reports.station_counts(cleaning.exit_taps(metro)), n=2)
    assert [(r.position, r.station, r["count"]) for r in top.orderBy("position").collect()] == [
        (1, "South", 2),
        (2, "North", 1),
    ]


def test_validation_rules(spark):
    got = {(r.rule, r.n_rows) for r in audit.validate_raw_taps(edge_taps(spark)).where(F.col("day") == DAY1).collect()}
    assert ("bad_time", 1) in got  # row 12
    assert ("bad_type", 2) in got  # rows 13 and 14
    assert ("no_card", 1) in got  # row 15
    assert ("bad_amount", 1) in got  # row 14
    assert ("no_station", 3) in got  # rows 5, 6 and 10


def test_quarantine_reasons_sorted(spark):
    _, bad = audit.quarantine_split(cleaning.clean_taps(edge_taps(spark)))
    reasons = {r.deal_date: r.reasons for r in bad.collect()}
    assert reasons["2018-09-01 11:00:00"] == ["bad_amount", "bad_type"]
    assert reasons["not-a-date"] == ["bad_time"]
    assert "2018-09-01 08:00:00" not in reasons  # a missing station alone never quarantines


def test_totals_from_wide_arrays_match_direct_sums(spark):
    metro = cleaning.metro_taps(cleaning.clean_taps(edge_taps(spark)))
    wide = reports.card_day_wide(metro)
    totals = {r.card_no: (r.deal_value_sum, r.deal_money_sum) for r in reports.card_totals_from_wide(wide).collect()}
    assert totals == {"A": (1000.0, 950.0), "B": (700.0, 700.0), "C": (200.0, 0.0), "D": (None, None)}
    joined = reports.join_card_totals(wide, reports.card_totals_from_wide(wide))
    assert joined.where("card_no IS NULL").first().deal_value_sum is None
    ordered = reports.order_by_metric(joined.where(F.col("day") == DAY1), "deal_value_sum", "card_no")
    assert [r.card_no for r in ordered.collect()] == ["A", "B", "C", "D", None]

"""Small hand-made tap tables for edge cases. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from faregate.functions.schema import TAP_SCHEMA

ENTRY, EXIT, BUS = "地铁入站", "地铁出站", "巴士"


def _row(deal_date, close, card, value, kind, company, car, station, conn, money, equ):
    close_ts = dt.datetime.fromisoformat(close)
    return (deal_date, close_ts, card, value, kind, company, car, station, conn, money, equ, close_ts.date())


# Sixteen taps covering service-hour bounds, NULLs, duplicates, late settlement, bad
# times and amounts, unknown types, a NULL card and a second day.
EDGE_ROWS = [
    _row("2018-09-01 06:14:00", "2018-09-01", "A", "0", ENTRY, "L1", "G1", "North", "0", "0", "101"),
    _row("2018-09-01 06:14:01", "2018-09-01", "A", "0", ENTRY, "L1", "G1", "North", "0", "0", "101"),
    _row("2018-09-01 06:40:00", "2018-09-01", "A", "700", EXIT, "L2", "G2", "South", "0", "665", "202"),
    _row("2018-09-01 06:40:00", "2018-09-01", "A", "700", EXIT, "L2", "G2", "South", "0", "665", "202"),
    _row("2018-09-01 08:00:00", "2018-09-01", "B", "0", ENTRY, "L1", None, None, "0", "0", "103"),
    _row("2018-09-01 08:00:00", "2018-09-01", "B", "0", ENTRY, "L1", None, None, "0", "0", "103"),
    _row("2018-09-01 08:30:00", "2018-09-01", "B", "700", EXIT, "L3", "G2", "South", "1", "700", "302"),
    _row("2018-09-01 09:00:00", "2018-09-01", "C", "200", BUS, "B1", "V1", "R1", "0", "160", "901"),
    _row("2018-08-31 22:00:00", "2018-09-01", "C", "0", ENTRY, "L1", "G1", "North", "0", "0", "101"),
    _row("2018-09-01 23:58:59", "2018-09-01", "C", "200", EXIT, "L1", None, None, "0", "0", "103"),
    _row("2018-09-01 23:59:00", "2018-09-01", "C", "200", EXIT, "L1", "G1", "North", "0", "190", "101"),
    _row("not-a-date", "2018-09-01", "D", "0", ENTRY, "L1", "G1", "North", "0", "0", "101"),
    _row("2018-09-01 10:00:00", "2018-09-01", "D", "0", None, "L1", "G1", "North", "0", "0", "101"),
    _row("2018-09-01 11:00:00", "2018-09-01", "D", "x", "other", "L1", "G1", "North", "0", "x", "101"),
    _row("2018-09-01 12:00:00", "2018-09-01", None, "900", EXIT, "L1", "G1", "North", "0", "855", "101"),
    _row("2018-09-02 07:00:00", "2018-09-02", "A", "300", EXIT, "L1", "G1", "North", "0", "285", "101"),
]


def edge_taps(spark):
    return spark.createDataFrame(EDGE_ROWS, TAP_SCHEMA)

"""Schemas of fare-card taps, landed API pages and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a tap as the API delivers them, in table order.
TAP_FIELDS = [
    "deal_date",
    "close_date",
    "card_no",
    "deal_value",
    "deal_type",
    "company_name",
    "car_no",
    "station",
    "conn_mark",
    "deal_money",
    "equ_no",
]

# Stored tap tables add the settlement day as a twelfth, partition column.
TAP_COLUMNS = TAP_FIELDS + ["day"]

TAP_SCHEMA = T.StructType(
    [
        T.StructField(name, T.TimestampNTZType() if name == "close_date" else T.StringType())
        for name in TAP_FIELDS
    ]
    + [T.StructField("day", T.DateType())]
)

# One API response: {"total", "data": [tap, ...], "page", "rows"}; every tap field is text.
PAGE_TAP_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in TAP_FIELDS])
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("total", T.LongType()),
        T.StructField("data", T.ArrayType(PAGE_TAP_SCHEMA)),
        T.StructField("page", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)

_ARR = T.ArrayType(T.StringType())

# Per-card daily history: eight collected fields (car_no and close_date are not collected).
WIDE_ARRAY_FIELDS = [
    "deal_date",
    "deal_value",
    "deal_type",
    "company_name",
    "station",
    "conn_mark",
    "deal_money",
    "equ_no",
]
CARD_DAY_WIDE_SCHEMA = T.StructType(
    [T.StructField("card_no", T.StringType())]
    + [T.StructField(f"{name}_arr", _ARR) for name in WIDE_ARRAY_FIELDS]
    + [T.StructField("count", T.LongType()), T.StructField("day", T.DateType())]
)

# Station rankings collect tap times, cards, lines and devices.
RANKING_ARRAY_FIELDS = ["deal_date", "card_no", "company_name", "equ_no"]
STATION_RANKING_SCHEMA = T.StructType(
    [T.StructField("station", T.StringType())]
    + [T.StructField(f"{name}_arr", _ARR) for name in RANKING_ARRAY_FIELDS]
    + [T.StructField("count", T.LongType()), T.StructField("day", T.DateType())]
)

CARD_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("card_no", T.StringType()),
        T.StructField("deal_date_arr", _ARR),
        T.StructField("deal_value_sum", T.DoubleType()),
        T.StructField("company_name_arr", _ARR),
        T.StructField("station_arr", _ARR),
        T.StructField("conn_mark_arr", _ARR),
        T.StructField("deal_money_sum", T.DoubleType()),
        T.StructField("equ_no_arr", _ARR),
        T.StructField("count", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

"""Column expressions over tap records.

Every function returns a ``Column``. All but ``station_norm`` are built-in JVM
expressions that stay inside whole-stage code generation; ``station_norm`` needs
Unicode normalisation, which Spark SQL lacks, and is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tap-type labels as the fare feed writes them: metro entry, metro exit, bus.
METRO_ENTRY = "地铁入站"
METRO_EXIT = "地铁出站"
BUS = "巴士"
KNOWN_TYPES = (METRO_ENTRY, METRO_EXIT, BUS)

# Metro service hours; both bounds are exclusive.
SERVICE_OPENS = "06:14:00"
SERVICE_CLOSES = "23:59:00"

# The only tap-time shape accepted: yyyy-MM-dd HH:mm:ss.
TAP_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A decimal amount, surrounding white space allowed; group 1 is the number.
DECIMAL_AMOUNT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
# An amount made of ASCII digits only.
DIGITS_ONLY = r"^[0-9]+\z"
# Station-name suffix meaning "station".
STATION_SUFFIX = "站"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tap_time(c: str | Column = "deal_date") -> Column:
    """Tap time as TIMESTAMP_NTZ when the text has exactly the form
    ``yyyy-MM-dd HH:mm:ss`` and names a real time; NULL otherwise."""
    c = col(c)
    return F.when(c.rlike(TAP_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def settlement_time(c: str | Column = "close_date") -> Column:
    """Settlement time parsed from API text; NULL when it is not a timestamp."""
    return col(c).try_cast("timestamp_ntz")


def settlement_day(c: str | Column = "close_date") -> Column:
    """Settlement day: the date of the settlement time."""
    return F.to_date(col(c))


def amount(c: str | Column) -> Column:
    """Amount text read as a decimal number (white space around it ignored), as DOUBLE.

    Anything else (``x``, empty text, NULL) gives NULL, so ``SUM`` skips it and a
    total over no numeric value stays NULL rather than 0.
    """
    number = F.regexp_extract(col(c), DECIMAL_AMOUNT, 1)
    return F.when(number != "", number.try_cast("double"))


def is_digits(c: str | Column) -> Column:
    """True when the text is ASCII digits only; NULL text is not digits."""
    return F.coalesce(col(c).rlike(DIGITS_ONLY), F.lit(False))


def day_time(day: str | Column, hms: str) -> Column:
    """Timestamp at time-of-day ``hms`` (``HH:mm:ss``) on the date ``day``."""
    h, m, s = (int(p) for p in hms.split(":"))
    return col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(h), F.lit(m), F.lit(s))


def within_service_hours(
    t: str | Column = "tap_time", day: str | Column = "day", opens: str = SERVICE_OPENS, closes: str = SERVICE_CLOSES
) -> Column:
    """Tap made strictly between opening and closing time on its own settlement day.

    A NULL tap time or NULL day fails the test, so such taps never reach metro tables.
    """
    t = col(t)
    return (t > day_time(day, opens)) & (t < day_time(day, closes))


def station_norm(c: str | Column = "station") -> Column:
    """Normal form of a station name: NFKC, surrounding white space removed, then one
    trailing 站 dropped when something remains. NULL stays NULL.

    Spark SQL has no Unicode normalisation, so this is a vectorised pandas UDF.
    Apply it after aggregating to distinct names, never per tap.
    """
    return _station_norm_udf(col(c))


def normalize_station_name(name: str | None) -> str | None:
    if name is None:
        return None
    s = unicodedata.normalize("NFKC", name).strip()
    if len(s) > 1 and s.endswith(STATION_SUFFIX):
        s = s[:-1]
    return s


@F.pandas_udf(T.StringType())
def _station_norm_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_station_name, na_action="ignore")


def seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` for zone-free timestamps, computed
    from calendar fields so no session time zone or daylight-saving shift applies."""
    earlier, later = col(earlier), col(later)

    def of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")
    return days * 86400 + (of_day(later) - of_day(earlier)).cast("long")

"""Card-level reports: tap history, retention, rolling activity, new cards, home
stations, near-duplicate taps, sampling and chronological numbering.

Per-card windows run on rows already reduced to one per (card, day), so a card's work
is bounded by the number of days, however many taps it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.schema import TAP_COLUMNS
from faregate.functions.taps import METRO_ENTRY, seconds_between, tap_time
from faregate.operators.cleaning import CLEAN_TAPS_CTE, METRO_CTE, TAP_COLUMNS_SQL, TIMED_CLEAN_CTE
from faregate.operators.sequence import with_neighbours


def with_position(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``position`` 1..n following ``order`` over the whole frame, without sending
    all rows to one task.

    Rows are range-partitioned on ``order`` and sorted within partitions, then the
    sorted frame is checkpointed to the shared checkpoint folder, so the partitioning
    is fixed and reused when tasks are retried. Each partition's row count gives its
    offset; a row's position is its offset plus its index within the partition. Only
    one count per partition (not per row) is gathered for the offsets.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_id") - (F.col("_part").cast("long") * F.lit(1 << 33))
    sizes = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.coalesce("_off", F.lit(0)) + local + 1).cast("bigint"))
        .drop("_part", "_id", "_off")
    )


# Order of one card's taps: day, tap time text, device, then the rest in table order.
HISTORY_ORDER = ["day", "deal_date", "equ_no"] + [c for c in TAP_COLUMNS if c not in ("day", "deal_date", "equ_no")]


def card_tap_history(clean: DataFrame, card: str) -> DataFrame:
    """One card's clean taps numbered in time order. The card test reaches the scan as
    a pushed filter; numbering is distributed, so even a card holding a large share
    of all taps is never gathered in one task."""
    taps = clean.where(F.col("card_no") == F.lit(card))
    return with_position(taps, [F.col(c).asc_nulls_first() for c in HISTORY_ORDER])


def order_by_tap_time(metro: DataFrame) -> DataFrame:
    """Metro taps numbered by day, then tap time text."""
    return with_position(metro, ["day", "deal_date"])


def card_days(metro: DataFrame) -> DataFrame:
    """One row per (card, day) with metro taps: ``n`` taps. NULL cards are left out."""
    return metro.where(F.col("card_no").isNotNull()).groupBy("card_no", "day").agg(F.count("*").alias("n"))


def card_retention_cohorts(metro: DataFrame) -> DataFrame:
    """Per (first metro day, days since): cards of that cohort riding on that day."""
    cd = card_days(metro)
    first = F.min("day").over(Window.partitionBy("card_no"))
    return (
        cd.withColumn("cohort_day", first)
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("n_cards"))
    )


def card_rolling_7day_activity(metro: DataFrame) -> DataFrame:
    """Per (card, active day): taps that day, taps and active days over the trailing seven
    calendar days (a range window on the day number, so missing days count as zero)."""
    cd = card_days(metro).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("card_no").orderBy("_d").rangeBetween(-6, 0)
    return cd.select(
        "card_no",
        "day",
        F.col("n").alias("n_taps_day"),
        F.sum("n").over(w).cast("bigint").alias("n_taps_7d"),
        F.count("*").over(w).alias("n_active_days_7d"),
    )


def new_cards_per_day(metro: DataFrame) -> DataFrame:
    """Per day: active cards, first-time cards and returning cards."""
    cd = card_days(metro).withColumn("_first", F.min("day").over(Window.partitionBy("card_no")))
    return (
        cd.groupBy("day")
        .agg(F.count("*").alias("n_active"), F.count_if(F.col("day") == F.col("_first")).alias("n_new"))
        .withColumn("n_returning", F.col("n_active") - F.col("n_new"))
    )


def home_station_inference(metro: DataFrame, min_entries: int = 3, before: str = "10:00:00") -> DataFrame:
    """Cards with at least ``min_entries`` morning entries, and the station of most of
    them (smallest name on a tie). Entries are counted per (card, station) first."""
    t = tap_time("deal_date")
    morning = metro.where(
        (F.col("deal_type") == METRO_ENTRY)
        & F.col("station").isNotNull()
        & F.col("card_no").isNotNull()
        & (F.date_format(t, "HH:mm:ss") < before)
    )
    per_station = morning.groupBy("card_no", "station").agg(F.count("*").alias("n"))
    return (
        per_station.groupBy("card_no")
        .agg(
            F.sum("n").cast("bigint").alias("n_morning"),
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("station"))).alias("top"),
        )
        .where(F.col("n_morning") >= min_entries)
        .select("card_no", F.col("top.station").alias("home_station"), "n_morning", (-F.col("top.neg_n")).alias("n_home"))
    )


def near_duplicate_taps(clean: DataFrame, max_gap_s: int = 10) -> DataFrame:
    """Taps repeating the previous tap of the same card, device and type 1 to
    ``max_gap_s`` seconds later (same-second taps never pair). Exact repeats count once."""
    keys = ["card_no", "equ_no", "deal_type"]
    taps = (
        clean.withColumn("tap_time", tap_time("deal_date"))
        .where(F.col("card_no").isNotNull() & F.col("equ_no").isNotNull() & F.col("tap_time").isNotNull())
        .withColumn("tap_day", F.to_date("tap_time"))
    )
    order = ["tap_time"] + [c for c in TAP_COLUMNS if c not in keys]
    seq = with_neighbours(taps, keys, "tap_day", order, [], ["tap_time"])
    gap = seconds_between(F.col("prev.tap_time"), F.col("tap_time"))
    return seq.where(gap.between(1, max_gap_s)).select(
        *keys,
        F.col("prev.tap_time").alias("first_time"),
        F.col("tap_time").alias("second_time"),
        gap.alias("gap_s"),
    )


def stratified_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each tap kept with chance ``fraction`` independently, hence
    within every (day, type) stratum. The draw is a hash of the whole row and the seed,
    so the same seed gives the same rows whatever the partitioning or task retries."""
    h = F.xxhash64(F.lit(seed), *TAP_COLUMNS)
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return clean.where(u < fraction)


# Reference SQL (DuckDB) over the stored table ``fare_taps``.
_CARD_DAYS_CTE = "cd AS (SELECT card_no, day, count(*) AS n FROM metro WHERE card_no IS NOT NULL GROUP BY ALL)"
CARD_RETENTION_COHORTS_SQL = (
    f"WITH {METRO_CTE}, {_CARD_DAYS_CTE}, c AS (SELECT *, min(day) OVER (PARTITION BY card_no) AS cohort_day FROM cd) "
    "SELECT cohort_day, CAST(date_diff('day', cohort_day, day) AS INTEGER) AS day_offset, count(*) AS n_cards "
    "FROM c GROUP BY ALL"
)
CARD_ROLLING_7DAY_ACTIVITY_SQL = (
    f"WITH {METRO_CTE}, {_CARD_DAYS_CTE} SELECT a.card_no, a.day, a.n AS n_taps_day, sum(b.n)::BIGINT AS n_taps_7d, "
    "count(*) AS n_active_days_7d FROM cd a JOIN cd b ON a.card_no = b.card_no AND b.day BETWEEN a.day - 6 AND a.day "
    "GROUP BY a.card_no, a.day, a.n"
)
NEW_CARDS_PER_DAY_SQL = (
    f"WITH {METRO_CTE}, {_CARD_DAYS_CTE}, f AS (SELECT *, min(day) OVER (PARTITION BY card_no) AS first FROM cd) "
    "SELECT day, count(*) AS n_active, count(*) FILTER (WHERE day = first) AS n_new, count(*) - count(*) FILTER (WHERE day = first) AS n_returning "
    "FROM f GROUP BY day"
)
HOME_STATION_INFERENCE_SQL = (
    f"WITH {METRO_CTE}, s AS (SELECT card_no, station, count(*) AS n FROM metro WHERE deal_type = '{METRO_ENTRY}' "
    "AND station IS NOT NULL AND card_no IS NOT NULL AND strftime(tap_time, '%H:%M:%S') < '10:00:00' GROUP BY ALL) "
    "SELECT card_no, arg_min(station, (-n, station)) AS home_station, sum(n)::BIGINT AS n_morning, max(n) AS n_home "
    "FROM s GROUP BY card_no HAVING sum(n) >= 3"
)
NEAR_DUPLICATE_TAPS_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE}, s AS (SELECT card_no, equ_no, deal_type, tap_time, "
    "lag(tap_time) OVER (PARTITION BY card_no, equ_no, deal_type ORDER BY tap_time) AS prev FROM timed "
    "WHERE card_no IS NOT NULL AND equ_no IS NOT NULL AND tap_time IS NOT NULL) SELECT card_no, equ_no, deal_type, "
    "prev AS first_time, tap_time AS second_time, CAST(epoch(tap_time) - epoch(prev) AS BIGINT) AS gap_s FROM s "
    "WHERE epoch(tap_time) - epoch(prev) BETWEEN 1 AND 10"
)
CARD_TAP_HISTORY_SQL = (
    f"WITH {CLEAN_TAPS_CTE} SELECT {TAP_COLUMNS_SQL}, row_number() OVER (ORDER BY "
    + ", ".join(f"{c} NULLS FIRST" for c in HISTORY_ORDER)
    + ") AS position FROM clean WHERE card_no = 'AAAAAAAAA'"
)

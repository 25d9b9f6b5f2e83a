"""Cards that look misused: blocked yet tapping, or at two metro stations at almost one time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.taps import METRO_ENTRY, METRO_EXIT, seconds_between, tap_time
from faregate.operators.cleaning import CLEAN_TAPS_CTE, TIMED_CLEAN_CTE
from faregate.operators.stations import TAP_SEGMENTS_SQL, resolve_device
from faregate.operators.summaries import CURRENT_CARD_ACCOUNTS_SQL, current_card_accounts

MIN_GAP_S = 120
# Length of a block of a card's time, in gaps: about an eighth of the taps is shown to two blocks.
BLOCK_GAPS = 16


def clashing_taps(clean: DataFrame, registry: DataFrame, min_gap_s: int = MIN_GAP_S) -> DataFrame:
    """``card_no`` of every metro tap for which the card has a tap at a different station less
    than ``min_gap_s`` earlier or later, or at the same second. One row per tap.

    A card's time is cut into blocks, so that a very active card is spread over many tasks.
    Taps close to a block's edge are also shown to the block beyond it. Each block then holds
    all that its own taps can clash with, and one shuffle serves the whole search.
    """
    taps = resolve_device(
        clean.where(F.col("card_no").isNotNull() & F.col("deal_type").isin(METRO_ENTRY, METRO_EXIT))
        .withColumn("tap_time", tap_time("deal_date"))
        .where(F.col("tap_time").isNotNull()),
        registry,
    )
    second = seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), "tap_time")
    width = max(min_gap_s, 1)
    block_at = lambda s: F.floor(s / (BLOCK_GAPS * width))
    placed = taps.select("card_no", F.coalesce("registry_station", "station").alias("at"), second.alias("s")).where("at is not null")
    shown = placed.withColumn("block", F.explode(F.sequence(block_at(F.col("s") - width), block_at(F.col("s") + width))))

    # Most blocks hold one station, and no clash.
    block = Window.partitionBy("card_no", "block")
    shown = shown.withColumn("several", F.min("at").over(block) != F.max("at").over(block)).where("several")
    # The nearest tap elsewhere is the one before the current run of taps at one station, seen from either side.
    up, down = block.orderBy("s", "at"), block.orderBy(F.desc("s"), F.desc("at"))
    for name, order in (("before", up), ("after", down)):
        moved = F.when(F.lag("at").over(order) != F.col("at"), F.lag("s").over(order))
        shown = shown.withColumn("moved", moved).withColumn(name, F.last("moved", ignorenulls=True).over(order))
    clash = (F.col("s") - F.col("before") < width) | (F.col("after") - F.col("s") < width)
    return shown.where((F.col("block") == block_at(F.col("s"))) & clash).select("card_no")


def misused_cards(clean: DataFrame, accounts: DataFrame, registry: DataFrame, min_gap_s: int = MIN_GAP_S) -> DataFrame:
    """One row per card that taps although its current registration is blocked, or whose taps
    clash (see ``clashing_taps``): all its taps and the clashing ones."""
    taps = clean.where(F.col("card_no").isNotNull()).groupBy("card_no").agg(F.count("*").alias("n_taps"))
    clashes = clashing_taps(clean, registry, min_gap_s).groupBy("card_no").agg(F.count("*").alias("n_clashes"))
    blocked = current_card_accounts(accounts).where("status = 'blocked'").select("card_no", F.lit(True).alias("blocked"))
    return (
        taps.join(blocked, "card_no", "left")
        .join(clashes, "card_no", "left")
        .where("blocked or n_clashes > 0")
        .select("card_no", F.coalesce("blocked", F.lit(False)).alias("blocked"), "n_taps", F.coalesce("n_clashes", F.lit(0)).cast("bigint").alias("n_clashes"))
    )


# Reference SQL (DuckDB) over the stored tables: every pair of a card's taps is compared.
MISUSED_CARDS_SQL = (
    f"WITH {CLEAN_TAPS_CTE}, {TIMED_CLEAN_CTE}, {TAP_SEGMENTS_SQL}, cur AS ({CURRENT_CARD_ACCOUNTS_SQL}), "
    "m AS (SELECT t.card_no, epoch(t.tap_time) AS s, coalesce(seg.station, t.station) AS at, row_number() OVER () AS id "
    "FROM timed t LEFT JOIN seg ON t.equ_no = seg.equ_no AND seg.seg_from <= t.tap_time AND (seg.seg_to IS NULL OR "
    f"seg.seg_to > t.tap_time) WHERE t.card_no IS NOT NULL AND t.tap_time IS NOT NULL AND t.deal_type IN ('{METRO_ENTRY}', '{METRO_EXIT}')), "
    "c AS (SELECT card_no, count(DISTINCT id) AS n FROM (SELECT a.card_no, a.id FROM m a JOIN m b ON a.card_no = b.card_no "
    f"AND a.at <> b.at AND (abs(a.s - b.s) < {MIN_GAP_S} OR a.s = b.s)) GROUP BY card_no), "
    "n AS (SELECT card_no, count(*) AS n_taps FROM clean WHERE card_no IS NOT NULL GROUP BY card_no) "
    "SELECT n.card_no, coalesce(cur.status = 'blocked', false) AS blocked, n_taps, coalesce(c.n, 0) AS n_clashes FROM n "
    "LEFT JOIN cur ON cur.card_no = n.card_no LEFT JOIN c ON c.card_no = n.card_no WHERE cur.status = 'blocked' OR c.n > 0"
)

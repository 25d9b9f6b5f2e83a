"""Learned and statistical jobs: card-kind classification, station profile clusters,
next-day entry forecasts, device anomaly scores and exit-station prediction.

Features are built with DataFrame aggregations; models are Spark ML estimators trained
on executors, so neither taps nor features pass through the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.taps import BUS, METRO_ENTRY, METRO_EXIT, amount, tap_time
from faregate.operators.summaries import current_card_accounts

CARD_KINDS = ["adult", "student", "senior", "staff"]


def card_features(clean: DataFrame) -> DataFrame:
    """Per card: how much of the list fare it pays (overall and by discount band), how
    often and when it rides, and by which mode. Only the card's own taps are used."""
    fare, paid = amount("deal_value"), amount("deal_money")
    charged = (fare > 0) & paid.isNotNull()
    ratio = F.when(charged, paid / fare)
    t = tap_time("deal_date")
    per_card = clean.where(F.col("card_no").isNotNull()).groupBy("card_no").agg(
        F.count("*").alias("n_taps"),
        F.count_distinct("day").alias("n_days"),
        F.count_if(charged).alias("n_charged"),
        F.sum(F.when(charged, paid)).alias("paid"),
        F.sum(F.when(charged, fare)).alias("fare"),
        F.avg(ratio).alias("mean_ratio"),
        F.avg(F.when(charged, (ratio <= 0.05).cast("double"))).alias("share_free"),
        F.avg(F.when(charged, ((ratio > 0.3) & (ratio < 0.7)).cast("double"))).alias("share_half"),
        F.avg(F.when(charged, (ratio >= 0.85).cast("double"))).alias("share_full"),
        F.avg((F.col("deal_type") == BUS).cast("double")).alias("share_bus"),
        F.avg(F.when(t.isNotNull(), (F.hour(t) < 9).cast("double"))).alias("share_early"),
        F.avg(F.when(t.isNotNull(), (F.hour(t) >= 17).cast("double"))).alias("share_evening"),
        F.avg(F.dayofweek("day").isin(1, 7).cast("double")).alias("share_weekend"),
        F.avg((F.col("conn_mark") == "1").cast("double")).alias("share_transfer"),
    )
    cols = [c for c in per_card.columns if c != "card_no"]
    per_card = per_card.withColumn("paid_ratio", F.col("paid") / F.col("fare"))
    return per_card.fillna(-1.0, subset=cols + ["paid_ratio"]).fillna(0, subset=["paid", "fare"])


FEATURES = [
    "n_taps",
    "n_days",
    "n_charged",
    "mean_ratio",
    "paid_ratio",
    "share_free",
    "share_half",
    "share_full",
    "share_bus",
    "share_early",
    "share_evening",
    "share_weekend",
    "share_transfer",
]


def held_out(card: F.Column) -> F.Column:
    """Cards kept out of training for evaluation: card numbers ending in A or B."""
    return card.endswith("A") | card.endswith("B")


def card_kind_classifier(clean: DataFrame, accounts: DataFrame, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Train a random forest on labelled cards (current registration's kind, held-out
    cards excluded) and predict the kind of every card that tapped.

    Returns (predictions: card_no, predicted_kind; report: held-out accuracy and size).
    """
    # One row per card, used for training and prediction: checkpointed once.
    feats = card_features(clean).checkpoint()
    labels = current_card_accounts(accounts).where(F.col("card_kind").isNotNull()).select("card_no", "card_kind")
    labelled = feats.join(labels, "card_no")
    train = labelled.where(~held_out(F.col("card_no")))
    test = labelled.where(held_out(F.col("card_no")))

    indexer = StringIndexer(inputCol="card_kind", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=24, maxDepth=7, seed=seed, labelCol="label", featuresCol="features")
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    to_kind = IndexToString(inputCol="prediction", outputCol="predicted_kind", labels=model.stages[0].labels)

    predicted = to_kind.transform(model.transform(feats.withColumn("card_kind", F.lit(CARD_KINDS[0]))))
    predictions = predicted.select("card_no", "predicted_kind")
    scored = predictions.join(test.select("card_no", "card_kind"), "card_no")
    report = scored.agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col("predicted_kind") == F.col("card_kind")).cast("double")).alias("accuracy"),
    )
    return predictions, report


def station_hour_profiles(metro: DataFrame) -> DataFrame:
    """Per station: share of its entries and of its exits in each hour, plus volumes."""
    t = tap_time("deal_date")
    hourly = (
        metro.where(F.col("station").isNotNull() & F.col("deal_type").isin(METRO_ENTRY, METRO_EXIT))
        .groupBy("station", F.hour(t).alias("hour"), F.col("deal_type"))
        .agg(F.count("*").alias("n"))
    )
    wide = hourly.groupBy("station").pivot("deal_type", [METRO_ENTRY, METRO_EXIT]).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("m")
    )
    entry_total = F.aggregate(F.map_values(F.col(METRO_ENTRY)), F.lit(0).cast("long"), lambda a, x: a + x)
    exit_total = F.aggregate(F.map_values(F.col(METRO_EXIT)), F.lit(0).cast("long"), lambda a, x: a + x)
    out = wide.withColumn("n_entries", F.coalesce(entry_total, F.lit(0))).withColumn(
        "n_exits", F.coalesce(exit_total, F.lit(0))
    )
    cols = []
    for h in range(24):
        cols.append(
            F.coalesce(F.col(METRO_ENTRY)[h] / F.col("n_entries"), F.lit(0.0)).alias(f"in_{h:02d}")
        )
        cols.append(F.coalesce(F.col(METRO_EXIT)[h] / F.col("n_exits"), F.lit(0.0)).alias(f"out_{h:02d}"))
    return out.select("station", "n_entries", "n_exits", *cols)


def station_profile_clusters(metro: DataFrame, k: int = 4, seed: int = 3) -> DataFrame:
    """K-means over stations' hourly entry and exit shares. Clusters are named by their
    centres: most morning entries -> residential, most morning exits -> business,
    highest volume -> interchange, any other -> mixed."""
    prof = station_hour_profiles(metro)
    shape = [c for c in prof.columns if c.startswith(("in_", "out_"))]
    prof = prof.withColumn("log_volume", F.log1p(F.col("n_entries") + F.col("n_exits")) / 10.0)
    assembler = VectorAssembler(inputCols=shape + ["log_volume"], outputCol="features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembler.transform(prof))
    assigned = model.transform(assembler.transform(prof))
    am = [f"in_{h:02d}" for h in (7, 8, 9)]
    am_out = [f"out_{h:02d}" for h in (7, 8, 9)]
    assigned = assigned.withColumn("am_entry_share", sum(F.col(c) for c in am)).withColumn(
        "am_exit_share", sum(F.col(c) for c in am_out)
    ).withColumn("pm_entry_share", sum(F.col(f"in_{h:02d}") for h in (17, 18, 19)))
    centres = assigned.groupBy("cluster").agg(
        F.avg("am_entry_share").alias("c_am_in"),
        F.avg("am_exit_share").alias("c_am_out"),
        F.avg("log_volume").alias("c_vol"),
    )
    everything = Window.partitionBy()
    named = centres.select(
        "cluster",
        F.when(F.col("c_am_in") == F.max("c_am_in").over(everything), "residential")
        .when(F.col("c_am_out") == F.max("c_am_out").over(everything), "business")
        .when(F.col("c_vol") == F.max("c_vol").over(everything), "interchange")
        .otherwise("mixed")
        .alias("profile"),
    )
    return assigned.join(named, "cluster").select(
        "station",
        F.col("cluster").cast("int").alias("cluster"),
        "profile",
        "n_entries",
        "n_exits",
        "am_entry_share",
        "am_exit_share",
        "pm_entry_share",
    )


def station_day_entries(metro: DataFrame) -> DataFrame:
    return metro.where(F.col("deal_type") == METRO_ENTRY).groupBy("station", "day").agg(F.count("*").alias("n"))


def station_entry_forecast(metro: DataFrame, target_day=None, weeks: int = 4) -> DataFrame:
    """Forecast each station's metro entries on ``target_day`` (default: the day after
    the last day) from earlier days: the mean of the same weekday over the last
    ``weeks`` weeks, blended evenly with the mean of the last seven days times the
    weekday's usual share of a day's entries over all stations. Days without
    entries count as zero; means divide by calendar days, so no station-day grid is
    built. ``backtest`` compares the same rule with the last day's actual counts."""
    daily = station_day_entries(metro)
    last = daily.agg(F.max("day").alias("last")).first()["last"]
    if last is None:
        return daily.sparkSession.createDataFrame(
            [], "station string, forecast_day date, forecast double, mean_7d double, same_weekday_mean double"
        )
    target = target_day or (last + dt.timedelta(days=1))
    return _forecast(daily, target, weeks)


def _forecast(daily: DataFrame, target, weeks: int) -> DataFrame:
    lo7 = target - dt.timedelta(days=7)
    same = [target - dt.timedelta(days=7 * w) for w in range(1, weeks + 1)]
    first = daily.agg(F.min("day")).first()[0]
    same = [d for d in same if first is not None and d >= first]
    hist = daily.where(F.col("day") < F.lit(target))
    agg = hist.groupBy("station").agg(
        F.sum(F.when(F.col("day") >= F.lit(lo7), F.col("n")).otherwise(0)).alias("s7"),
        F.sum(F.when(F.col("day").isin([F.lit(d) for d in same]), F.col("n")).otherwise(0)).alias("sw")
        if same
        else F.lit(0).alias("sw"),
    )
    days7 = max(1, min(7, (target - first).days)) if first is not None else 7
    mean7 = F.col("s7") / F.lit(float(days7))
    meanw = F.col("sw") / F.lit(float(len(same))) if same else mean7
    # One row: how busy this weekday is against the last seven days, over all stations.
    whole = agg.agg(F.sum(meanw).alias("w"), F.sum(mean7).alias("d")).first()
    weekday = whole["w"] / whole["d"] if whole["w"] and whole["d"] else 1.0
    return agg.select(
        "station",
        F.lit(target).alias("forecast_day"),
        (0.5 * weekday * mean7 + 0.5 * meanw).alias("forecast"),
        mean7.alias("mean_7d"),
        meanw.alias("same_weekday_mean"),
    )


def forecast_backtest(metro: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean absolute error of the forecast rule on the last day, against actual counts."""
    daily = station_day_entries(metro)
    last = daily.agg(F.max("day")).first()[0]
    fc = _forecast(daily, last, weeks)
    actual = daily.where(F.col("day") == F.lit(last)).select(F.col("station").alias("at"), F.col("n").alias("actual"))
    # Taps without a station name count as one station on both sides.
    both = fc.join(actual, F.col("station").eqNullSafe(F.col("at")), "full").fillna(0.0, subset=["forecast"]).fillna(0, subset=["actual"])
    return both.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg("actual").alias("mean_actual"),
        F.count("*").alias("n_stations"),
    )


def device_anomaly_scores(clean: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Per device-day: taps, malformed tap times and repeats within the device's taps,
    scored by a robust z-score of the tap count against the device's own days
    (median and median absolute deviation) and flagged above ``threshold``.

    The median and deviation come from bounded quantile summaries per device, so a busy
    device never holds its days in one buffer.
    """
    t = tap_time("deal_date")
    per_day = clean.groupBy("day", "equ_no").agg(
        F.count("*").alias("n_taps"),
        F.count_if(t.isNull()).alias("n_bad_time"),
        F.count_distinct("card_no").alias("n_cards"),
    )
    med = per_day.groupBy("equ_no").agg(F.percentile_approx("n_taps", 0.5, 1000).alias("median"))
    with_med = per_day.join(med, per_day["equ_no"].eqNullSafe(med["equ_no"])).drop(med["equ_no"])
    mad = with_med.groupBy("equ_no").agg(
        F.percentile_approx(F.abs(F.col("n_taps") - F.col("median")), 0.5, 1000).alias("mad")
    )
    scored = with_med.join(mad, with_med["equ_no"].eqNullSafe(mad["equ_no"])).drop(mad["equ_no"])
    spread = F.greatest(F.col("mad").cast("double"), F.lit(1.0))
    score = F.lit(0.6745) * (F.col("n_taps") - F.col("median")) / spread
    repeat_share = 1 - F.col("n_cards") / F.col("n_taps")
    return scored.select(
        "day",
        "equ_no",
        "n_taps",
        "n_bad_time",
        F.col("median").cast("double").alias("expected_taps"),
        score.alias("score"),
        repeat_share.alias("repeat_share"),
        ((F.abs(score) > threshold) | (F.col("n_bad_time") > F.col("n_taps") / 2)).alias("flagged"),
    )


def predict_exit_station(entries: DataFrame, test_day=None, prior: float = 60.0) -> DataFrame:
    """Predicts the exit of every entry made on ``test_day`` (default: the last entry date)
    from entries made before it (card_no, entry_time, entry_station, exit_station).

    Candidates are the usual exits of the card from that station, of the card, of the
    station at that hour and of the station. A candidate's chance is its share of those
    trips, drawn towards its share of all trips as if ``prior`` more had been seen, so that
    a few trips alone decide nothing. The likeliest wins, or else the most common exit of
    all. Returns predictions with their basis and the actual exit, NULL if there is none.
    """
    e = entries.withColumn("d", F.to_date("entry_time")).withColumn("h", F.hour("entry_time"))
    if test_day is None:
        test_day = e.agg(F.max("d")).first()[0]
    train = e.where((F.col("d") < F.lit(test_day)) & F.col("exit_station").isNotNull())
    exits = train.groupBy("exit_station").agg(F.count("*").alias("n_exit"))
    total = exits.agg(F.sum("n_exit").alias("n"), F.max(F.struct("n_exit", "exit_station")).alias("top")).first()
    trips, top = total["n"] or 1, total["top"] or (0, None)

    out = e.where(F.col("d") == F.lit(test_day))
    guesses = [F.struct(F.lit(top[0] / trips).alias("chance"), F.lit(top[1]).cast("string").alias("station"), F.lit("overall").alias("basis"))]
    for basis, keys in {
        "card_and_station": ["card_no", "entry_station"],
        "card": ["card_no"],
        "station_and_hour": ["entry_station", "h"],
        "station": ["entry_station"],
    }.items():
        counts = train.groupBy(*keys, "exit_station").agg(F.count("*").alias("n")).join(exits, "exit_station")
        weight = F.col("n") + prior * F.col("n_exit") / trips
        best = counts.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(
            F.max(F.struct(weight.alias("weight"), "exit_station")).alias("best"), F.sum("n").alias("all")
        )
        guess = F.struct(
            (F.col("best.weight") / (F.col("all") + prior)).alias("chance"),
            F.col("best.exit_station").alias("station"),
            F.lit(basis).alias("basis"),
        )
        best = best.select(*(f"_{k}" for k in keys), guess.alias(basis))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        out = out.join(best, same, "left").drop(*(f"_{k}" for k in keys))
        guesses.append(F.col(basis))
    out = out.withColumn("guess", F.greatest(*guesses))
    return out.select(
        "card_no",
        "entry_time",
        "entry_station",
        F.col("guess.station").alias("predicted_exit_station"),
        F.col("guess.basis").alias("basis"),
        F.col("exit_station").alias("actual_exit_station"),
    )

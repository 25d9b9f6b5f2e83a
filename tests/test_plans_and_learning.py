"""Plan shapes that matter at scale, and the learned and approximate jobs."""

from pyspark.sql import functions as F

from faregate.operators import cleaning, learn, reports
from faregate.plans import jobs
from faregate.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_and_day_filters_reach_the_scan(spark, small):
    metro = cleaning.metro_taps(cleaning.clean_taps(read_table(spark, small, "fare_taps"), ["2025-06-03"]))
    plan = _plan(metro)
    assert "PushedFilters" in plan and "deal_type" in plan.split("PushedFilters")[1].split("]")[0]


def test_count_only_leaderboard_builds_no_arrays(spark, small):
    plan = _plan(jobs.top_entry_stations(spark, small))
    assert "collect_list" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_spend_day_scope_has_no_join(spark, small):
    metro = cleaning.metro_taps(cleaning.clean_taps(read_table(spark, small, "fare_taps")))
    assert "Join" not in _plan(reports.card_spend_ranking(metro))


def test_card_kind_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    _, report = learn.card_kind_classifier(
        cleaning.clean_taps(read_table(spark, tables, "fare_taps")), read_table(spark, tables, "card_accounts")
    )
    row = report.first()
    assert row.n_held_out > 100 and row.accuracy >= 0.85


def test_approx_distinct_cards_within_allowance(spark, small):
    got = jobs.approx_distinct_cards_per_station(spark, small)
    metro = cleaning.entry_taps(cleaning.metro_taps(cleaning.clean_taps(read_table(spark, small, "fare_taps"))))
    per_station = metro.groupBy("day", "station").agg(F.count_distinct("card_no").alias("n"))
    exact = {(r.day, r.station): r.n for r in per_station.collect()}
    for r in got.collect():
        c = exact[(r.day, r.station)]
        assert abs(r.n_cards_est - c) <= max(2, 0.05 * c)


def test_approx_quantiles_are_durations_of_the_right_rank(spark, small):
    j = jobs.pair_card_journeys(spark, small)
    per_pair = {}
    for r in j.select("entry_station", "exit_station", "duration_s").collect():
        per_pair.setdefault((r.entry_station, r.exit_station), []).append(r.duration_s)
    for r in jobs.approx_trip_duration_quantiles(spark, small).collect():
        ds = sorted(per_pair[(r.entry_station, r.exit_station)])
        n = len(ds)
        assert r.n == n
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stratified_sample_is_deterministic_and_near_fraction(spark, odd):
    a = jobs.stratified_tap_sample(spark, odd, fraction=0.05, seed=3)
    b = jobs.stratified_tap_sample(spark, odd, fraction=0.05, seed=3)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    clean = cleaning.clean_taps(read_table(spark, odd, "fare_taps"))
    sizes = {(r.day, r.deal_type): r["count"] for r in clean.groupBy("day", "deal_type").count().collect()}
    got = {(r.day, r.deal_type): r["count"] for r in a.groupBy("day", "deal_type").count().collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - 0.05 * n) <= 4 * (0.05 * n) ** 0.5 + 1


def test_order_by_tap_time_positions_follow_day_and_time(spark, small):
    rows = jobs.order_by_tap_time(spark, small).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.day, r.deal_date) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == jobs.build_metro_taps(spark, small).count()


def test_forecast_and_anomaly_jobs_run(spark, small):
    assert jobs.station_entry_forecast(spark, small).count() > 0
    assert jobs.device_anomaly_scores(spark, small).where("score IS NULL").count() == 0
    assert set(r.profile for r in jobs.station_profile_clusters(spark, small).collect()) <= {
        "residential", "business", "interchange", "mixed"}


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_journey_pairing_deduplicates_once(spark, small):
    plan = _final_plan(jobs.pair_card_journeys(spark, small))
    assert "ReusedExchange" in plan
    assert plan.count("Window") >= 2


def test_most_active_cards_collects_arrays_for_chosen_keys_only(spark, small):
    plan = jobs.most_active_cards(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # The semi join that picks the top keys sits below the aggregate that collects arrays.
    assert plan.index("collect_list") < plan.index("LeftSemi")


def test_spend_over_all_days_reads_and_deduplicates_once(spark, odd):
    found = jobs.card_spend_ranking_all_days(spark, odd)
    found.collect()
    assert _plan(found).split("Initial Plan")[0].count("FileScan") == 1


def test_preview_shows_different_clean_taps(spark, scratch, odd):
    clean = jobs.dedup_raw_to_clean(spark, odd)
    found = jobs.preview_rows(spark, odd, 50)
    assert found.count() == found.distinct().count() == 50 and found.subtract(clean).count() == 0
    taps = read_table(spark, odd, "fare_taps").limit(3)
    taps.unionAll(taps).unionAll(taps).write.parquet(f"{scratch}/fare_taps.parquet")
    assert jobs.preview_rows(spark, scratch, 4).count() == taps.distinct().count()

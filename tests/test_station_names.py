"""Station-name normal forms checked against a plain-Python computation."""

import unicodedata
from collections import defaultdict

from faregate.functions.taps import normalize_station_name
from faregate.operators import cleaning, stations
from faregate.sources.tables import read_table


def _norm(name):
    s = unicodedata.normalize("NFKC", name).strip()
    return s[:-1] if len(s) > 1 and s.endswith("站") else s


def test_normal_form_rules():
    # Made-up spellings of one station.
    assert normalize_station_name(" 前海湾站 ") == "前海湾"
    assert normalize_station_name("前海湾") == "前海湾"
    assert normalize_station_name("站") == "站"
    assert normalize_station_name("ＡＢ站") == "AB"
    assert normalize_station_name(None) is None


def test_name_variants_brute_force(spark, odd):
    clean = cleaning.clean_taps(read_table(spark, odd, "fare_taps"))
    spellings, taps = defaultdict(set), defaultdict(int)
    for r in clean.where("station IS NOT NULL").select("station").collect():
        spellings[_norm(r.station)].add(r.station)
        taps[_norm(r.station)] += 1
    expected = {k: (sorted(v), taps[k]) for k, v in spellings.items() if len(v) >= 2}
    got = {r.station_norm: (r.variants, r.n_taps) for r in stations.station_name_variants(clean).collect()}
    assert got == expected and expected


def test_normalized_entry_ranking_brute_force(spark, odd):
    metro = cleaning.metro_taps(cleaning.clean_taps(read_table(spark, odd, "fare_taps")))
    counts, names = defaultdict(int), defaultdict(set)
    for r in metro.where("deal_type = '地铁入站'").select("day", "station").collect():
        key = (r.day, None if r.station is None else _norm(r.station))
        counts[key] += 1
        if r.station is not None:
            names[key].add(r.station)
    expected = {k: (c, len(names[k])) for k, c in counts.items()}
    got = {(r.day, r.station_norm): (r["count"], r.n_variants) for r in stations.station_entry_ranking_normalized(metro).collect()}
    assert got == expected

"""The bucketed neighbour search equals a plain per-key window on random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from faregate.operators.sequence import with_neighbours

BASE = dt.datetime(2024, 3, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", None]),  # key, NULL included
        st.integers(min_value=0, max_value=6 * 86400),  # seconds after the base time
        st.integers(min_value=0, max_value=3),  # tie breaker
    ),
    min_size=1,
    max_size=40,
    unique=True,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_bucketed_neighbours_equal_plain_window(spark, rows):
    data = [(k, BASE + dt.timedelta(seconds=s), t) for k, s, t in rows]
    df = spark.createDataFrame(data, "k string, ts timestamp_ntz, t int").withColumn("b", F.to_date("ts"))
    got = with_neighbours(df, ["k"], "b", ["ts", "t"], [])
    w = Window.partitionBy("k").orderBy("ts", "t")
    plain = df.select("k", "ts", "t", F.lead("ts").over(w).alias("n_ts"), F.lag("ts").over(w).alias("p_ts"),
                      F.lead("t").over(w).alias("n_t"), F.lag("t").over(w).alias("p_t"))
    a = sorted(map(tuple, got.select("k", "ts", "t", "next.ts", "prev.ts", "next.t", "prev.t").collect()), key=repr)
    b = sorted(map(tuple, plain.select("k", "ts", "t", "n_ts", "p_ts", "n_t", "p_t").collect()), key=repr)
    assert a == b

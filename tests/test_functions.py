"""Column functions against plain Python statements of the same rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.functions.numeric import ceil_to_multiple, round_half_up_to
from shelfwise.functions.text import order_file_name, thousands


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=200),
       st.sampled_from([2, 5, 10, 100]))
def test_round_half_up(spark, values, multiple):
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r.r for r in df.select(round_half_up_to(F.col("n"), multiple).alias("r")).collect()]
    want = [(v + multiple // 2) // multiple * multiple for v in values]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=10**12),
                          st.integers(min_value=1, max_value=500)), min_size=1, max_size=200))
def test_ceil_to_pack(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, pack int")
    got = [r.r for r in df.select(ceil_to_multiple(F.col("n"), F.col("pack")).alias("r")).collect()]
    want = [-(-n // p) * p for n, p in pairs]
    assert got == want


def test_strict_date_accepts_only_the_iso_form(spark):
    # Made-up raw date texts in the forms tills send.
    texts = ["2026-02-03", "03/02/2026", "2026-02-03T00:00:00", "2026-02-30", "2026-2-3",
             " 2026-02-03", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(strict_date("t").alias("d")).collect()]
    assert got == [dt.date(2026, 2, 3), None, None, None, None, None, None, None]


def test_thousands_and_file_name(spark):
    df = spark.createDataFrame(
        [(1270, -1250, "82550.00", "SUP-1", "Fruits & Légumes / Sud", dt.date(2026, 2, 3))],
        "q bigint, s bigint, v string, sid string, name string, d date")
    r = df.select(thousands(F.col("q")).alias("q"), thousands(F.col("s")).alias("s"),
                  thousands(F.col("v").cast("decimal(38,2)"), 2).alias("v"),
                  order_file_name(F.col("sid"), F.col("name"), F.col("d")).alias("f")).first()
    assert (r.q, r.s, r.v) == ("1,270", "-1,250", "82,550.00")
    assert r.f == "ORDER_SUP-1_Fruits_&_Légumes___Sud_2026-02-03.csv"


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text(alphabet="ABCabc-0123 é", min_size=0, max_size=6), min_size=1,
               max_size=300),
       st.integers(min_value=1, max_value=12))
def test_sorted_position_equals_python_sort(spark, keys, partitions):
    from shelfwise.functions.ranking import sorted_position

    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = {r.k: r.rank for r in sorted_position(df, ["k"], partitions=partitions).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    assert got == want

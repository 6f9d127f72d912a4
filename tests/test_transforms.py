import datetime as dt

import pytest

from starmart.operators.transforms import (date_spine, filter_bounding_box, join_anti_orphans,
                                           join_lookup_fallback, latest_per_key,
                                           most_frequent_per_key)


def test_bounding_box_inclusive_and_null(spark):
    df = spark.createDataFrame([(-33.75, -50.0), (0.0, 0.0), (None, -50.0), (5.27, -34.79)],
                               "lat double, lng double")
    kept = {tuple(r) for r in filter_bounding_box(df, "lat", "lng").collect()}
    assert kept == {(-33.75, -50.0), (5.27, -34.79)}


def test_most_frequent_pair_is_chosen_together(spark):
    rows = [("z", "A", "X")] * 3 + [("z", "B", "Y")] * 2 + [("z", "C", "Y")] * 2
    df = spark.createDataFrame(rows, "zip string, city string, state string")
    out = most_frequent_per_key(df, ["zip"], ["city", "state"]).collect()
    assert [(r.city, r.state) for r in out] == [("A", "X")]


def test_latest_per_key_null_time_loses(spark):
    rows = [("p", None, "o1", "old"), ("p", dt.datetime(2017, 1, 1), "o2", "new"),
            ("q", None, "o3", "only")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, oid string, v string")
    out = {r.k: r.v for r in latest_per_key(df, ["k"], ["ts", "oid"], ["v"]).collect()}
    assert out == {"p": "new", "q": "only"}


def test_lookup_fallback_and_fan_out(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "id string, c string")
    lookup = spark.createDataFrame([("a", "A")], "c string, e string")
    out = {r.id: r.out for r in join_lookup_fallback(df, lookup, "c", "e", "out").collect()}
    assert out == {"1": "A", "2": "b", "3": "unknown"}
    dup = spark.createDataFrame([("a", "A"), ("a", "A2")], "c string, e string")
    assert join_lookup_fallback(df, dup, "c", "e", "out").count() == 4


def test_anti_orphans_counts_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert join_anti_orphans(child, parent, "k", "k").count() == 2


def test_date_spine(spark):
    days = date_spine(spark, "2016-01-01", "2020-12-31").collect()
    assert len(days) == 1827
    assert days[0].full_date == dt.date(2016, 1, 1)
    with pytest.raises(ValueError):
        date_spine(spark, "2020-01-02", "2020-01-01")


def test_salted_join_equals_plain_join(spark):
    from starmart.operators.transforms import hot_keys, hot_keys_of, salted_join

    fact = spark.createDataFrame([("hot", i) for i in range(30)] + [("cold", 1), (None, 2)],
                                 "k string, v long")
    dim = spark.createDataFrame([("hot", "H"), ("cold", "C"), ("other", "O")], "k string, d string")
    hot = hot_keys(fact, "k", 0.5)
    assert hot == ["hot"]
    both = hot_keys_of(fact.withColumn("j", fact["v"] % 2), ["k", "j"], 0.4)
    assert both == {"k": ["hot"], "j": [0, 1]} or both == {"k": ["hot"], "j": [1, 0]}
    for how in ("inner", "left"):
        got = sorted(map(tuple, salted_join(fact, dim, "k", hot, 5, how).collect()), key=repr)
        want = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        assert got == want

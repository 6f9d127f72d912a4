import datetime as dt
from decimal import Decimal

from starmart.functions import (date_diff_days, date_key, date_week_sunday, flag_late, id_pack, id_unpack, money,
                                money_round, str_display_label, str_normalize, str_trim,
                                str_zero_pad)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_trim_unicode_whitespace(spark):
    rows = [("\tok\n",), ("   ",), (None,), (" a b　",), ("x\r\n",)]
    assert one(spark, rows, "s string", str_trim("s")) == ["ok", "", None, "a b", "x"]


def test_normalize_keeps_accents(spark):
    assert one(spark, [(" são paulo ",), ("\trio ",)], "s string",
               str_normalize("s")) == ["SÃO PAULO", "RIO"]


def test_zero_pad(spark):
    assert one(spark, [(1037,), (123456,), (None,), (1,)], "z long",
               str_zero_pad("z")) == ["01037", "12345", None, "00001"]


def test_display_label(spark):
    assert one(spark, [("bed_bath_table",), ("UPPER_case",), (None,)], "s string",
               str_display_label("s")) == ["Bed Bath Table", "Upper Case", None]


def test_date_diff_counts_calendar_days(spark):
    rows = [(dt.datetime(2017, 1, 1, 23, 59), dt.datetime(2017, 1, 2, 0, 1)),
            (dt.datetime(2017, 1, 5, 1, 0), dt.datetime(2017, 1, 3, 23, 0)),
            (dt.datetime(2017, 1, 5, 1, 0), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(date_diff_days("b", "a")).collect()] == [1, -2, None]


def test_week_starting_sunday(spark):
    days = [dt.date(2016, 1, 1), dt.date(2016, 1, 3), dt.date(2017, 1, 1), dt.date(2017, 12, 31)]
    out = one(spark, [(d,) for d in days], "d date", date_week_sunday("d"))
    assert out == [0, 1, 1, 53]


def test_date_key(spark):
    assert one(spark, [(dt.date(2018, 3, 9),)], "d date", date_key("d")) == [20180309]


def test_money_rounds_after_adding(spark):
    df = spark.createDataFrame([(1.004, 1.004), (1.005, 0.0), (None, 1.0)], "p double, f double")
    out = df.select(money("p"), money("f"), money_round("p", "f")).collect()
    assert tuple(out[0]) == (Decimal("1.00"), Decimal("1.00"), Decimal("2.01"))
    assert out[1][0] == Decimal("1.01")
    assert out[2][2] is None


def test_flag_late_compares_dates(spark):
    promised = dt.datetime(2018, 1, 10, 0, 0)
    rows = [(dt.datetime(2018, 1, 10, 23, 59), promised), (dt.datetime(2018, 1, 11), promised),
            (None, promised)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, p timestamp_ntz")
    assert [r[0] for r in df.select(flag_late("a", "p")).collect()] == [False, True, False]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(" a ", 1.0)], "s string, x double")
    plan = df.select(str_normalize("s"), money("x"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_length_counts_characters(spark):
    from starmart.functions import str_length

    assert one(spark, [("SÃ",), ("",), (None,)], "s string", str_length("s")) == [2, 0, None]


def test_packed_ids_are_short_and_come_back(spark):
    ids = ["0f" * 16, "0F" * 16, "abc", "ab", "AB", "", "o1", "são", "ab\n", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", id_pack("id")) \
        .withColumn("back", id_unpack("packed")).collect()
    assert [r.back for r in rows] == ids
    assert len({None if r.packed is None else bytes(r.packed) for r in rows}) == len(ids)
    assert len(rows[0].packed) == 17

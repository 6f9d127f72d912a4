from collections import Counter

import pytest

from starmart.operators import quality as q
from starmart.plans import suites
from starmart.plans.warehouse import Models
from starmart.sources.raw import read_raw_tables
from tests.conftest import data_dir


def test_not_null_counts_rows_once(spark):
    df = spark.createDataFrame([(None, None), ("a", "b")], "x string, y string")
    assert q.dq_not_null(df, ["x", "y"]).first().violations == 1


def test_unique_groups_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "k string")
    assert [tuple(r) for r in q.dq_unique(df, ["k"]).collect()] == [(None, 2)]


def test_nulls_and_empty_input_pass(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert q.dq_range(df, ["v"], 0).first().violations == 0
    empty = spark.createDataFrame([], "v double, s string")
    assert q.dq_range(empty, ["v"], 0).first().violations == 0
    assert q.dq_accepted_values(empty, "s", ["A"]).first().violations == 0


def test_planted_defects_are_caught(spark):
    df = spark.createDataFrame([(-1.0, "XX", 5.0, 2.0, 3.0)], "v double, s string, t double, "
                               "a double, b double")
    assert q.dq_range(df, ["v"], 0).first().violations == 1
    assert q.dq_fixed_length(df, "s", 3).first().violations == 1
    assert q.dq_accepted_values(df, "s", ["A"]).first().violations == 1
    assert q.dq_derived_amount(df, "t", ["a", "b"]).first().violations == 0


@pytest.mark.parametrize("rows,schema,expected", [
    ([], "n long", "PASS"),
    ([(5, True)], "n long, ok boolean", "PASS"),
    ([(0, 0)], "a long, b long", "PASS"),
    ([(3,)], "n long", "FAIL"),
    ([("x",)], "s string", "INFO"),
    ([(None,)], "n long", "INFO"),
    ([(0,), (0,)], "n long", "FAIL"),
])
def test_verdict_rules(spark, rows, schema, expected):
    df = spark.createDataFrame(rows, schema)
    assert q.dq_verdict(df).first().status == expected


def test_informational_verdict(spark):
    assert q.dq_verdict(spark.createDataFrame([(3,)], "n long"), True).first().status == "INFO"
    assert q.is_informational("-- eyeball the distinct values")


def test_suite_matches_single_check_verdicts(spark):
    """Each fused status equals the verdict of the check's own result, judged alone."""
    m = Models(spark, read_raw_tables(spark, data_dir("sf0.001")))
    src = suites.ModelSource(m, m.raw)
    cat = suites.catalogue()
    report = {(r.table_name, r.check_no): r.status for r in suites.quality_suite(src, cat).collect()}
    assert len(report) == 112
    counts = Counter(report.values())
    assert counts["INFO"] == 14
    for table, checks in cat.items():
        for i, chk in enumerate(checks, 1):
            if chk.informational:
                assert report[(table, i)] == "INFO"
                continue
            result = chk.evidence(src, src[table])
            if chk.kind in ("not_null", "fixed_length", "range", "bounding_box",
                            "accepted_values", "date_order", "derived_amount",
                            "flag_consistency", "date_key", "referential", "unique"):
                expected = "PASS" if result.limit(1).count() == 0 else "FAIL"
            else:
                expected = q.dq_verdict(result).first().status
            assert report[(table, i)] == expected, (table, i, chk.rule)


def test_gate_counts(spark):
    report = spark.createDataFrame([("t", 1, "PASS"), ("t", 2, "FAIL"), ("t", 3, "INFO")],
                                   "table_name string, check_no bigint, status string")
    row = suites.quality_gate(report).first()
    assert (row.pass_count, row.fail_count, row.info_count, row.gate) == (1, 1, 1, "FAILED")
    with pytest.raises(suites.QualityGateFailed):
        suites.enforce_gate(row.asDict())


def _suite(spark, **rows):
    from tests.fixtures import raw

    m = Models(spark, raw(spark, **rows))
    src = suites.ModelSource(m, m.raw)
    return {(r.table_name, r.check_no): r.status for r in suites.quality_suite(src).collect()}


def test_purchase_outside_calendar_fails_orphan_and_parity(spark):
    from tests.fixtures import buyer, line, order, ts

    report = _suite(
        spark,
        raw_customers=[buyer("c1", "u1", 1001)], raw_sellers=[("s1", 1001, "x", "sp")],
        raw_products=[("p1", "cama", 10, 100, 1, 100.0, 1.0, 1.0, 1.0)],
        raw_category_translation=[("cama", "bed_bath_table")],
        raw_orders=[order("o1", "c1", ts(2018, 1, 1)), order("o2", "c1", ts(2021, 2, 1))],
        raw_order_items=[line("o1", 1), line("o2", 1)])
    assert report[("fact_order_items", 7)] == "FAIL"
    assert report[("rpt_order_items_summary", 1)] == "FAIL"
    assert report[("fact_order_items", 1)] == "PASS"


def test_duplicate_lookup_key_fails_parity(spark):
    report = _suite(spark,
                    raw_products=[("p1", "cama", 10, 100, 1, 100.0, 1.0, 1.0, 1.0)],
                    raw_category_translation=[("cama", "bed"), ("cama", "bedding")])
    assert report[("stg_products", 1)] == "FAIL"
    assert report[("stg_products", 3)] == "FAIL"


def test_sql_checks_are_judged_by_the_verdict_rules(spark):
    spark.createDataFrame([(1, "a"), (2, None)], "id long, v string") \
        .createOrReplaceTempView("check_input")
    checks = [("no_nulls", "v is never NULL", "SELECT count_if(v IS NULL) FROM check_input"),
              ("ids_positive", "all ids positive", "SELECT bool_and(id > 0) FROM check_input"),
              ("values", "eyeball the values", "SELECT DISTINCT v FROM check_input"),
              ("none_left", "no id above 5", "SELECT * FROM check_input WHERE id > 5")]
    out = {r.check: r.status for r in q.dq_sql_checks(spark, checks).collect()}
    assert out == {"no_nulls": "FAIL", "ids_positive": "PASS", "values": "INFO",
                   "none_left": "PASS"}
    assert q.dq_sql_checks(spark, []).count() == 0


def test_count_having(spark):
    from starmart.operators.transforms import agg_count_having

    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert [tuple(r) for r in agg_count_having(df, ["k"], 2).collect()] == [("a", 2)]


def test_evidence_holds_the_offending_rows(spark):
    from tests.fixtures import line, raw

    m = Models(spark, raw(spark, raw_order_items=[line("o1", 1, price=0.0), line("o2", 1)]))
    src = suites.ModelSource(m, m.raw)
    evidence = suites.quality_evidence(src, [("stg_order_items", 3, "FAIL"),
                                             ("stg_order_items", 2, "PASS")]).collect()
    assert len(evidence) == 1
    assert evidence[0].kind == "range" and '"order_id":"o1"' in evidence[0].evidence


def test_numeric_profile_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "d long")
    row = q.profile_numeric(df, "d").first()
    assert (row.min_days, row.mean_days, row.max_days, row.over_60, row.over_180) == \
        (None, None, None, 0, 0)


def test_span_and_row_count(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 1, 3),)], "d date")
    assert q.dq_span(df, "d", dt.date(2016, 1, 1), dt.date(2016, 1, 3)).first().span_match
    assert not q.dq_span(df, "d", dt.date(2016, 1, 1), dt.date(2016, 1, 4)).first().span_match
    assert q.dq_row_count(df, "==", 2).first().holds
    assert not q.dq_row_count(df.limit(0), ">", 0).first().holds

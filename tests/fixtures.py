"""Small raw tables built in the tests; every id and value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from starmart.schemas import RAW_SCHEMAS


def ts(*parts: int) -> dt.datetime:
    return dt.datetime(*parts)


def raw(spark, **rows):
    """Raw tables from row lists; tables not given are empty."""
    return {name: spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name])
            for name in RAW_SCHEMAS}


def order(oid, cid, purchased, status="delivered", delivered=None, estimated=None):
    return (oid, cid, status, purchased, purchased, None, delivered,
            estimated or ts(2018, 12, 31))


def buyer(cid, person, zip_code, city="x", state="sp"):
    return (cid, person, zip_code, city, state)


def line(oid, n, product="p1", seller="s1", price=10.0, freight=1.0):
    return (oid, n, product, seller, ts(2018, 1, 5), price, freight)

"""Compare a Spark result with the same query in DuckDB over the raw Parquet tables."""

from __future__ import annotations

import decimal
import glob
import os


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def canonical(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    got = canonical(df.collect())
    want = canonical(expected)
    assert len(got) == len(want)
    assert got == want

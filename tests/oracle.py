"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalised(rows, digits=6):
    keyed = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(keyed, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6):
    columns, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == columns, (spark_df.columns, columns)
    a, b = normalised(got, digits), normalised(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)

"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

import datetime
import math

import duckdb

TABLES = ["comments", "submissions", "labeled_data", "regions", "model_terms", "model_heads"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return v


def rows_of(records) -> list:
    return [repr(tuple(norm(x) for x in r)) for r in records]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    got = rows_of(spark_df.collect())
    expected = rows_of(con.execute(sql).fetchall())
    if ordered:
        assert got == expected
    else:
        missing = sorted(set(expected) - set(got))[:3]
        extra = sorted(set(got) - set(expected))[:3]
        assert sorted(got) == sorted(expected), f"missing {missing} extra {extra}"

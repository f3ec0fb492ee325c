"""Shared helpers of the tests: DuckDB over DataFrames and multiset comparison."""

import math

import duckdb


def norm(v, places=9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df, places=9):
    return sorted((tuple(norm(v, places) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql, tables, places=9):
    """Run ``sql`` over pandas frames registered under their names."""
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame)
    return sorted((tuple(norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def parquet_views(sf_dir, names=("customers", "usage_events", "score_requests", "churn_scores")):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir}/{name}.parquet'")
    return con

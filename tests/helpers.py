"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("sheet_rows", "feed_layouts", "target_records", "load_responses", "landed_files", "orders")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(spark_df):
    return sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=repr)


def sql_rows(con, sql, columns):
    cols = ", ".join(f'"{c}"' for c in columns)
    return sorted((tuple(norm(x) for x in r) for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()), key=repr)

"""Comparison helpers shared by the tests."""

import math

import duckdb

TABLES = ("incidents", "category_sets", "neighborhoods", "report_lines")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v, places=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((norm(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)

"""Misspelt addresses, against the comparison of all pairs. The addresses are made up for the test."""

import os
import random

import duckdb
import pytest

from crimelens.plans import quality
from crimelens.plans.tables import Tables
from tests.helpers import duck, rows_of, sql_rows

SCHEMA = "address string, x double, y double"
HERE, FAR = (-122.42, 37.76), (-122.45, 37.76)


def found(spark, rows):
    incidents = spark.createDataFrame(rows, SCHEMA)
    return {r["address"]: tuple(r)[2:5] for r in quality.address_linking(Tables(spark, incidents=incidents)).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = quality.address_linking(spark, folder)
    assert rows_of(got) == sql_rows(duck(folder), quality.ADDRESS_LINKING_SQL)


@pytest.mark.parametrize("seed", range(3))
def test_no_close_pair_is_lost(spark, scratch, seed):
    """Names over few letters, with one to three edits each, so that very many are close to each other."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("AAB /") for _ in range(n))
    rows = []
    for _ in range(60):
        name, block, place = text(rng.randint(1, 14)), rng.choice(["", "10 Block of "]), rng.choice([HERE, FAR, (None, None)])
        rows += [(block + name, *place)] * 9
        for _ in range(5):
            wrong = name
            for _ in range(rng.randint(1, 3)):
                i = rng.randint(0, len(wrong))
                wrong = wrong[:i] + text(rng.randint(0, 1)) + wrong[i + rng.randint(0, 1):]
            rows.append((block + wrong, *rng.choice([place, place, HERE, (-120.5, 90.0)])))
    incidents = spark.createDataFrame(rows, SCHEMA)
    incidents.coalesce(1).write.parquet(f"{scratch}/incidents")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incidents AS SELECT * FROM '{scratch}/incidents/*.parquet'")
    want = sql_rows(con, quality.ADDRESS_LINKING_SQL)
    assert len(want) > 50 and rows_of(quality.address_linking(Tables(spark, incidents=incidents))) == want


def test_what_is_linked(spark):
    usual = [("800 Block of HARBOR ST", *HERE)] * 12
    rows = [
        ("800 Block of HARBR ST", *HERE), ("800 Block of HRABOR ST", *HERE), ("800 block of  harbor st", *HERE),
        ("800 Block of HARBOUR ST", None, None),  # never located
        ("800 Block of HARPER ST", *FAR),  # another street
        ("900 Block of HARBR ST", *HERE), ("800 Block of HAVEN ST", *HERE), ("", *HERE), ("  ", *HERE), (None, *HERE),
    ]
    street = "800 Block of HARBOR ST"
    assert found(spark, usual + rows) == {
        "800 Block of HARBR ST": (street, 12, 1), "800 Block of HRABOR ST": (street, 12, 2),
        "800 block of  harbor st": (street, 12, 0), "800 Block of HARBOUR ST": (street, 12, 1)}


def test_as_frequent_spellings_stay_apart(spark):
    assert found(spark, [("MAPLE ST / OAK AV", *HERE)] * 3 + [("MAPLES ST / OAK AV", *HERE)]) == {}
    assert found(spark, []) == {}

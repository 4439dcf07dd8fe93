"""Model and approximate jobs checked against brute-force versions, exact
answers and held-out data."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrend import queries


def _base(data_dir):
    return str(data_dir / "sf0.01")


def _brute_isotonic(y):
    n = len(y)
    return [max(min(sum(y[j:k + 1]) / (k - j + 1) for k in range(i, n)) for j in range(i + 1)) for i in range(n)]


def test_approx_distinct_places_within_five_percent(spark, data_dir):
    base = _base(data_dir)
    typed = queries.daily_reports_typed(spark, base).filter("valid")
    exact = {r["k"]: (r["n"], r["p"]) for r in typed.groupBy(F.lower("country").alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.coalesce(F.lower("province"), F.lit("\u0000"))).alias("p")).collect()}
    for r in queries.approx_distinct_places(spark, base).collect():
        n, p = exact[r["country_key"]]
        assert r["reports"] == n
        assert abs(r["places_estimate"] - p) <= 0.05 * p


def test_heavy_places_cover_every_heavy_place(spark, data_dir):
    base = _base(data_dir)
    reports = spark.read.parquet(f"{base}/daily_reports.parquet")
    total = reports.count()
    exact = reports.groupBy("country_region", "province_state").count().collect()
    got = {(r["country"], r["province"]): r["reports_estimate"] for r in queries.approx_heavy_places(spark, base).collect()}
    for r in exact:
        key = (r["country_region"], r["province_state"])
        if r["count"] >= 0.01 * total:
            assert abs(got[key] - r["count"]) <= 0.001 * total
        elif key in got:
            assert r["count"] > 0.005 * total


def _county_tables(spark, totals, population=1_000_000):
    """One county's wide tables with these cumulative counts from 2020-01-22 on."""
    from casetrend.functions.dates import column_for

    days = [column_for(dt.date(2020, 1, 22) + dt.timedelta(days=i)) for i in range(len(totals))]
    ids = "uid string, iso2 string, iso3 string, code3 string, fips string, admin2 string, province_state string, country_region string, lat string, lon string, combined_key string"
    row = ("1", "US", "USA", "840", "1", "C", "S", "US", "1", "1", "C, S, US")
    counts = ", ".join(f"{d} int" for d in days)
    cases = spark.createDataFrame([(*row, *totals)], f"{ids}, {counts}")
    return cases, spark.createDataFrame([(*row, population, *totals)], f"{ids}, population int, {counts}")

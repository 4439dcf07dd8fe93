"""Lenient parsing of report text, on small rows built here (made up, including odd ones)."""

import datetime as dt

from pyspark.sql import functions as F

from casetrend.functions.text import clean_name, fold_name, lenient_count, parse_mdy_date, parse_report_date, parse_update_time


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).collect()[0]["x"]


def test_lenient_count(spark):
    cases = {"12": 12, "12.0": 12, "12.7": 12, "-3": -3, "+4": 4, "-3.9": -3, "n/a": None, "-": None, "": None,
             " 12": None, "1e3": None, "12.": None, None: None, "99999999999999999999": None}
    for text, want in cases.items():
        assert _one(spark, lenient_count, text) == want, text


def test_timeline_dates_accept_only_month_day_year(spark):
    cases = {"03/01/2020": dt.date(2020, 3, 1), "3/1/2020": dt.date(2020, 3, 1), "2020-03-01": None,
             "3/1/20": None, "2/30/2020": None, "junk": None, "3/1/2020 x": None, None: None}
    for text, want in cases.items():
        assert _one(spark, parse_mdy_date, text) == want, text


def test_report_dates_accept_three_layouts(spark):
    cases = {"03/01/2020": dt.date(2020, 3, 1), "2020-03-01": dt.date(2020, 3, 1), "3/1/20": dt.date(2020, 3, 1),
             "13/1/2020": None, "2021-02-29": None, "": None}
    for text, want in cases.items():
        assert _one(spark, parse_report_date, text) == want, text


def test_update_times(spark):
    cases = {
        "2020-03-01 12:34:56": dt.datetime(2020, 3, 1, 12, 34, 56),
        "2020-03-01T12:34:56": dt.datetime(2020, 3, 1, 12, 34, 56),
        "3/1/20 4:05": dt.datetime(2020, 3, 1, 4, 5),
        "3/1/2020 4:05": None,
        "2021-02-29 12:34:56": None,
        "2020-03-01T25:00:00": None,
        "2020-03-01 12:34:56\n": None,
        "yesterday": None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_update_time, text) == want, text


def test_names(spark):
    assert _one(spark, clean_name, "  New   Place \t") == "New Place"
    assert _one(spark, clean_name, "   ") is None
    for text in ("", "\n", None):
        assert _one(spark, clean_name, text) is None
    for text in ("New Place", " New Place", "New Place ", "New  Place", "New\tPlace", "New Place\n", "New \n Place"):
        assert _one(spark, clean_name, text) == "New Place", text
    assert _one(spark, fold_name, " NEW  place") == "new place"

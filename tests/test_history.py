"""Counts as known on later days, silent places, places by period and misspelt names, on made-up reports."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from casetrend.plans import history
from casetrend.plans.daily import daily_latest_per_place_day
from casetrend.streaming import reports as streams
from casetrend.streaming import silence

SCHEMA = "sno bigint, observation_date string, province_state string, country_region string, last_update string, confirmed string, deaths string, recovered string"
FIRST = dt.date(2021, 1, 1)


def _reports(spark, rows):
    return spark.createDataFrame([(i, f"{d:%m/%d/%Y}", p, c, u, str(n), "1", "0") for i, (d, p, c, u, n) in enumerate(rows)], SCHEMA)


def _random_reports(spark):
    rng, rows = random.Random(4), []
    for _ in range(300):
        day = FIRST + dt.timedelta(days=rng.randrange(6))
        seen = day + dt.timedelta(days=rng.randrange(8))
        rows.append((day, rng.choice(["Ohio", "ohio", "Utah", None]), rng.choice(["US", "us", "Peru"]), f"{seen} {rng.randrange(24):02d}:00:00", rng.randrange(3)))
    reports = _reports(spark, rows)
    return reports.union(reports.limit(40))


def test_known_counts_equal_a_replay_of_the_reports(spark):
    reports = _random_reports(spark)
    known = history.country_totals_as_known(reports).cache()
    for day in (FIRST + dt.timedelta(days=i) for i in (0, 3, 7, 20)):
        received = reports.where(F.to_date("last_update") <= F.lit(day))
        replay = streams.country_day_totals(daily_latest_per_place_day(received))
        assert sorted(map(tuple, history.known_on(known, day).collect())) == sorted(map(tuple, replay.collect()))


def test_known_periods_follow_each_other_and_differ(spark):
    rows = sorted(map(tuple, history.country_totals_as_known(_random_reports(spark)).collect()), key=lambda r: r[:3])
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2]:
            assert a[3] + dt.timedelta(days=1) == b[2] and a[4:] != b[4:]
        else:
            assert a[3] is None


def test_silences(spark):
    days = {("Ohio", "US"): [0, 1, 15, 30], ("Utah", "US"): [0, 17], (None, "Peru"): [31], ("Lima", "Peru"): [5, 6]}
    reports = _reports(spark, [(FIRST + dt.timedelta(days=d), p, c, None, 1) for (p, c), found in days.items() for d in found])
    got = {(r.province_key, (r.last_report - FIRST).days, r.resumed and (r.resumed - FIRST).days, r.missing_days) for r in history.silent_places(reports).collect()}
    # Ohio: 13 days are no silence yet, 14 are. Lima has not come back.
    assert got == {("ohio", 15, 30, 14), ("utah", 0, 17, 16), ("utah", 17, None, 14), ("lima", 6, None, 25)}
    assert history.silent_places(reports.limit(0)).count() == 0


def test_silence_alerts_are_given_once_also_after_a_restart(spark, tmp_path):
    def arrive(name, found):
        rows = [(FIRST + dt.timedelta(days=d), p, "US", None, 1) for p, d in found]
        _reports(spark, rows).write.parquet(str(tmp_path / "in" / f"arrival={name}"))

    def run():
        silence.run_silence_stream(streams.report_stream(spark, str(tmp_path / "in" / "*")), root)
        return sorted((r.province_key, (r.last_report - FIRST).days) for r in silence.delivered_silences(spark, root).collect())

    root = str(tmp_path / "state")
    arrive(1, [("Ohio", 0), ("Utah", 1)])
    assert run() == []
    arrive(2, [("Ohio", 40)])
    assert run() == [("ohio", 0), ("utah", 1)]
    assert run() == [("ohio", 0), ("utah", 1)]
    # Late reports: Ohio was never silent for long, and Utah has been since day 20.
    arrive(3, [("Ohio", 12), ("Ohio", 26), ("Utah", 20)])
    assert run() == [("ohio", 0), ("utah", 1), ("utah", 20)]
    left = {(r.province_key, (r.last_report - FIRST).days) for r in silence.stream_silent_places(spark, root).collect()}
    assert left == {("utah", 1), ("utah", 20)}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]

"""Measures derived from the county series, on made-up curves with results worked out by hand."""

import datetime as dt
import math

from casetrend.functions.dates import column_for
from casetrend.plans import county, state

START = dt.date(2021, 1, 1)


def _day(i):
    return START + dt.timedelta(days=i)


def _table(spark, totals, population=None):
    """One county per (state, name) with its cumulative counts."""
    days = [column_for(_day(i)) for i in range(len(next(iter(totals.values()))))]
    rows = [(str(i), s, c, *values) for i, ((s, c), values) in enumerate(totals.items())]
    table = spark.createDataFrame(rows, "uid string, province_state string, admin2 string, " + ", ".join(f"{d} bigint" for d in days))
    return table if population is None else table.selectExpr("*", f"{population} AS population")


def _running(new):
    return [sum(new[: i + 1]) for i in range(len(new))]


def test_doubling_time_looks_for_the_latest_day_with_half_the_cases(spark):
    totals = {("A", "x"): [0, 1, 2, 5, 3, 6, 7], ("B", "x"): [4, 4, None, 8, 8, 9, 9]}
    got = {(r.state, (r.date - START).days): r.doubling_days for r in state.state_doubling_time(_table(spark, totals), _table(spark, totals, 1)).collect()}
    # A fell on its fifth day, so on the sixth, three cases were the last half of six.
    want_a = {1: 1, 2: 1, 3: 1, 4: 3, 5: 1, 6: 2}
    want_b = {0: None, 1: None, 3: 2, 4: 3, 5: 4, 6: 5}
    assert got == {**{("A", d): n for d, n in want_a.items()}, **{("B", d): n for d, n in want_b.items()}}


def test_deaths_that_follow_cases_after_five_days(spark):
    new = [10 + round(8 * math.sin(i / 3)) + i % 4 for i in range(60)]
    died = [0] * 5 + [n * 2 for n in new[:-5]]
    cases, deaths = {("A", "x"): _running(new), ("flat", "x"): [0] * 60}, {("A", "x"): _running(died), ("flat", "x"): [0] * 60}
    got = {r.state: r for r in state.cases_to_deaths_lag(_table(spark, cases), _table(spark, deaths, 1), max_lag=10).collect()}
    assert got["A"].best_lag == 5 and got["A"].correlation > 0.999
    assert (got["flat"].best_lag, got["flat"].correlation, got["flat"].pairs) == (None, None, None)


def test_hotspots_reach_the_threshold_within_seven_days(spark):
    totals = {
        ("A", "just"): [5, 5, 5, 5, 5, 5, 5, 15],
        ("A", "below"): [5, 5, 5, 5, 5, 5, 5, 14],
        ("A", "too early"): [50, 50, 50, 50, 50, 50, 50, 50],
        ("A", "unknown"): [5, 5, 5, None, 5, 5, 5, 99],
    }
    got = county.hotspot_counties(_table(spark, totals), _table(spark, totals, 10_000), threshold=100).collect()
    assert [(r.county, r.recent_cases, r.recent_per_100k) for r in got] == [("just", 10, 100.0)]
    day_before = county.hotspot_counties(_table(spark, totals), _table(spark, totals, 10_000), as_of=_day(6), threshold=100).collect()
    assert [r.county for r in day_before] == ["too early"]


def test_anomalies_stand_out_from_the_days_before(spark):
    new = [4, 6, 4, 6, 4, 6, 9, 5, 30]
    got = state.new_case_anomalies(_table(spark, {("A", "x"): _running(new)}), _table(spark, {("A", "x"): _running(new)}, 1), window=6, z_min=3.0).collect()
    # Six days of 4 and 6 have mean 5 and deviation sqrt(6 / 5), so 9 lies 3.65 deviations above.
    first = next(r for r in got if r.date == _day(6))
    assert (first.new_cases, first.prior_mean) == (9, 5.0) and math.isclose(first.z, 4 / math.sqrt(6 / 5))
    assert {r.date for r in got} == {_day(6), _day(8)}

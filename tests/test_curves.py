"""Waves, growth periods and forecast errors on made-up case curves."""

import datetime as dt
import itertools

import numpy as np

from casetrend.functions.dates import column_for
from casetrend.plans import curves

START = dt.date(2020, 3, 1)


def _tables(spark, new_by_state, population=100_000):
    """County tables with one county per state, from its new cases per day (None: not reported)."""
    days = len(next(iter(new_by_state.values())))
    names = [column_for(START + dt.timedelta(days=i)) for i in range(days)]
    rows = []
    for i, (state, new) in enumerate(new_by_state.items()):
        total, cells = 0, []
        for n in new:
            total += n or 0
            cells.append(None if n is None else total)
        rows.append((str(i), state, "x", *cells))
    cases = spark.createDataFrame(rows, "uid string, province_state string, admin2 string, " + ", ".join(f"{c} bigint" for c in names))
    people = spark.createDataFrame([(r[0], population) for r in rows], "uid string, population int")
    return cases, cases.join(people, "uid")


def _day(i):
    return START + dt.timedelta(days=i)


def test_waves_join_across_thirteen_quiet_days_but_not_fourteen(spark):
    def two_bursts(gap):
        # One day with 200 cases keeps the weekly sum high for seven days.
        return [0] * 10 + [200] + [0] * (6 + gap) + [300] + [0] * 20 + [0] * (30 - gap)

    new = {"near": two_bursts(13), "far": two_bursts(14), "quiet": [1] * 68}
    got = {(r.state, r.wave): r for r in curves.state_case_waves(*_tables(spark, new)).collect()}
    assert set(got) == {("near", 1), ("far", 1), ("far", 2)}
    near = got["near", 1]
    assert (near.start_date, near.end_date, near.peak_date, near.peak_per_100k, near.cases) == (_day(10), _day(36), _day(30), 300.0, 500)
    assert (got["far", 1].end_date, got["far", 2].start_date, got["far", 2].cases) == (_day(16), _day(31), 300)


def test_waves_need_people_and_a_known_week(spark):
    new = {"A": [500] * 6 + [None] * 3 + [500] * 8}
    assert curves.state_case_waves(*_tables(spark, new, population=0)).count() == 0
    # The first seven days have no week before them, however many cases they bring.
    assert curves.state_case_waves(*_tables(spark, new)).first().start_date == _day(7)


def _cost(x, y, cut, penalty):
    total = 0
    for a, b in cut:
        line = np.polyfit(x[a:b], y[a:b], 1)
        total += penalty + ((np.polyval(line, x[a:b]) - y[a:b]) ** 2).sum()
    return total


def test_best_segments_cost_no_more_than_any_other_cut():
    rng = np.random.default_rng(1)
    for n in (3, 5, 8, 11):
        x = np.cumsum(rng.integers(1, 4, n)).astype(float)
        y = rng.normal(size=n).cumsum() * 3
        got = [(a, b) for a, b, _ in curves.best_segments(x, y, 3, 0.5)]
        cuts = []
        for k in range(n):
            for inner in itertools.combinations(range(1, n), k):
                edges = [0, *inner, n]
                if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                    cuts.append(list(zip(edges, edges[1:])))
        assert got in cuts
        assert abs(_cost(x, y, got, 0.5) - min(_cost(x, y, c, 0.5) for c in cuts)) < 1e-9
    assert curves.best_segments(np.arange(2.0), np.zeros(2), 3, 0.5) == []


def test_growth_periods_are_found(spark):
    new = [int(10 * 1.08**i) for i in range(60)] + [int(10 * 1.08**60 * 0.94**i) for i in range(60)]
    rows = sorted(curves.state_growth_changes(*_tables(spark, {"A": new})).collect(), key=lambda r: r.segment)
    assert rows[0].start_date == _day(7) and rows[-1].end_date == _day(119)
    assert abs(rows[0].daily_factor - 1.08) < 0.01 and abs(rows[-1].daily_factor - 0.94) < 0.02

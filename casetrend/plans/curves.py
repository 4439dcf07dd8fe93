"""The course of the epidemic in each state: its waves, and the days on which its growth changed.

Both rest on the cases of the last seven days, taken from county series in which
an unreported day counts as the last reported one. Windows and groups hold one
state's days, so they are bounded by the span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrend.functions.rates import per_100k
from casetrend.plans.county import county_population_by_state
from casetrend.plans.state import state_filled_totals


def _by_day() -> Window:
    return Window.partitionBy("state").orderBy("date")


def weekly_cases(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per state and day: cumulative cases, those seven days before, and the difference (``weekly``)."""
    # Every state has a row for every day of the span, so seven rows are seven days.
    totals = state_filled_totals(cases, deaths).withColumn("week_ago", F.lag("total", 7).over(_by_day()))
    return totals.withColumn("weekly", F.col("total") - F.col("week_ago"))


def state_case_waves(cases: DataFrame, deaths: DataFrame, threshold: int = 200, quiet_days: int = 14) -> DataFrame:
    """Per state and wave: first, last and peak day, weekly cases per 100,000 people at the peak, and cases brought.

    A day is high if the last seven days brought at least ``threshold`` cases per
    100,000 people. A wave runs over high days and ends once ``quiet_days`` days
    or more in a row aren't high.
    """
    people = county_population_by_state(deaths).where("population > 0").select("state", "population")
    high = weekly_cases(cases, deaths).join(people, "state").where(F.col("weekly") * 100_000 >= F.lit(threshold) * F.col("population"))
    goes_on = F.datediff("date", F.lag("date").over(_by_day())) <= quiet_days
    high = high.withColumn("_begins", F.when(goes_on, 0).otherwise(1)).withColumn("wave", F.sum("_begins").over(_by_day()).cast("int"))
    waves = high.groupBy("state", "population", "wave").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.max(F.struct("weekly", (-F.unix_date("date")).alias("day"))).alias("peak"),
        (F.max_by("total", "date") - F.min_by("week_ago", "date")).alias("cases"),
    )
    return waves.select(
        "state",
        "wave",
        "start_date",
        "end_date",
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"),
        per_100k("peak.weekly", "population").alias("peak_per_100k"),
        "cases",
    )


def best_segments(x: np.ndarray, y: np.ndarray, least: int, penalty: float) -> list[tuple[int, int, float]]:
    """The cheapest cut of a series into segments of at least ``least`` points: (start, end, slope) of each.

    A segment costs ``penalty`` plus the squared error of its least-squares
    line. The best cut up to each point follows from the best cuts up to all
    earlier ones; running sums give each line's error without going over its points.
    """
    n = len(x)
    if n < least:
        return []
    x, y = x - x.mean(), y - y.mean()
    sums = np.vstack([np.zeros(5), np.cumsum(np.stack([x, y, x * x, x * y, y * y], axis=1), axis=0)])

    def lines(starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        sx, sy, sxx, sxy, syy = (sums[end] - sums[starts]).T
        points = end - starts
        spread, joint = sxx - sx * sx / points, sxy - sx * sy / points
        slope = np.divide(joint, spread, out=np.zeros_like(joint), where=points > 1)
        return np.maximum(syy - sy * sy / points - slope * joint, 0), slope

    total, came = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    total[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        costs = total[starts] + penalty + lines(starts, end)[0]
        came[end] = costs.argmin()
        total[end] = costs[came[end]]
    cut, end = [], n
    while end:
        start = came[end]
        cut.append((int(start), int(end), float(lines(np.array([start]), end)[1][0])))
        end = start
    return cut[::-1]


def state_growth_changes(cases: DataFrame, deaths: DataFrame, min_days: int = 14, penalty: float = 2.0) -> DataFrame:
    """Per state, periods of steady growth or decline: first and last day, and the factor by which weekly cases changed per day."""

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        days = pd.to_datetime(rows["date"]).to_numpy().astype("datetime64[D]").astype(float)
        values = np.log(np.maximum(rows["weekly"].to_numpy(dtype=float), 1))
        cut = best_segments(days, values, min_days, penalty)
        found = [(rows["state"][0], i, rows["date"][a], rows["date"][b - 1], float(np.exp(slope))) for i, (a, b, slope) in enumerate(cut, 1)]
        return pd.DataFrame(found, columns=["state", "segment", "start_date", "end_date", "daily_factor"])

    weekly = weekly_cases(cases, deaths).where("weekly IS NOT NULL").select("state", "date", "weekly")
    return weekly.groupBy("state").applyInPandas(segments, "state string, segment int, start_date date, end_date date, daily_factor double")

"""State rates as of chosen days, checked against the all-days job on cut tables."""

import datetime as dt

import pytest

from casetrend.functions.dates import date_columns
from casetrend.plans import county
from casetrend.sources.tables import read_table
from tests.compare import same_rows


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    base = str(data_dir / "sf0.01")
    return [read_table(spark, base, n) for n in ("county_cases", "county_deaths")]


def _cut(df, day):
    """The table without the day columns after ``day``."""
    return df.drop(*[c for c, d in date_columns(df) if d > day])


def test_last_day_equals_state_rates(tables):
    last = date_columns(tables[0])[-1][1]
    got = county.state_rates_as_of(*tables, days=[last]).drop("as_of").collect()
    assert same_rows(got, county.state_rates(*tables).collect()) is None


@pytest.mark.parametrize("day", [dt.date(2020, 1, 22), dt.date(2020, 6, 15), dt.date(2021, 2, 20)])
def test_each_day_equals_state_rates_on_the_table_cut_there(tables, day):
    days = [dt.date(2020, 6, 15), dt.date(2020, 1, 22), dt.date(2021, 2, 20)]
    got = county.state_rates_as_of(*tables, days=days).filter(f"as_of = DATE'{day}'").drop("as_of").collect()
    want = county.state_rates(*[_cut(t, day) for t in tables]).collect()
    assert same_rows(got, want) is None


def test_day_outside_the_span_fails(tables):
    with pytest.raises(ValueError, match="no day column"):
        county.state_rates_as_of(*tables, days=["2019-12-31"])

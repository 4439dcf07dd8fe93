"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans."""

import pytest

from casetrend import queries
from casetrend.plans.history import report_days
from casetrend.plans.incremental import latest_of_batch
from casetrend.sources.tables import read_table

CORE = [
    "state_rates", "state_timeline", "country_cases_checkpoints", "fatality_ranking", "country_report",
    "county_series_long", "state_daily_totals", "daily_latest_per_place_day", "country_daily_totals",
    "state_rolling_avg_7d", "county_daily_new", "allow_list_coverage",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_udf_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, str(data_dir / "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_checkpoint_scan_reads_only_checkpoint_columns(spark, data_dir):
    plan = _plan(queries.country_cases_checkpoints(spark, str(data_dir / "sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "d2020_02_02" in scan and "d2020_02_03" not in scan


def test_allow_list_is_broadcast(spark, data_dir):
    df = queries.state_timeline(spark, str(data_dir / "sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_timeline_country_filter_reaches_scan(spark, data_dir):
    plan = _plan(queries.state_timeline(spark, str(data_dir / "sf0.01")))
    assert "PushedFilters: [IsNotNull(country_region), EqualTo(country_region,US)" in plan


def test_rates_as_of_scan_stops_at_the_latest_chosen_day(spark, data_dir):
    from casetrend.plans import county
    from casetrend.sources.tables import read_table

    base = str(data_dir / "sf0.01")
    tables = [read_table(spark, base, n) for n in ("county_cases", "county_deaths")]
    physical = county.state_rates_as_of(*tables, days=["2020-11-02"])._jdf.queryExecution().sparkPlan()
    leaves = physical.collectLeaves()
    read = [list(leaves.apply(i).requiredSchema().fieldNames()) for i in range(leaves.size())]
    assert len(read) == 2
    for names in read:
        assert "d2020_11_02" in names and "d2020_11_03" not in names


def _before_first_shuffle(df):
    """The part of the plan that runs in the tasks that read the files."""
    return _plan(df).rsplit("Exchange", 1)[1]


def test_report_text_is_parsed_after_reports_are_dealt_to_all_tasks(spark, data_dir):
    reports = read_table(spark, str(data_dir / "sf0.01"), "daily_reports")
    for df in (latest_of_batch(reports), report_days(reports)):
        assert "regexp_extract" in _plan(df) and "regexp" not in _before_first_shuffle(df).lower()


def test_deduplication_holds_no_whole_file_in_one_task(spark, data_dir):
    df = queries.daily_reports_dedup(spark, str(data_dir / "sf0.01"))
    assert _plan(df).count("Exchange") == 1 and "Aggregate" not in _before_first_shuffle(df)

"""Partition-wise upserts: only the partitions a batch touches are read and rewritten."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from casetrend.plans.incremental import PLACE_DAYS, county_series_merge, daily_latest_merge, latest_of_versions, merge_latest, place_day_table
from casetrend.streaming import reports
from casetrend.operators.merge import StepTable
from casetrend.sources.storage import run_folder

SCHEMA = "k int, m int, v int"


def _keep_largest(rows):
    return rows.groupBy("k", "m").agg(F.max("v").alias("v"))


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_merge_reads_and_rewrites_only_touched_partitions(spark, tmp_path):
    table = StepTable(spark, str(tmp_path), SCHEMA, "m")
    assert _rows(table.read()) == set() and table.done() == set()
    first = spark.createDataFrame([(1, 202001, 5), (2, 202002, 7), (4, None, 1)], SCHEMA)
    assert set(table.merge("a", first, _keep_largest)) == {"202001", "202002", None}
    second = spark.createDataFrame([(2, 202002, 9), (3, 202002, 1), (2, 202002, 8), (4, None, 6)], SCHEMA)
    assert set(table.merge("b", second, _keep_largest)) == {"202002", None}
    newest = table.entries()[-1]["folder"]
    assert not list((tmp_path / "data" / f"version={newest}").glob("m=202001"))

    assert _rows(table.read()) == {(1, 202001, 5), (2, 202002, 9), (3, 202002, 1), (4, None, 6)}
    assert table.done() == {"a", "b"}
    pruned = table.read(["202002"])
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and f"{newest}/202002" in plan
    assert _rows(pruned) == {(2, 202002, 9), (3, 202002, 1)}


def test_a_stop_before_the_log_entry_changes_nothing(spark, tmp_path):
    table = StepTable(spark, str(tmp_path), SCHEMA, "m")
    table.add("a", spark.createDataFrame([(1, 202001, 5)], SCHEMA), ["202001"])
    # What a stopped writer leaves: a version that no log entry names, and an unfinished log write.
    spark.createDataFrame([(1, 202001, 99)], SCHEMA).write.partitionBy("m").parquet(str(tmp_path / "data" / "version=stopped"))
    (tmp_path / "log" / "_temporary" / "0").mkdir(parents=True)
    assert _rows(table.read()) == {(1, 202001, 5)}


def test_a_piece_written_again_replaces_its_former_self(spark, tmp_path):
    table = StepTable(spark, str(tmp_path), SCHEMA)
    for piece, value in [("a", 1), ("b", 2), ("a", 3)]:
        table.add(piece, spark.createDataFrame([(1, 1, value)], SCHEMA))
    assert _rows(table.read()) == {(1, 1, 2), (1, 1, 3)}


def test_a_job_folder_follows_the_version_of_its_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    before = run_folder(spark, "job", str(tmp_path), "t")
    assert before == run_folder(spark, "job", str(tmp_path), "t")
    spark.range(4).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert before != run_folder(spark, "job", str(tmp_path), "t")


def test_an_empty_first_batch_leaves_a_table_that_later_ones_fill(spark, tmp_path):
    schema = "sno bigint, observation_date string, province_state string, country_region string, last_update string, confirmed string, deaths string, recovered string"
    row = (1, "01/02/2021", "Ohio", "US", "2021-01-03 00:00:00", "5", "1", "0")
    batches = {"first": spark.createDataFrame([], schema), "second": spark.createDataFrame([row], schema)}
    assert daily_latest_merge(spark, {"first": batches["first"]}, str(tmp_path / "a")).count() == 0
    assert [r["confirmed"] for r in daily_latest_merge(spark, batches, str(tmp_path / "a")).collect()] == [5]


def test_a_merge_shuffles_stored_and_new_reports_once(spark, tmp_path, monkeypatch):
    def row(place, day, sno, hour, count):
        return ("US", place, dt.date(2020, 5, day), sno, hour and dt.datetime(2020, 5, 9, hour), count, 0, None, 202005)

    table, plans, write = place_day_table(spark, str(tmp_path)), [], DataFrameWriter.parquet

    def noted(writer, path, *options, **more):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path, *options, **more)

    merge_latest(table, "a", spark.createDataFrame([row("Ohio", 1, 1, 8, 10), row(None, 1, 2, None, 5), row("Iowa", 2, 3, 8, 7)], PLACE_DAYS))
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # Ohio is corrected under another spelling, no name at all is a place of its own, and Iowa's report comes too late to count.
    second = [row("OHIO", 1, 4, 9, 11), row(None, 1, 5, None, 6), row("", 1, 6, 8, 1), row("Iowa", 2, 7, 7, 9)]
    merge_latest(table, "b", spark.createDataFrame(second, PLACE_DAYS))
    assert plans[0].count("Exchange") == 1
    assert {(r["province"], r["sno"], r["confirmed"]) for r in table.read().collect()} == {("OHIO", 4, 11), (None, 5, 6), ("", 6, 1), ("Iowa", 3, 7)}


def test_a_stream_whose_first_files_raise_no_alert_goes_on(spark, tmp_path):
    source, root = tmp_path / "in", str(tmp_path / "state")
    for n, confirmed in enumerate(["5", "2000"]):
        row = (n, f"01/0{n + 1}/2021", "Ohio", "US", f"2021-01-0{n + 2} 00:00:00", confirmed, "1", "0")
        spark.createDataFrame([row], reports.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        reports.run_report_stream(spark, reports.report_stream(spark, str(source)), root)
    assert [(r["province"], r["confirmed"]) for r in reports.delivered_alerts(spark, root).collect()] == [("Ohio", 2000)]
    assert reports.stream_country_daily_totals(spark, root).count() == 2


def test_a_delivery_of_many_files_is_one_micro_batch(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "state")
    rows = [(n, "01/01/2021", f"place {n}", "US", "2021-01-02 00:00:00", "5", "1", "0") for n in range(4)]
    for row in rows:
        spark.createDataFrame([row], reports.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    reports.run_report_stream(spark, reports.report_stream(spark, source), root)
    assert [entry["piece"] for entry in place_day_table(spark, f"{root}/place_day").entries()] == ["batch 0"]
    assert [tuple(r)[2:] for r in reports.stream_country_daily_totals(spark, root).collect()] == [(4, 20, 4)]


def test_a_micro_batch_writes_only_what_it_brought(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "state")
    deliveries = [[(1, "Ohio", "03", "5"), (2, "Iowa", "03", "7")], [(3, "ohio", "04", "9"), (4, "Utah", "02", "1")], [(5, "Ohio", "02", "8")]]
    for rows in deliveries:
        rows = [(n, "01/02/2021", place, "US", f"2021-01-{day} 00:00:00", count, "1", "0") for n, place, day, count in rows]
        spark.createDataFrame(rows, reports.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        reports.run_report_stream(spark, reports.report_stream(spark, source), root)
    assert spark.read.parquet(f"{root}/place_day/data").count() == 5
    # Ohio's second report replaced the first; its third came too late to count.
    assert [tuple(r)[2:] for r in reports.stream_country_daily_totals(spark, root).collect()] == [(3, 17, 3)]
    assert [tuple(r)[1:4] for r in reports.stream_country_latest(spark, root).collect()] == [(3, 17, 3)]


def test_blocks_of_days_meet_only_where_they_overlap(spark, tmp_path):
    def block(days, *counts):
        row = ("1", "A", "a", 10, *counts)
        return (spark.createDataFrame([row], "uid string, province_state string, admin2 string, population int, " + ", ".join(f"d2021_01_{d:02d} int" for d in days)),) * 2

    blocks = {"first": block([1, 2], 1, 2), "second": block([3, 4], 3, 4), "again": block([4, 5], 40, 50)}
    got = county_series_merge(spark, blocks, str(tmp_path))
    assert sorted((r.date.day, r.cases, r.deaths) for r in got.collect()) == [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 40, 40), (5, 50, 50)]


def test_a_micro_batch_reads_stored_reports_of_its_days_only(spark, tmp_path):
    schema = "country string, province string, obs_date date, last_update timestamp, sno bigint, confirmed bigint, deaths bigint"
    day, hour = dt.date(2020, 5, 1), dt.datetime(2020, 5, 2, 8)
    old = [("US", "Ohio", day, hour, 1, 10, 1), ("US", "Ohio", dt.date(2020, 3, 1), hour, 2, 3, 0), ("US", "Utah", day, hour, 3, 5, 0)]
    spark.createDataFrame(old, schema).write.parquet(str(tmp_path / "stored"))
    arrived = spark.createDataFrame([("us", "Ohio", day, hour, 9, 12, 1)], schema)
    found = reports.settled(arrived, spark.read.parquet(str(tmp_path / "stored")))
    assert [(r["obs_date"], r["confirmed"], r["old_confirmed"]) for r in found.collect()] == [(day, 12, 10)]
    assert "GreaterThanOrEqual(obs_date,2020-05-01)" in found._jdf.queryExecution().executedPlan().toString()


def test_a_micro_batch_looks_up_only_the_months_that_a_place_reported(spark):
    schema = "country string, province string, obs_date date"
    arrived = spark.createDataFrame([("US", "Ohio", dt.date(2020, 3, 5)), ("US", "Ohio", dt.date(2020, 5, 5)), ("US", None, dt.date(2020, 4, 5))], schema)
    stored = [("us", "OHIO", dt.date(2020, 3, 1)), ("US", "Ohio", dt.date(2020, 4, 5)), ("US", None, dt.date(2020, 4, 9)), ("US", None, dt.date(2020, 5, 5))]
    found = reports.of_reported_months(spark.createDataFrame(stored, schema), arrived)
    assert _rows(found) == {stored[0], stored[2]}


def test_stored_reports_are_settled_after_one_shuffle_of_plain_rows(spark, tmp_path):
    def row(place, sno, hour, count):
        return ("US", place, dt.date(2020, 5, 1), sno, hour and dt.datetime(2020, 5, 9, hour), count, 0, None, 202005)

    batches = [row("Ohio", 1, 8, 10), row(None, 2, None, 5)], [row("OHIO", 3, 9, 11), row(None, 4, None, 6), row("", 5, 7, 1)], [row("ohio", 6, 7, 12)]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, PLACE_DAYS).write.parquet(str(tmp_path / str(n)))
    found = latest_of_versions(spark.read.parquet(*[str(tmp_path / str(n)) for n in range(3)]))
    before, after = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in before and "Aggregate" not in after and "Sort" not in after
    assert {(r["province"], r["sno"], r["confirmed"]) for r in found.collect()} == {("OHIO", 3, 11), (None, 4, 6), ("", 5, 1)}


def test_a_step_table_reads_its_log_once(spark, tmp_path, monkeypatch):
    table = StepTable(spark, str(tmp_path), SCHEMA)
    table.add("a", spark.createDataFrame([(1, 1, 1)], SCHEMA))
    written = StepTable(spark, str(tmp_path), SCHEMA).entries()
    monkeypatch.setattr("casetrend.operators.merge.file_exists", lambda *_: pytest.fail("the log was looked up again"))
    assert table.entries() == written and table.done() == {"a"}
    assert _rows(table.read()) == {(1, 1, 1)}

"""Editions of the reports: rows gained and lost, kept files, and a restart after a stop."""

import datetime as dt

from casetrend.plans import editions

DAYS = [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31)]


def reports(spark, rates, timeline, report):
    """Three small reports, made up for the test."""
    return (
        spark.createDataFrame(rates, "state string, total_confirmed bigint"),
        spark.createDataFrame(timeline, "state string, date date, confirmed bigint, deaths bigint"),
        spark.createDataFrame(report, "country string, cases_20210131 bigint"),
    )


def stamps(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*") if "changes" not in p.parts}


def test_row_changes_compare_whole_rows_and_count_repeats(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3), (None, 4)], "k string, v int")
    now = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", None), ("c", 4), (None, 4)], "k string, v int")
    assert [tuple(r) for r in editions.row_changes(now, before).collect()] == [(6, 2, 1)]
    assert [tuple(r) for r in editions.row_changes(now.limit(0), before).collect()] == [(0, 0, 5)]
    assert [tuple(r) for r in editions.row_changes(now.limit(0), before.limit(0)).collect()] == [(0, 0, 0)]


def test_editions_are_kept_and_a_stopped_one_is_completed(spark, tmp_path):
    folder = tmp_path / "editions"
    day = DAYS[0]
    first = reports(spark, [("Ohio", 1), ("Utah", None)], [("Ohio", day, 1, 0)] * 2, [])
    second = reports(spark, [("Ohio", 2), ("Utah", None)], [("Ohio", day, 1, 0)] * 3, [("US", 5)])
    assert editions.edition_changes(spark, str(folder)).count() == 0
    editions.publish_edition(spark, DAYS[0], *first, str(folder))
    kept = stamps(folder)

    # A stop after one report of the second edition: it was delivered, but nothing notes the edition.
    editions.deliver(spark, *second, str(folder / "2021-02-28"))
    rates = stamps(folder / "2021-02-28" / "state_rates")
    for part in (folder / "2021-02-28" / "country_report").iterdir():
        part.unlink()
    editions.publish_edition(spark, DAYS[1], *second, str(folder))
    assert stamps(folder / "2021-02-28" / "state_rates") == rates
    editions.publish_edition(spark, DAYS[2], *second, str(folder))

    expected = {
        (DAYS[0], "state_rates", 2, 2, 0), (DAYS[0], "state_timeline", 2, 2, 0), (DAYS[0], "country_report", 0, 0, 0),
        (DAYS[1], "state_rates", 2, 1, 1), (DAYS[1], "state_timeline", 3, 1, 0), (DAYS[1], "country_report", 1, 1, 0),
        (DAYS[2], "state_rates", 2, 0, 0), (DAYS[2], "state_timeline", 3, 0, 0), (DAYS[2], "country_report", 1, 0, 0),
    }
    assert {tuple(r) for r in editions.edition_changes(spark, str(folder)).collect()} == expected
    # Published again, even from other rows, a finished edition stays.
    editions.publish_edition(spark, DAYS[0], *second, str(folder))
    assert {p: t for p, t in stamps(folder).items() if p in kept and p != folder} == {p: t for p, t in kept.items() if p != folder}
    assert {tuple(r) for r in editions.edition_changes(spark, str(folder)).collect()} == expected

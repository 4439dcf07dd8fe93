"""Late reports and name variants on a few made-up reports, with results worked out by hand."""

import datetime as dt

from casetrend.plans import daily

SCHEMA = "sno bigint, observation_date string, province_state string, country_region string, last_update string, confirmed string, deaths string, recovered string"


def _report(sno, day, province, country, updated):
    return sno, day, province, country, updated, "1", "0", "0"


def test_late_reports_count_whole_days_and_each_report_once(spark):
    rows = [
        _report(1, "01/01/2021", "Ohio", "US", "2021-01-02 23:59:59"),  # one day: in time
        _report(2, "01/01/2021", "Ohio", "US", "2021-01-03 00:00:00"),
        _report(2, "01/01/2021", "Ohio", "US", "2021-01-03 00:00:00"),  # sent again
        _report(3, "junk", "Ohio", "US", "2021-01-09 00:00:00"),
        _report(4, "01/01/2021", None, "US", None),
        _report(5, "01/05/2021", None, "US", "2021-01-01 00:00:00"),  # updated before its day
    ]
    got = daily.late_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(2, "US", "Ohio", dt.date(2021, 1, 1), dt.datetime(2021, 1, 3), 2)]


def test_name_variants_list_each_spelling_with_its_reports(spark):
    names = [("Ohio", "US"), ("ohio ", "US"), ("ohio ", "US"), ("New  York", "us"), ("New York", "US"), ("Utah", None), (None, "US")]
    rows = [_report(i, "01/01/2021", province, country, None) for i, (province, country) in enumerate(names)]
    got = {tuple(r) for r in daily.place_name_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("province", "ohio", "Ohio", 1),
        ("province", "ohio", "ohio ", 2),
        ("province", "new york", "New  York", 1),
        ("province", "new york", "New York", 1),
        ("country", "us", "US", 5),
        ("country", "us", "us", 1),
    }

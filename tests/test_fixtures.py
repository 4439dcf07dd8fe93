"""The three original analyses on small invented CSV files, read through the
CSV readers. Every name and number below is made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from casetrend.plans import country, county, daily
from casetrend.sources.tables import read_county_csv, read_observations_csv, read_wide_csv, state_list_frame

COUNTY_CASES = """UID,iso2,iso3,code3,FIPS,Admin2,Province,Country_Region,Lat,Long_,Label,5/1/21,5/2/21
1,US,USA,840,1,North,Ohio,US,0,0,"North, Ohio",5900,6000
2,US,USA,840,2,South,Ohio,US,0,0,"South, Ohio",4100,4000
3,US,USA,840,3,East,Utah,US,0,0,"East, Utah",8000,
UID,iso2,iso3,code3,FIPS,Admin2,Province,Country_Region,Lat,Long_,Label,5/1/21,5/2/21
4,US,USA,840,4,West,Iowa,US,0,0,"West, Iowa",4000,5000
,US,USA,840,5,,Ship,US,0,0,Ship,100,100
6,US,USA,840,6,,Atoll,US,0,0,Atoll,0,0
7,US,USA,840,7,,CasesOnly,US,0,0,CasesOnly,1,2
"""

COUNTY_DEATHS = """UID,iso2,iso3,code3,FIPS,Admin2,Province,Country_Region,Lat,Long_,Population,5/1/21,5/2/21
1,US,USA,840,1,North,Ohio,US,0,0,60000,110,120
2,US,USA,840,2,South,Ohio,US,0,0,40000,80,80
3,US,USA,840,3,East,Utah,US,0,0,64000,39,40
4,US,USA,840,4,West,Iowa,US,0,0,20000,240,250
5,US,USA,840,5,,Ship,US,0,0,0,10,10
6,US,USA,840,6,,Atoll,US,0,0,1000,0,0
8,US,USA,840,8,,DeathsOnly,US,0,0,10,0,1
"""

OBSERVATIONS = """entryno,ObservationDate,Province/State,Country/Region,Last_Updated,Confirmed,Deaths,Recovered
1,03/01/2020,Ohio,US,x,10.0,1.0,0
2,3/2/2020,Ohio,US,x,12.7,1,0
3,3/2/2020,Ohio,US,x,12.7,1,0
4,03/01/2020,District of Columbia,US,x,5,,0
5,03/01/2020,Guam,US,x,3,0,0
6,03/01/2020,"North County, OH",US,x,2,0,0
7,03/01/2020,ohio,US,x,1,0,0
8,03/01/2020,Georgia,Elsewhere,x,9,0,0
9,junk,Utah,US,x,n/a,2,0
10,03/01/2020,,US,x,4,0,0
"""

COUNTRY_CASES = """Province/State,Country/Region,2/2/20,5/2/20,8/2/20,11/2/20,2/2/21,2/20/21,5/2/21
,US,1,100,1000,5000,9000,10000,20000
East,"Isles, The",0,10,20,30,35,40,100
West,"Isles, The",0,,5,10,15,20,200
,Zeroland,0,0,0,0,0,0,0
,CasesOnly,0,0,0,0,0,0,90000
"""

COUNTRY_DEATHS = """Province/State,Country/Region,2/2/20,5/2/20,8/2/20,11/2/20,2/2/21,2/20/21,5/2/21
,US,0,1,10,50,90,100,201
East,"Isles, The",0,1,2,1,2,3,4
West,"Isles, The",0,0,0,0,1,2,6
,Zeroland,0,0,0,0,0,0,0
"""

CHECKPOINTS = ["2/2/20", "5/2/20", "8/2/20", "11/2/20", "2/20/21", "5/2/21"]


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


@pytest.fixture
def counties(spark, tmp_path):
    cases = read_county_csv(spark, _write(tmp_path, "cases.csv", COUNTY_CASES))
    deaths = read_county_csv(spark, _write(tmp_path, "deaths.csv", COUNTY_DEATHS), population_position=10)
    return cases, deaths


@pytest.fixture
def countries(spark, tmp_path):
    return (
        read_wide_csv(spark, _write(tmp_path, "ccases.csv", COUNTRY_CASES)),
        read_wide_csv(spark, _write(tmp_path, "cdeaths.csv", COUNTRY_DEATHS)),
    )


def test_state_rates(counties):
    rows = {r["state"]: tuple(r)[1:] for r in county.state_rates(*counties).collect()}
    assert rows == {
        "Utah": (8000, 40, 64000, 12.5, 0.0625, 0.5),
        "Ship": (100, 10, 0, None, None, 10.0),
        "Ohio": (10000, 200, 100000, 10.0, 0.2, 2.0),
        "Iowa": (5000, 250, 20000, 25.0, 1.25, 5.0),
        "Atoll": (0, 0, 1000, 0.0, 0.0, None),
    }


def test_extremes(counties):
    rates = county.state_rates(*counties)
    assert county.highest_case_rate(rates).collect()[0]["state"] == "Iowa"
    assert county.highest_death_rate(rates).collect()[0]["state"] == "Iowa"
    # Iowa has exactly 5000 cases, which is not above the floor.
    assert county.highest_fatality_rate(rates).collect()[0]["state"] == "Ohio"
    assert county.lowest_case_rate(rates).collect()[0]["state"] == "Ohio"
    assert county.lowest_death_rate(rates).collect()[0]["state"] == "Utah"
    assert county.lowest_fatality_rate(rates).collect()[0]["state"] == "Utah"
    # Without a floor the ship would win; with a floor above every state, no row.
    assert county.highest_fatality_rate(rates, floor=0)[["state"]].collect()[0][0] == "Ship"
    assert county.lowest_case_rate(rates, floor=10**9).count() == 0


def test_extreme_ties_go_to_smallest_name(spark):
    rates = spark.createDataFrame(
        [("b", 10, 2.0), ("a", 10, 2.0), ("c", 10, None)], "state string, total_confirmed long, confirmed_over_pop double"
    )
    assert county.highest_case_rate(rates).collect()[0]["state"] == "a"
    assert county.lowest_case_rate(rates, floor=0).collect()[0]["state"] == "a"


def test_state_timeline(spark, tmp_path):
    obs = read_observations_csv(spark, _write(tmp_path, "obs.csv", OBSERVATIONS))
    allowed = state_list_frame(spark, ["Ohio", "Utah", "District of Columbia", "Georgia", "Ohio"])
    got = sorted(map(tuple, daily.state_timeline(obs, allowed).collect()), key=repr)
    want = sorted(
        [
            ("Ohio", dt.date(2020, 3, 1), 10, 1),
            ("Ohio", dt.date(2020, 3, 2), 12, 1),
            ("Ohio", dt.date(2020, 3, 2), 12, 1),
            ("District of Columbia", dt.date(2020, 3, 1), 5, None),
            ("Utah", None, None, 2),
        ],
        key=repr,
    )
    assert got == want


def test_fatality_ranking(countries):
    rows = [tuple(r) for r in country.fatality_ranking(*countries).collect()]
    assert rows == [
        ("Isles, The", 300, 10, 3.33),
        ("US", 20000, 201, 1.01),
        ("Global", 20300, 211, 1.0),
        ("Zeroland", 0, 0, None),
    ]
    precise = {r["country"]: r["death_case_ratio"] for r in country.fatality_ranking(*countries, precise_total=True).collect()}
    assert precise["Global"] == 1.04


def test_country_vs_global(countries):
    rows = [r["country"] for r in country.country_vs_global(*countries).collect()]
    assert rows == ["US", "Global"]


def test_country_report(countries):
    rows = [tuple(r) for r in country.country_report(*countries, days=CHECKPOINTS).collect()]
    assert rows == [
        (0, 1, 10, 50, 100, 201, "US", 1, 100, 1000, 5000, 10000, 20000, 1.01),
        (0, 1, 2, 1, 5, 10, "Isles, The", 0, 10, 25, 40, 60, 300, 3.33),
        (0, 0, 0, 0, 0, 0, "Zeroland", 0, 0, 0, 0, 0, 0, None),
    ]


def test_country_share_of_global(countries):
    rows = {
        (r["checkpoint"].isoformat(), r["country"]): tuple(r)[2:]
        for r in country.country_share_of_global(*countries, days=CHECKPOINTS).collect()
    }
    # CasesOnly has no deaths row, so it is in neither the shares nor the totals.
    assert {c for _, c in rows} == {"US", "Isles, The", "Zeroland"}
    assert rows[("2021-05-02", "US")] == (20000, 201, 20300, 211, 20000 / 20300 * 100, 201 / 211 * 100)
    # The West row's NULL cell is skipped by the sums.
    assert rows[("2020-05-02", "Isles, The")][:4] == (10, 1, 110, 2)
    # A zero global total gives NULL shares.
    assert rows[("2020-02-02", "US")] == (1, 0, 1, 0, 100.0, None)
    assert rows[("2020-02-02", "Zeroland")] == (0, 0, 1, 0, 0.0, None)


def test_missing_checkpoint_fails(countries):
    with pytest.raises(ValueError, match="d2021_05_03"):
        country.country_report(*countries, days=["5/3/21"])


def test_global_row_on_empty_input(countries):
    cases, deaths = countries
    rows = country.fatality_ranking(cases.limit(0), deaths.limit(0)).collect()
    assert [tuple(r) for r in rows] == [("Global", None, None, None)]



def test_county_cleaning_collapses_repeats_and_rejects_differing_rows(spark):
    schema = "uid string, province_state string, d2020_01_01 int, d2020_01_02 int"
    # A hot uid repeated many times, repeats holding NULL cells, a header line and a NULL uid.
    rows = [("1", "A", None, 3)] * 50 + [("2", None, None, None)] * 3 + [("uid", "x", None, None), (None, "B", 1, 1)]
    clean = county.clean_county_rows(spark.createDataFrame(rows, schema).repartition(4))
    assert sorted(map(tuple, clean.collect()), key=repr) == [("1", "A", None, 3), ("2", None, None, None)]
    differing = spark.createDataFrame([("1", "A", None, 3), ("1", "A", 1, 3)], schema)
    with pytest.raises(Exception, match="uid 1 has differing rows"):
        county.clean_county_rows(differing, "t").collect()


def test_series_keep_what_differing_rows_of_a_county_agree_on(spark):
    schema = "uid string, province_state string, admin2 string, population int, d2020_01_01 int, d2020_01_02 int, d2020_01_03 int"
    rows = [("1", "B", "x", 5, 1, 2, None), ("1", "A", "x", 5, 1, 3, 4), ("1", "A", "x", 5, 1, 3, 4), ("2", "C", "y", 7, None, 1, 2)]
    table = spark.createDataFrame(rows, schema)
    series, _ = county.county_series(table, table.limit(0))
    assert {tuple(r) for r in series.select("uid", "state", F.concat_ws(",", F.transform("cases", lambda x: F.coalesce(x.cast("string"), F.lit("-"))))).collect()} == {
        ("1", "A", "1,-,-"),
        ("2", "C", "-,1,2"),
    }
    assert sorted(map(tuple, county.differing_rows(table).collect()), key=repr) == sorted(set(rows[:3]), key=repr)


def test_a_county_count_that_is_no_number_fails_the_job(spark, tmp_path):
    broken = read_county_csv(spark, _write(tmp_path, "broken.csv", COUNTY_CASES.replace("6000", "6000x")))
    with pytest.raises(Exception, match="uid 1 has a count that is no whole number: 6000x"):
        broken.collect()
    nameless = read_county_csv(spark, _write(tmp_path, "nameless.csv", COUNTY_CASES.replace(",Utah,", ",,")))
    assert nameless.where("uid = '3'").first()["province_state"] == ""


def test_files_without_line_breaks_in_fields_are_read_in_splits(spark, tmp_path):
    folder = tmp_path / "observations"
    folder.mkdir()
    header = "SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
    line = '{},01/22/2020,"the ""Bay"", {}",US,1/22/20 17:00,{},0,0\n'
    (folder / "long.csv").write_text(header + "".join(line.format(i, "west", i) for i in range(2000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_observations_csv(spark, str(folder))
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
        assert {(r["sno"], r["province_state"], r["confirmed"]) for r in rows.collect()} == {(i, 'the "Bay", west', str(i)) for i in range(2000)}
        # A file whose fields hold line breaks comes whole, and the other one still in splits.
        (folder / "with breaks.csv").write_text(header + "".join(line.format(i, "north\n5,east", i) for i in range(2000, 2500)))
        rows = read_observations_csv(spark, str(folder))
        assert rows.select(F.spark_partition_id()).distinct().count() > 2
        assert sorted(r["sno"] for r in rows.collect()) == list(range(2500))
        assert rows.where(F.col("province_state") == 'the "Bay", north\n5,east').count() == 500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

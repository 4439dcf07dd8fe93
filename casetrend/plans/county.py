"""County-table analyses: state rates and their extremes, county snapshots,
series reshaping and per-county measures.

Inputs are the two wide county tables (cases; deaths with population). Both
carry repeated header lines, exact repeats of a county row, NULL uids, NULL
cells and falling counts. Each function takes DataFrames and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrend.functions.dates import DEFAULT_CHECKPOINTS, as_date, date_columns, span_of
from casetrend.functions.rates import per_100k, percent
from casetrend.operators.extremes import extreme_row
from casetrend.operators.ranking import rank_within
from casetrend.operators.series import (
    quote_name,
    carried_forward,
    daily_change,
    explode_days,
    last_present,
    null_series,
    series_array,
)

HEADER_UID = "uid"


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove repeated header lines (uid holds the text 'uid'); NULL uids stay."""
    return df.filter(~F.col("uid").eqNullSafe(F.lit(HEADER_UID)))


def rows_by_uid(df: DataFrame) -> DataFrame:
    """Per uid: one of its rows as ``row``, and ``differs``, whether it has another one.

    Header lines and NULL uids are left out. Two digests of 64 bits tell rows
    apart, so each task sends one row per uid into the shuffle, however often it
    is repeated, and a later join on uid reuses the partitioning.
    """
    names = [quote_name(c) for c in df.columns if c != "uid"]
    # The hash skips NULL, so each cell comes with a mark of whether it is NULL.
    cells = ", ".join(f"{c}, {c} IS NULL" for c in names)
    digests = [F.expr(f"xxhash64({seed}, {cells})").alias(f"d{seed}") for seed in (0, 1)]
    rows = drop_header_rows(df).filter(F.col("uid").isNotNull()).select("uid", F.expr(f"struct({', '.join(names)})").alias("row"), *digests)
    return rows.groupBy("uid").agg(F.any_value("row").alias("row"), F.expr("min(d0) != max(d0) OR min(d1) != max(d1)").alias("differs"))


def clean_county_rows(df: DataFrame, table: str = "county table") -> DataFrame:
    """Header lines, NULL uids and exact repeats removed; one row per uid. A uid with two different rows fails the job."""
    check = F.when(
        F.col("differs"),
        F.raise_error(F.concat(F.lit(f"{table}: uid "), F.col("uid"), F.lit(" has differing rows"))),
    ).otherwise(F.lit(True))
    return rows_by_uid(df).filter(check).select("uid", "row.*")


def county_arrays(df: DataFrame, *attributes: str) -> DataFrame:
    """Per uid: the attributes, and the day columns as one array ``series``.

    Where rows of one uid differ, a cell is kept if all of them hold the same
    value, else it is NULL, and an attribute is the smallest one. Only the rows
    of such uids are read again and compared cell by cell.
    """
    series = series_array([c for c, _ in date_columns(df)]).alias("series")
    single = rows_by_uid(df)
    several = drop_header_rows(df).join(single.where("differs").select("uid"), "uid", "left_semi").select("uid", *attributes, series)
    cells = several.select("uid", F.posexplode("series").alias("day", "cell")).groupBy("uid", "day").agg(
        F.expr("if(min(cell) = max(cell) AND count(cell) = count(*), min(cell), NULL)").alias("cell")
    )
    agreed = cells.groupBy("uid").agg(F.expr("transform(array_sort(collect_list(struct(day, cell))), x -> x.cell)").alias("series"))
    least = several.groupBy("uid").agg(*[F.min(c).alias(c) for c in attributes])
    merged = agreed.join(least, "uid").select("uid", F.struct("series", *attributes).alias("merged"))
    own = single.select("uid", "row.*").select("uid", F.struct(series, *attributes).alias("own"))
    return own.join(merged, "uid", "left").select("uid", F.coalesce("merged", "own").alias("r")).select("uid", "r.*")


def differing_rows(df: DataFrame) -> DataFrame:
    """Every row, unchanged, of the uids that have two different rows; exact repeats are dropped."""
    uids = rows_by_uid(df).where("differs").select("uid")
    return drop_header_rows(df).join(uids, "uid", "left_semi").select(df.columns).distinct()


# ---------------------------------------------------------------- state rates


def state_rates(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per state: latest cases, deaths and population, and three percentages.

    Every row but header lines counts, repeats included, and states are
    grouped exactly as stored. Both sides are aggregated before the join, so
    the join meets one row per state from each side; the partial aggregation
    also absorbs a state that holds most of the counties.
    """
    c_cols = [c for c, _ in date_columns(cases)]
    c_days = [d for _, d in date_columns(cases)]
    d_cols = [c for c, _ in date_columns(deaths)]
    d_days = [d for _, d in date_columns(deaths)]
    latest_cases, _ = last_present(c_cols, c_days)
    latest_deaths, _ = last_present(d_cols, d_days)
    confirmed = (
        drop_header_rows(cases)
        .groupBy(F.col("province_state").alias("state"))
        .agg(F.sum(latest_cases).alias("total_confirmed"))
    )
    died = (
        drop_header_rows(deaths)
        .groupBy(F.col("province_state").alias("state"))
        .agg(
            F.sum(latest_deaths).alias("total_deaths"),
            F.sum(F.col("population").cast("bigint")).alias("total_pop"),
        )
    )
    return confirmed.join(died, "state").select(
        "state",
        "total_confirmed",
        "total_deaths",
        "total_pop",
        percent("total_confirmed", "total_pop").alias("confirmed_over_pop"),
        percent("total_deaths", "total_pop").alias("deaths_over_pop"),
        percent("total_deaths", "total_confirmed").alias("deaths_over_confirmed"),
    )


def _totals_as_of(df: DataFrame, days: list, name: str) -> list:
    """One sum per chosen day of each row's last non-NULL cell on or before it."""
    cols = date_columns(df)
    known = {d for _, d in cols}
    missing = [d.isoformat() for d in days if d not in known]
    if missing:
        raise ValueError(f"{name} has no day column for {', '.join(missing)}")
    sums = []
    for i, day in enumerate(days):
        upto = [(c, d) for c, d in cols if d <= day]
        value, _ = last_present([c for c, _ in upto], [d for _, d in upto])
        sums.append(F.sum(value).alias(f"_v{i}"))
    return sums


def state_rates_as_of(cases: DataFrame, deaths: DataFrame, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    """Per chosen day and state: the state rates as they stood on that day.

    A county row's count on day D is its last non-NULL cell on or before D,
    so on the last day of the span the rows equal ``state_rates``; rows,
    header handling, grouping and percentages follow ``state_rates``. All
    days come from one scan and one aggregation per table (the scan reads no
    day column after the latest chosen day), and the joined per-state rows
    are then unpivoted to one row per (day, state). Meant for a handful of
    days; ``state_daily_totals`` serves every day.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        raise ValueError("no day chosen")
    confirmed = (
        drop_header_rows(cases)
        .groupBy(F.col("province_state").alias("state"))
        .agg(*_totals_as_of(cases, days, "county_cases"))
        .select("state", *[F.col(f"_v{i}").alias(f"_c{i}") for i in range(len(days))])
    )
    died = (
        drop_header_rows(deaths)
        .groupBy(F.col("province_state").alias("state"))
        .agg(
            *_totals_as_of(deaths, days, "county_deaths"),
            F.sum(F.col("population").cast("bigint")).alias("total_pop"),
        )
        .select("state", "total_pop", *[F.col(f"_v{i}").alias(f"_d{i}") for i in range(len(days))])
    )
    per_day = F.array(*[
        F.struct(
            F.lit(day).alias("as_of"),
            F.col(f"_c{i}").alias("total_confirmed"),
            F.col(f"_d{i}").alias("total_deaths"),
        )
        for i, day in enumerate(days)
    ])
    rows = confirmed.join(died, "state").select("state", "total_pop", F.inline(per_day))
    return rows.select(
        "as_of",
        "state",
        "total_confirmed",
        "total_deaths",
        "total_pop",
        percent("total_confirmed", "total_pop").alias("confirmed_over_pop"),
        percent("total_deaths", "total_pop").alias("deaths_over_pop"),
        percent("total_deaths", "total_confirmed").alias("deaths_over_confirmed"),
    )


def highest_case_rate(rates: DataFrame) -> DataFrame:
    return extreme_row(rates, "state", "confirmed_over_pop", highest=True)


def highest_death_rate(rates: DataFrame) -> DataFrame:
    return extreme_row(rates, "state", "deaths_over_pop", highest=True)


def highest_fatality_rate(rates: DataFrame, floor: float = 5000) -> DataFrame:
    return extreme_row(rates, "state", "deaths_over_confirmed", True, "total_confirmed", floor)


def lowest_case_rate(rates: DataFrame, floor: float = 5000) -> DataFrame:
    return extreme_row(rates, "state", "confirmed_over_pop", False, "total_confirmed", floor)


def lowest_death_rate(rates: DataFrame, floor: float = 5000) -> DataFrame:
    return extreme_row(rates, "state", "deaths_over_pop", False, "total_confirmed", floor)


def lowest_fatality_rate(rates: DataFrame, floor: float = 5000) -> DataFrame:
    return extreme_row(rates, "state", "deaths_over_confirmed", False, "total_confirmed", floor)


# ------------------------------------------------------------ county series


def _span(cases: DataFrame, deaths: DataFrame):
    days = span_of(cases)
    if span_of(deaths) != days:
        raise ValueError("county cases and deaths cover different days")
    return days


def county_latest_snapshot(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per uid: state, county, population and the last reported counts with their days."""
    c_cols, c_days = zip(*date_columns(cases))
    d_cols, d_days = zip(*date_columns(deaths))
    cv, cd = last_present(list(c_cols), list(c_days))
    dv, dd = last_present(list(d_cols), list(d_days))
    c = clean_county_rows(cases, "county_cases").select(
        "uid",
        F.col("province_state").alias("c_state"),
        F.col("admin2").alias("c_county"),
        cv.alias("cases"),
        cd.alias("cases_date"),
    )
    d = clean_county_rows(deaths, "county_deaths").select(
        "uid",
        F.col("province_state").alias("d_state"),
        F.col("admin2").alias("d_county"),
        F.col("population").cast("bigint").alias("population"),
        dv.alias("deaths"),
        dd.alias("deaths_date"),
    )
    return c.join(d, "uid", "full").select(
        "uid",
        F.coalesce("c_state", "d_state").alias("state"),
        F.when(F.col("c_state").isNotNull(), F.col("c_county")).otherwise(F.col("d_county")).alias("county"),
        "population",
        "cases",
        "cases_date",
        "deaths",
        "deaths_date",
    )


def county_series(cases: DataFrame, deaths: DataFrame) -> tuple[DataFrame, list]:
    """County rows matched on uid, with their series as arrays.

    Returns (frame, days): the frame has uid, state, county, population,
    cases and deaths, the last two ``array<bigint>`` aligned to ``days``; a
    uid missing from one table has a NULL array there.
    """
    days = _span(cases, deaths)
    c = county_arrays(cases, "province_state", "admin2").toDF("uid", "cases", "c_state", "c_county")
    d = county_arrays(deaths, "province_state", "admin2", "population").toDF("uid", "deaths", "d_state", "d_county", "population")
    joined = c.join(d, "uid", "full").select(
        "uid",
        F.coalesce("c_state", "d_state").alias("state"),
        F.when(F.col("c_state").isNotNull(), F.col("c_county")).otherwise(F.col("d_county")).alias("county"),
        F.col("population").cast("bigint").alias("population"),
        "cases",
        "deaths",
    )
    return joined, days


def county_series_long(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """One row per county and day: uid, state, date, cases, deaths."""
    series, days = county_series(cases, deaths)
    return explode_days(series, ["uid", "state"], ["cases", "deaths"], days[0], len(days))


def county_daily_new(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """New cases and deaths per county and day; corrections stay negative."""
    series, days = county_series(cases, deaths)
    diffs = series.select(
        "uid",
        "state",
        daily_change("cases").alias("new_cases"),
        daily_change("deaths").alias("new_deaths"),
    )
    return explode_days(diffs, ["uid", "state"], ["new_cases", "new_deaths"], days[0], len(days))


def filled_arrays(cases: DataFrame, deaths: DataFrame) -> tuple[DataFrame, list]:
    """County series as arrays, as reported and (``f_cases``, ``f_deaths``) carried forward; returns (frame, days)."""
    series, days = county_series(cases, deaths)
    filled = series.select(
        "uid",
        "state",
        F.coalesce("cases", null_series(len(days))).alias("cases"),
        F.coalesce("deaths", null_series(len(days))).alias("deaths"),
    ).select(
        "uid",
        "state",
        "cases",
        "deaths",
        carried_forward("cases").alias("f_cases"),
        carried_forward("deaths").alias("f_deaths"),
    )
    return filled, days


def county_series_filled(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Unreported cells carried forward from the same county's last report."""
    filled, days = filled_arrays(cases, deaths)
    long = explode_days(
        filled, ["uid", "state"], ["cases", "deaths", "f_cases", "f_deaths"], days[0], len(days)
    )
    return long.select(
        "uid",
        "state",
        "date",
        F.col("f_cases").alias("cases"),
        F.col("f_deaths").alias("deaths"),
        (F.col("cases").isNull() & F.col("f_cases").isNotNull()).alias("cases_carried"),
        (F.col("deaths").isNull() & F.col("f_deaths").isNotNull()).alias("deaths_carried"),
    )


def monthly_totals_by_level(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Cumulative and new cases and deaths per month for every county, every state and the nation, in one table.

    Counts are cumulative, so a month has those of its last day in the span;
    they add up over places, never over days. All levels come from one pass
    over the same county rows, so each level's totals are the sums of the level
    below. An unreported day counts as the last reported one before it.
    """
    filled, days = filled_arrays(cases, deaths)
    last = {day.replace(day=1): i for i, day in enumerate(days)}
    ends = F.array(*[F.struct(F.lit(month).alias("month"), F.lit(i + 1).alias("at")) for month, i in last.items()])
    rows = filled.select("uid", "state", "f_cases", "f_deaths", F.inline(ends)).select(
        "uid", "state", "month", F.element_at("f_cases", F.col("at")).alias("cases"), F.element_at("f_deaths", F.col("at")).alias("deaths")
    )
    sets = [["state", "uid", "month"], ["state", "month"], ["month"]]
    totals = rows.groupingSets(sets, "state", "uid", "month").agg(
        F.when(F.grouping("uid") == 0, "county").when(F.grouping("state") == 0, "state").otherwise("nation").alias("level"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    )
    by_month = Window.partitionBy("level", "state", "uid").orderBy("month")

    def new(name: str) -> F.Column:
        return F.when(F.col("month") == F.lit(min(last)), F.col(name)).otherwise(F.col(name) - F.lag(name).over(by_month))

    return totals.select("level", "state", "uid", "month", "cases", "deaths", new("cases").alias("new_cases"), new("deaths").alias("new_deaths"))


# ------------------------------------------------------------ county measures


def county_rates(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per county: latest cases and deaths per 100,000 people, deaths per case in percent."""
    snap = county_latest_snapshot(cases, deaths)
    return snap.select(
        "uid",
        "state",
        "county",
        "population",
        per_100k("cases", "population").alias("cases_per_100k"),
        per_100k("deaths", "population").alias("deaths_per_100k"),
        percent("deaths", "cases").alias("fatality_pct"),
    )


def county_rank_within_state(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Counties ranked within their state by latest cases per 100,000 (ties share a rank)."""
    ranked = rank_within(county_rates(cases, deaths), "state", "cases_per_100k")
    return ranked.select("uid", "state", "county", "cases_per_100k", "rank", F.col("ranked").alias("counties"))


def county_population_by_state(deaths: DataFrame) -> DataFrame:
    """Per state: counties, total population and counties lacking a population."""
    rows = drop_header_rows(deaths).filter(F.col("uid").isNotNull()).dropDuplicates()
    return rows.groupBy(F.col("province_state").alias("state")).agg(
        F.count_distinct("uid").alias("counties"),
        F.sum(F.col("population").cast("bigint")).alias("population"),
        F.count(F.when(F.coalesce(F.col("population"), F.lit(0)) == 0, F.lit(1))).alias(
            "zero_pop_counties"
        ),
    )


def fips_normalized(deaths: DataFrame) -> DataFrame:
    """County code in one five-digit form: '1001.0' and '01001' both give '01001'."""
    rows = clean_county_rows(deaths, "county_deaths")
    digits = F.regexp_extract("fips", r"^([0-9]+)(\.0)?$", 1)
    fips5 = F.when(
        F.col("fips").rlike(r"^[0-9]+(\.0)?$") & (F.length(digits) <= 5), F.lpad(digits, 5, "0")
    )
    return rows.select("uid", F.col("fips").alias("fips_raw"), fips5.alias("fips5"))


def county_file_mismatch(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """uids found in exactly one of the two county tables, with their state."""
    def ids(df, name):
        return (
            drop_header_rows(df)
            .filter(F.col("uid").isNotNull())
            .groupBy("uid")
            .agg(F.min("province_state").alias("state"))
            .withColumn("only_in", F.lit(name))
        )

    c, d = ids(cases, "county_cases"), ids(deaths, "county_deaths")
    return c.join(d, "uid", "left_anti").unionByName(d.join(c, "uid", "left_anti"))


def county_load_audit(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Validation counts per county table.

    Rows are grouped once by all their columns (NULL equal to NULL), so each
    distinct row is seen once with its multiplicity; every count follows
    from that single aggregation.
    """
    def audit(df, name):
        cols = [c for c, _ in date_columns(df)]
        days = [d for _, d in date_columns(df)]
        latest, _ = last_present(cols, days)
        arr = series_array(cols)
        present = F.filter(arr, lambda x: x.isNotNull())
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).select(
            "_n",
            F.col("uid").eqNullSafe(F.lit(HEADER_UID)).alias("_header"),
            F.col("uid").isNull().alias("_null_uid"),
            (F.size(present) == 0).alias("_no_count"),
            (F.col(cols[-1]).isNull() & (F.size(present) > 0)).alias("_trailing"),
            F.coalesce(latest < F.array_max(present), F.lit(False)).alias("_falling"),
        )
        body = ~F.col("_header")

        def rows_where(cond):
            return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

        return distinct_rows.agg(
            F.lit(name).alias("table_name"),
            rows_where(F.lit(True)).alias("rows"),
            rows_where(F.col("_header")).alias("header_rows"),
            (rows_where(body) - F.count(F.when(body, F.lit(1)))).alias("repeated_rows"),
            rows_where(body & F.col("_null_uid")).alias("null_uid"),
            rows_where(body & F.col("_no_count")).alias("no_count"),
            rows_where(body & F.col("_trailing")).alias("trailing_blank"),
            rows_where(body & F.col("_falling")).alias("falling"),
        )

    return audit(cases, "county_cases").unionByName(audit(deaths, "county_deaths"))


def hotspot_counties(
    cases: DataFrame, deaths: DataFrame, as_of=None, threshold: float = 100.0
) -> DataFrame:
    """Counties whose last seven days of new cases per 100,000 reach ``threshold``."""
    from casetrend.functions.dates import as_date

    series, days = county_series(cases, deaths)
    end = days.index(as_date(as_of)) if as_of is not None else len(days) - 1
    if end < 6:
        return series.limit(0).select(
            "uid", "state", "county", "population",
            F.lit(None).cast("bigint").alias("recent_cases"),
            F.lit(None).cast("double").alias("recent_per_100k"),
        )
    week = F.slice(daily_change("cases"), end - 5, 7)
    recent = F.when(
        ~F.exists(week, lambda x: x.isNull()),
        F.aggregate(week, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )
    out = series.select(
        "uid", "state", "county", "population", recent.alias("recent_cases")
    ).filter(F.col("recent_cases").isNotNull() & (F.coalesce("population", F.lit(0)) != 0))
    out = out.withColumn("recent_per_100k", per_100k("recent_cases", "population"))
    return out.filter(F.col("recent_per_100k") >= F.lit(threshold))


def state_corrections(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per state: how many county-days fell and by how much, for cases and deaths."""
    series, _ = county_series(cases, deaths)
    def drops(arr):
        changes = F.coalesce(daily_change(arr), F.array().cast("array<bigint>"))
        return F.filter(changes, lambda x: x < 0)

    per_county = series.select(
        "state",
        F.size(drops("cases")).alias("cd"),
        F.aggregate(drops("cases"), F.lit(0).cast("bigint"), lambda a, x: a - x).alias("cr"),
        F.size(drops("deaths")).alias("dd"),
        F.aggregate(drops("deaths"), F.lit(0).cast("bigint"), lambda a, x: a - x).alias("dr"),
    )
    return per_county.groupBy("state").agg(
        F.sum("cd").cast("bigint").alias("case_drops"),
        F.sum("cr").cast("bigint").alias("cases_removed"),
        F.sum("dd").cast("bigint").alias("death_drops"),
        F.sum("dr").cast("bigint").alias("deaths_removed"),
    )

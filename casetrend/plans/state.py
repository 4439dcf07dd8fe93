"""State-level daily series built from the county tables, and the measures
derived from them: new counts, trailing means, per-capita and share views,
weekly sums, alignment on a threshold, doubling time and anomalies.

The county-to-state roll-up is the heavy step: one row per county and day is
generated next to the data and summed with map-side partial aggregation, so
a state holding a third of all counties costs no more than any other. Every
later step works on one row per state and day, whose size is bounded by the
number of states times the span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrend.functions.dates import date_columns
from casetrend.functions.rates import per_100k, percent
from casetrend.plans.country import daily_new, period_sums, trailing_mean, wide_to_long
from casetrend.plans.county import county_population_by_state, county_series_filled, county_series_long


def _start(cases: DataFrame) -> dt.date:
    return date_columns(cases)[0][1]


def state_daily_totals(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Cumulative cases and deaths per state and day, summed over counties."""
    long = county_series_long(cases, deaths)
    return long.groupBy("state", "date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )


def state_filled_totals(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Cumulative cases (``total``) per state and day, an unreported county day counting as the last reported one."""
    return county_series_filled(cases, deaths).groupBy("state", "date").agg(F.sum("cases").alias("total"))


def state_daily_new(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    totals = state_daily_totals(cases, deaths)
    out = daily_new(totals, ["state"], {"cases": "new_cases", "deaths": "new_deaths"}, _start(cases))
    return out.select("state", "date", "new_cases", "new_deaths")


def state_rolling_avg_7d(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    new = state_daily_new(cases, deaths)
    out = trailing_mean(new, ["state"], {"new_cases": "avg_new_cases", "new_deaths": "avg_new_deaths"})
    return out.select("state", "date", "avg_new_cases", "avg_new_deaths")


def state_peak_day(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per state, the day of the highest seven-day mean of new cases and of new deaths.

    ``max`` of (value, negated day) picks the greatest value, ties to the
    earliest day, in one aggregation.
    """
    avg = state_rolling_avg_7d(cases, deaths)

    def peak(col):
        return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col(col).alias("v"), (-F.unix_date("date")).alias("d"))))

    out = avg.groupBy("state").agg(peak("avg_new_cases").alias("pc"), peak("avg_new_deaths").alias("pd"))
    return out.select(
        "state",
        F.date_from_unix_date(-F.col("pc.d")).alias("peak_cases_date"),
        F.col("pc.v").alias("peak_avg_new_cases"),
        F.date_from_unix_date(-F.col("pd.d")).alias("peak_deaths_date"),
        F.col("pd.v").alias("peak_avg_new_deaths"),
    )


def state_per_capita_timeline(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Cumulative cases and deaths per 100,000 people, per state and day."""
    totals = state_daily_totals(cases, deaths)
    pop = county_population_by_state(deaths).select("state", "population")
    return totals.join(pop, "state", "left").select(
        "state",
        "date",
        per_100k("cases", "population").alias("cases_per_100k"),
        per_100k("deaths", "population").alias("deaths_per_100k"),
    )


def state_fatality_timeline(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    totals = state_daily_totals(cases, deaths)
    return totals.select("state", "date", "cases", "deaths", percent("deaths", "cases").alias("fatality_pct"))


def state_share_of_national(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Each state's share of the national cumulative counts per day, in percent."""
    totals = state_daily_totals(cases, deaths)
    national = totals.groupBy("date").agg(
        F.sum("cases").alias("national_cases"), F.sum("deaths").alias("national_deaths")
    )
    return totals.join(national, "date").select(
        "state",
        "date",
        "cases",
        percent("cases", "national_cases").alias("case_share_pct"),
        "deaths",
        percent("deaths", "national_deaths").alias("death_share_pct"),
    )


def state_weekly_new(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """New cases and deaths per state and Monday-to-Sunday week."""
    new = state_daily_new(cases, deaths)
    out = period_sums(new, ["state"], F.date_trunc("week", "date").cast("date"), "week_start", ["new_cases", "new_deaths"])
    return out.select("state", "week_start", "days", "new_cases", "new_deaths")


def days_since_threshold(cases: DataFrame, deaths: DataFrame, threshold: int = 100) -> DataFrame:
    """Per state, days counted from the first day cases reached ``threshold``."""
    totals = state_daily_totals(cases, deaths)
    start = F.min(F.when(F.col("cases") >= F.lit(threshold), F.col("date"))).over(Window.partitionBy("state"))
    return (
        totals.withColumn("_start", start)
        .filter(F.col("date") >= F.col("_start"))
        .select(
            "state",
            "date",
            F.datediff("date", "_start").alias("day_number"),
            "cases",
            "deaths",
        )
    )


def state_doubling_time(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per state and day, how many days ago cases were at most half of today's.

    Each state's series (one value per day of the span, so bounded) is
    gathered into one array; for every day a backward search over the
    earlier elements finds the latest day at or below half, by date and not
    by value order, since counts can fall.
    """
    totals = state_daily_totals(cases, deaths)
    per_state = totals.groupBy("state").agg(
        F.array_sort(F.collect_list(F.struct("date", "cases"))).alias("s")
    )
    idx = F.col("_i")
    series = F.col("s")
    today = F.element_at(series, idx + 1)["cases"]
    earlier = F.filter(
        F.sequence(F.lit(0), F.greatest(idx - 1, F.lit(0))),
        lambda j: (j < idx)
        & F.element_at(series, j + 1)["cases"].isNotNull()
        & (F.element_at(series, j + 1)["cases"] * 2 <= today),
    )
    d0 = F.when(F.size(earlier) > 0, F.element_at(series, F.array_max(earlier) + 1)["date"])
    out = per_state.select("state", "s", F.explode(F.sequence(F.lit(0), F.size("s") - 1)).alias("_i"))
    out = out.select(
        "state",
        F.element_at(series, idx + 1)["date"].alias("date"),
        today.alias("cases"),
        F.datediff(F.element_at(series, idx + 1)["date"], d0).alias("doubling_days"),
    )
    return out.filter(F.col("cases") > 0).select("state", "date", "cases", "doubling_days")


def new_case_anomalies(
    cases: DataFrame, deaths: DataFrame, window: int = 28, z_min: float = 3.0
) -> DataFrame:
    """State days whose new cases stand ``z_min`` sample deviations above the prior window."""
    new = state_daily_new(cases, deaths)
    w = Window.partitionBy("state").orderBy(F.unix_date("date")).rangeBetween(-window, -1)
    out = new.select(
        "state",
        "date",
        "new_cases",
        F.count("new_cases").over(w).alias("_n"),
        F.avg("new_cases").over(w).alias("prior_mean"),
        F.stddev_samp("new_cases").over(w).alias("prior_sd"),
    )
    z = (F.col("new_cases") - F.col("prior_mean")) / F.col("prior_sd")
    return (
        out.filter((F.col("_n") == window) & (F.col("prior_sd") != 0) & F.col("new_cases").isNotNull())
        .withColumn("z", z)
        .filter((F.col("z") >= F.lit(z_min)) & (F.col("new_cases") > 0))
        .select("state", "date", "new_cases", "prior_mean", "prior_sd", "z")
    )


def cases_to_deaths_lag(cases: DataFrame, deaths: DataFrame, max_lag: int = 28, min_pairs: int = 10) -> DataFrame:
    """Per state, the lag in days at which new deaths best follow new cases.

    Each state's seven-day means become two date-aligned arrays (one value
    per day of the span, so bounded). For each candidate lag L in
    0..max_lag the case array is paired with the death array shifted by L
    inside the row, and Pearson's r is computed from centred sums: one
    pipeline, no self-join, and a fixed number of lags per state.
    """
    avg = state_rolling_avg_7d(cases, deaths)
    per_state = avg.groupBy("state").agg(
        F.array_sort(F.collect_list(F.struct("date", "avg_new_cases", "avg_new_deaths"))).alias("s")
    ).select(
        "state",
        F.transform("s", lambda e: e["avg_new_cases"]).alias("x"),
        F.transform("s", lambda e: e["avg_new_deaths"]).alias("y"),
    )
    lagged = per_state.select("state", "x", "y", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    n = F.size("x") - F.col("lag")
    pairs = F.filter(
        F.arrays_zip(
            F.slice("x", 1, F.greatest(n, F.lit(0))).alias("a"),
            F.slice("y", F.col("lag") + 1, F.greatest(n, F.lit(0))).alias("b"),
        ),
        lambda p: p["a"].isNotNull() & p["b"].isNotNull(),
    )
    stats = lagged.select("state", "lag", pairs.alias("p")).select(
        "state",
        "lag",
        "p",
        F.size("p").alias("pairs"),
        F.aggregate("p", F.lit(0.0), lambda acc, e: acc + e["a"]).alias("_sx"),
        F.aggregate("p", F.lit(0.0), lambda acc, e: acc + e["b"]).alias("_sy"),
        F.array_min(F.transform("p", lambda e: e["a"])).alias("_ax"),
        F.array_max(F.transform("p", lambda e: e["a"])).alias("_bx"),
        F.array_min(F.transform("p", lambda e: e["b"])).alias("_ay"),
        F.array_max(F.transform("p", lambda e: e["b"])).alias("_by"),
    )
    mx = F.col("_sx") / F.col("pairs")
    my = F.col("_sy") / F.col("pairs")
    defined = (F.col("pairs") >= min_pairs) & (F.col("_ax") != F.col("_bx")) & (F.col("_ay") != F.col("_by"))
    centred = stats.select(
        "state",
        "lag",
        "pairs",
        defined.alias("_defined"),
        F.aggregate("p", F.lit(0.0), lambda acc, e: acc + (e["a"] - mx) * (e["b"] - my)).alias("_sxy"),
        F.aggregate("p", F.lit(0.0), lambda acc, e: acc + (e["a"] - mx) * (e["a"] - mx)).alias("_sxx"),
        F.aggregate("p", F.lit(0.0), lambda acc, e: acc + (e["b"] - my) * (e["b"] - my)).alias("_syy"),
    )
    r = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    candidate = F.struct(r.alias("r"), (-F.col("lag")).alias("nl"), F.col("pairs").cast("bigint").alias("pairs"))
    # States whose lags are all undefined keep their row, with NULLs.
    best = centred.groupBy("state").agg(F.max(F.when(F.col("_defined"), candidate)).alias("b"))
    return best.select(
        "state",
        (-F.col("b.nl")).cast("int").alias("best_lag"),
        F.col("b.r").alias("correlation"),
        F.col("b.pairs").alias("pairs"),
    )


def us_reconciliation(
    county_cases: DataFrame,
    county_deaths: DataFrame,
    country_cases: DataFrame,
    country_deaths: DataFrame,
    country: str = "US",
) -> DataFrame:
    """Per day, the focus country's county totals beside its country-table rows."""
    states = state_daily_totals(county_cases, county_deaths).groupBy("date").agg(
        F.sum("cases").alias("county_cases"), F.sum("deaths").alias("county_deaths")
    )
    focus_c = country_cases.filter(F.col("country_region") == F.lit(country))
    focus_d = country_deaths.filter(F.col("country_region") == F.lit(country))
    wc = wide_to_long(focus_c, [], "v").groupBy("date").agg(F.sum("v").alias("country_cases"))
    wd = wide_to_long(focus_d, [], "v").groupBy("date").agg(F.sum("v").alias("country_deaths"))
    out = states.join(wc, "date", "left").join(wd, "date", "left")
    return out.select(
        "date",
        "county_cases",
        "country_cases",
        (F.col("county_cases") - F.col("country_cases")).alias("case_gap"),
        "county_deaths",
        "country_deaths",
        (F.col("county_deaths") - F.col("country_deaths")).alias("death_gap"),
    )


def first_case_dates(
    county_cases: DataFrame,
    county_deaths: DataFrame,
    country_cases: DataFrame,
    country_deaths: DataFrame,
) -> DataFrame:
    """First day with a case and with a death, for every state and every country."""
    from casetrend.plans.country import country_daily_totals

    def firsts(df, key, level):
        return df.groupBy(F.col(key).alias("name")).agg(
            F.min(F.when(F.col("cases") > 0, F.col("date"))).alias("first_case_date"),
            F.min(F.when(F.col("deaths") > 0, F.col("date"))).alias("first_death_date"),
        ).select(F.lit(level).alias("level"), "name", "first_case_date", "first_death_date")

    s = firsts(state_daily_totals(county_cases, county_deaths), "state", "state")
    c = firsts(country_daily_totals(country_cases, country_deaths), "country", "country")
    return s.unionByName(c)


def missing_cells_report(
    county_cases: DataFrame,
    county_deaths: DataFrame,
    country_cases: DataFrame,
    country_deaths: DataFrame,
) -> DataFrame:
    """For each wide table and day column, rows counted and rows lacking a count.

    Each table is reshaped to one row per row and day and counted per day
    with map-side partial counts.
    """
    from casetrend.plans.county import drop_header_rows

    def report(df, name):
        long = wide_to_long(df, [], "v")
        return long.groupBy("date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("v").isNull(), F.lit(1))).alias("null_cells"),
        ).select(F.lit(name).alias("table_name"), "date", "rows", "null_cells")

    return (
        report(drop_header_rows(county_cases), "county_cases")
        .unionByName(report(drop_header_rows(county_deaths), "county_deaths"))
        .unionByName(report(country_cases, "country_cases"))
        .unionByName(report(country_deaths, "country_deaths"))
    )

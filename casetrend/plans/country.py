"""Country-table analyses: checkpoint totals, the fatality ranking with its
Global row, the charting report, and daily country series.

The two wide country tables hold one row per country or province and one
column per day. Checkpoint queries read only the checkpoint columns, so the
Parquet scan prunes the other day columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrend.functions.dates import (
    DEFAULT_CHECKPOINTS,
    as_date,
    date_columns,
    require_columns,
    span_of,
)
from casetrend.functions.rates import percent, percent_2dp, whole_percent
from casetrend.functions.text import fold_name
from casetrend.operators.ranking import rank_within
from casetrend.operators.series import series_array


def checkpoint_sums(wide: DataFrame, prefix: str, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    """Per country, the sum of each checkpoint column (``{prefix}_YYYYMMDD``), unordered."""
    days = [as_date(d) for d in days]
    cols = require_columns(wide, days)
    names = [f"{prefix}_{d:%Y%m%d}" for d in days]
    return wide.groupBy(F.col("country_region").alias("country")).agg(
        *[F.sum(F.col(c).cast("bigint")).alias(n) for c, n in zip(cols, names)]
    )


def checkpoint_totals(wide: DataFrame, prefix: str, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    """Per country, the sum of each checkpoint column, ordered by the last one."""
    days = [as_date(d) for d in days]
    last = f"{prefix}_{days[-1]:%Y%m%d}"
    return checkpoint_sums(wide, prefix, days).orderBy(F.col(last).desc_nulls_last(), F.col("country").asc())


def country_deaths_checkpoints(deaths: DataFrame, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    return checkpoint_totals(deaths, "deaths", days)


def country_cases_checkpoints(cases: DataFrame, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    return checkpoint_totals(cases, "cases", days)


def _as_of_totals(cases: DataFrame, deaths: DataFrame, as_of) -> DataFrame:
    col = require_columns(cases, [as_date(as_of)])[0]
    require_columns(deaths, [as_date(as_of)])
    c = cases.groupBy(F.col("country_region").alias("country")).agg(
        F.sum(F.col(col).cast("bigint")).alias("cases")
    )
    d = deaths.groupBy(F.col("country_region").alias("country")).agg(
        F.sum(F.col(col).cast("bigint")).alias("deaths")
    )
    return c.join(d, "country")


def fatality_ranking(
    cases: DataFrame, deaths: DataFrame, as_of="5/2/21", precise_total: bool = False
) -> DataFrame:
    """Countries and a Global row ranked by deaths per case on ``as_of``.

    Country ratios are rounded after scaling to percent. The Global row, by
    default, rounds the fraction first and then scales (2.0977% reads 2.0);
    ``precise_total`` gives it the country formula instead. Global totals are
    taken over countries present in both tables only. A global ``agg``
    always yields one row, even on empty input.
    """
    joined = _as_of_totals(cases, deaths, as_of)
    countries = joined.select(
        "country", "cases", "deaths", percent_2dp("deaths", "cases").alias("death_case_ratio")
    )
    total = joined.agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    formula = percent_2dp if precise_total else whole_percent
    global_row = total.select(
        F.lit("Global").alias("country"),
        "cases",
        "deaths",
        formula("deaths", "cases").alias("death_case_ratio"),
    )
    return countries.unionByName(global_row).orderBy(
        F.col("death_case_ratio").desc_nulls_last(), F.col("country").asc()
    )


def country_vs_global(
    cases: DataFrame, deaths: DataFrame, country: str = "US", as_of="5/2/21", precise_total=False
) -> DataFrame:
    """The ranking rows of ``country`` and of Global, in ranking order."""
    ranking = fatality_ranking(cases, deaths, as_of, precise_total)
    return ranking.filter(F.col("country").isin(country, "Global")).orderBy(
        F.col("death_case_ratio").desc_nulls_last(), F.col("country").asc()
    )


def country_report(cases: DataFrame, deaths: DataFrame, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    """Deaths and cases at each checkpoint per country, with the latest ratio."""
    days = [as_date(d) for d in days]
    d = checkpoint_totals(deaths, "deaths", days)
    c = checkpoint_totals(cases, "cases", days)
    d_names = [f"deaths_{x:%Y%m%d}" for x in days]
    c_names = [f"cases_{x:%Y%m%d}" for x in days]
    joined = d.join(c, "country")
    return joined.select(
        *d_names,
        "country",
        *c_names,
        percent_2dp(d_names[-1], c_names[-1]).alias("death_case_ratio"),
    ).orderBy(F.col(c_names[-1]).desc_nulls_last(), F.col("country").asc())


def country_share_of_global(cases: DataFrame, deaths: DataFrame, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    """Each country's share of the global cases and deaths at each checkpoint, in percent.

    As in the fatality ranking, the global totals are summed over the
    countries present in both tables. Shares are unrounded (divide, then
    scale) and NULL when the global total is 0 or NULL. The global totals
    are one row per checkpoint, so they are broadcast back to the countries.
    """
    days = [as_date(d) for d in days]
    joined = checkpoint_sums(cases, "cases", days).join(checkpoint_sums(deaths, "deaths", days), "country")
    per_day = F.array(*[
        F.struct(
            F.lit(d).alias("checkpoint"),
            F.col(f"cases_{d:%Y%m%d}").alias("cases"),
            F.col(f"deaths_{d:%Y%m%d}").alias("deaths"),
        )
        for d in days
    ])
    long = joined.select("country", F.inline(per_day))
    world = long.groupBy("checkpoint").agg(
        F.sum("cases").alias("global_cases"), F.sum("deaths").alias("global_deaths")
    )
    return long.join(F.broadcast(world), "checkpoint").select(
        "checkpoint",
        "country",
        "cases",
        "deaths",
        "global_cases",
        "global_deaths",
        percent("cases", "global_cases").alias("case_share_pct"),
        percent("deaths", "global_deaths").alias("death_share_pct"),
    )


# ------------------------------------------------------------- daily series


def wide_to_long(wide: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per wide row and day column: ``keys``, date, ``value``.

    The day columns are packed into one array and ``posexplode``-d next to
    the data (a Generate inside codegen); the day is the span start plus the
    element position, so no header text is parsed per row.
    """
    days = span_of(wide)
    cols = [c for c, _ in date_columns(wide)]
    packed = wide.select(*keys, F.posexplode(series_array(cols)).alias("_pos", value))
    return packed.select(*keys, F.date_add(F.lit(days[0]), F.col("_pos")).alias("date"), value)


def country_daily_totals(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per country and day: summed cases and deaths, countries from either table.

    Both tables are reshaped and unioned with the measure in its own column,
    so a single keyed aggregation both sums and matches them: no join.
    """
    c = wide_to_long(cases, ["country_region"], "cases").withColumn("deaths", F.lit(None).cast("bigint"))
    d = wide_to_long(deaths, ["country_region"], "deaths").withColumn("cases", F.lit(None).cast("bigint"))
    both = c.unionByName(d)
    return both.groupBy(F.col("country_region").alias("country"), "date").agg(
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    )


def global_daily_totals(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Worldwide cases and deaths per day and the unrounded deaths-per-case percentage."""
    c = wide_to_long(cases, [], "cases").groupBy("date").agg(F.sum("cases").alias("cases"))
    d = wide_to_long(deaths, [], "deaths").groupBy("date").agg(F.sum("deaths").alias("deaths"))
    return c.join(d, "date", "full").select(
        "date", "cases", "deaths", percent("deaths", "cases").alias("death_case_ratio")
    )


def daily_new(df: DataFrame, keys: list[str], pairs: dict[str, str], start: dt.date) -> DataFrame:
    """Value minus that of the previous calendar day, per key.

    On the first day of the span the value itself. NULL when either is NULL
    or the previous day has no row. Keyed windows: each partition holds one
    place's days, bounded by the span length.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    out = df
    for src, dst in pairs.items():
        prev_day = F.lag("date").over(w)
        prev = F.lag(src).over(w)
        out = out.withColumn(
            dst,
            F.when(F.col("date") == F.lit(start), F.col(src)).when(
                F.datediff(F.col("date"), prev_day) == 1, F.col(src) - prev
            ),
        )
    return out


def trailing_mean(df: DataFrame, keys: list[str], pairs: dict[str, str], days: int = 7) -> DataFrame:
    """Mean over the ``days`` calendar days ending on each day; NULL if any is missing."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    out = df
    for src, dst in pairs.items():
        out = out.withColumn(dst, F.when(F.count(src).over(w) == days, F.avg(src).over(w)))
    return out


def _span_start(cases: DataFrame) -> dt.date:
    return date_columns(cases)[0][1]


def country_daily_new(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    totals = country_daily_totals(cases, deaths)
    out = daily_new(totals, ["country"], {"cases": "new_cases", "deaths": "new_deaths"}, _span_start(cases))
    return out.select("country", "date", "new_cases", "new_deaths")


def country_rolling_avg_7d(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    new = country_daily_new(cases, deaths)
    out = trailing_mean(new, ["country"], {"new_cases": "avg_new_cases", "new_deaths": "avg_new_deaths"})
    return out.select("country", "date", "avg_new_cases", "avg_new_deaths")


def period_sums(df: DataFrame, keys: list[str], period: F.Column, name: str, cols: list[str]) -> DataFrame:
    """Sums per key and period; a sum is NULL when any day in it is NULL."""
    return df.groupBy(*keys, period.alias(name)).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        *[F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c) for c in cols],
    )


def country_monthly_new(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    new = country_daily_new(cases, deaths)
    out = period_sums(new, ["country"], F.trunc("date", "month"), "month", ["new_cases", "new_deaths"])
    return out.select("country", "month", "days", "new_cases", "new_deaths")


def country_latest_snapshot(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per country: latest non-NULL cases and deaths with their days (latest, not largest)."""
    totals = country_daily_totals(cases, deaths)
    agg = totals.groupBy("country").agg(
        F.max(F.when(F.col("cases").isNotNull(), F.col("date"))).alias("cases_date"),
        F.max(F.when(F.col("deaths").isNotNull(), F.col("date"))).alias("deaths_date"),
        F.max_by("cases", F.when(F.col("cases").isNotNull(), F.col("date"))).alias("cases"),
        F.max_by("deaths", F.when(F.col("deaths").isNotNull(), F.col("date"))).alias("deaths"),
    )
    return agg.select("country", "cases", "cases_date", "deaths", "deaths_date")


def top_countries_recent(
    cases: DataFrame, deaths: DataFrame, k: int = 10, end="2021-05-02", lookback: int = 7
) -> DataFrame:
    """The ``k`` countries with the most new cases over the week ending ``end``."""
    last = as_date(end)
    first = last - dt.timedelta(days=lookback)
    totals = country_daily_totals(cases, deaths).filter(F.col("date").isin(first, last))
    pivot = totals.groupBy("country").agg(
        F.max(F.when(F.col("date") == F.lit(last), F.col("cases"))).alias("c1"),
        F.max(F.when(F.col("date") == F.lit(first), F.col("cases"))).alias("c0"),
        F.max(F.when(F.col("date") == F.lit(last), F.col("deaths"))).alias("d1"),
        F.max(F.when(F.col("date") == F.lit(first), F.col("deaths"))).alias("d0"),
    )
    recent = pivot.select(
        "country",
        (F.col("c1") - F.col("c0")).alias("recent_cases"),
        (F.col("d1") - F.col("d0")).alias("recent_deaths"),
    ).filter(F.col("recent_cases").isNotNull())
    top = recent.orderBy(F.col("recent_cases").desc(), F.col("country").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("recent_cases").desc(), F.col("country").asc()))
    return top.select(rank.cast("int").alias("rank"), "country", "recent_cases", "recent_deaths")


def checkpoint_growth(cases: DataFrame, deaths: DataFrame, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    """Growth between consecutive checkpoints per country, absolute and in percent."""
    days = [as_date(d) for d in days]
    c = checkpoint_totals(cases, "cases", days)
    d = checkpoint_totals(deaths, "deaths", days)
    joined = c.join(d, "country", "full")
    pairs = []
    for a, b in zip(days, days[1:]):
        ca, cb = F.col(f"cases_{a:%Y%m%d}"), F.col(f"cases_{b:%Y%m%d}")
        da, db = F.col(f"deaths_{a:%Y%m%d}"), F.col(f"deaths_{b:%Y%m%d}")
        pairs.append(
            F.struct(
                F.lit(a).alias("from_date"),
                F.lit(b).alias("to_date"),
                (cb - ca).alias("cases_growth"),
                percent(cb - ca, ca).alias("cases_growth_pct"),
                (db - da).alias("deaths_growth"),
                percent(db - da, da).alias("deaths_growth_pct"),
            )
        )
    return joined.select("country", F.inline(F.array(*pairs)))


def country_rank_by_checkpoint(cases: DataFrame, days=DEFAULT_CHECKPOINTS) -> DataFrame:
    """Rank of each country by cases at each checkpoint (ties share a rank)."""
    days = [as_date(d) for d in days]
    totals = checkpoint_sums(cases, "cases", days)
    long = totals.select(
        "country",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("checkpoint"), F.col(f"cases_{d:%Y%m%d}").alias("cases"))
                    for d in days
                ]
            )
        ),
    )
    return rank_within(long, "checkpoint", "cases").select("checkpoint", "country", "cases", "rank")


def country_file_mismatch(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Places (province, country) found in only one of the two country tables.

    Both tables' places are unioned with a side flag and grouped once (NULL
    province equal to NULL province), so no join is needed.
    """
    def places(df, side):
        return df.select(
            F.col("province_state").alias("province"),
            F.col("country_region").alias("country"),
            F.lit(side).alias("side"),
        )

    both = places(cases, "country_cases").unionByName(places(deaths, "country_deaths"))
    return (
        both.groupBy("province", "country")
        .agg(F.min("side").alias("present_in"), F.max("side").alias("_other"))
        .filter(F.col("present_in") == F.col("_other"))
        .select("province", "country", "present_in")
    )


def country_key_totals(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Country daily totals re-keyed by the folded country name."""
    totals = country_daily_totals(cases, deaths)
    return totals.groupBy(fold_name("country").alias("country_key"), "date").agg(
        F.sum("cases").alias("wide_cases"), F.sum("deaths").alias("wide_deaths")
    )

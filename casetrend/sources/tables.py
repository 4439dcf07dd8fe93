"""Readers for the source tables.

Parquet is the native layout: one dataset per table under a base folder.
The CSV readers accept the files as publishers distribute them, with day
columns headed ``M/D/YY``; they rename those headers to the ``dYYYY_MM_DD``
form so every downstream operator sees one layout. No reader infers types:
the schema comes from the header line.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrend.functions.dates import column_for

SOURCE_TABLES = (
    "county_cases",
    "county_deaths",
    "daily_reports",
    "country_cases",
    "country_deaths",
    "state_list",
)

_CSV_DAY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One source table stored as Parquet at ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, base: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Lazily opened source tables by name."""
    return {n: read_table(spark, base, n) for n in names}


def _day_header(text: str) -> str | None:
    m = _CSV_DAY.match(text.strip())
    if not m:
        return None
    month, day, year = int(m[1]), int(m[2]), int(m[3])
    return column_for(dt.date(year + 2000 if year < 100 else year, month, day))


#: Published files quote a quote by doubling it; names may hold line breaks.
_CSV = {"escape": '"', "multiLine": True}


def _read_csv(spark: SparkSession, path: str, header: bool, schema: T.StructType | None = None) -> DataFrame:
    """All fields as text, or of the types in ``schema``. Files are read in splits where they allow it.

    A quoted field with a line break can only be told from the start of its
    file, so a file that has one is read by one task. A first pass over the lines
    finds these files: the line where such a field starts holds an odd number of
    quotes.
    """
    schema = schema or spark.read.options(header=header, **_CSV).csv(path).schema

    def rows(multi_line: bool) -> DataFrame:
        return spark.read.schema(schema).options(header=header, **{**_CSV, "multiLine": multi_line}).csv(path)

    odd = spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1)
    whole = [row[0] for row in odd.select("_metadata.file_path").distinct().collect()]
    if not whole:
        return rows(False)
    among = F.col("_metadata.file_path").isin(whole)
    return rows(True).where(among).unionAll(rows(False).where(~among))


def _header(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.options(header=False, **_CSV).csv(path).limit(1).collect()
    if not first:
        raise ValueError(f"{path}: no header line")
    return [("" if v is None else v) for v in first[0]]


_COUNTY_IDS = [
    "uid", "iso2", "iso3", "code3", "fips", "admin2",
    "province_state", "country_region", "lat", "lon", "combined_key",
]


def read_county_csv(
    spark: SparkSession, path: str, population_position: int | None = None
) -> DataFrame:
    """A county time-series CSV as the county table layout.

    Fields are read by position: eleven identifying strings, then one count per
    day. The deaths file also has a population, at ``population_position`` or
    where the header says so. An empty count is NULL; one that is no whole
    number fails the job. An empty state is empty text. Repeated header lines
    stay in the data as rows whose uid is the header text, exactly as in the
    Parquet tables, and are dropped by the county cleaning step.
    """
    header = _header(spark, path)
    if population_position is None:
        population_position = next((i for i, text in enumerate(header) if text.strip().lower() == "population"), None)
    counts, columns = [], []
    for i, text in enumerate(header):
        name = _day_header(text) or ("population" if i == population_position else None)
        if name:
            counts.append(f"_c{i}")
            columns.append(f"try_cast(_c{i} AS INT) AS {name}")
        else:
            name = _COUNTY_IDS[i] if i < len(_COUNTY_IDS) else f"extra_{i}"
            columns.append({"uid": "if(lower(_c0) = 'uid', 'uid', _c0)", "province_state": f"coalesce(_c{i}, '')"}.get(name, f"_c{i}") + f" AS {name}")
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
    raw = _read_csv(spark, path, header=False, schema=schema)
    wrong = F.expr(f"filter(array({', '.join(counts)}), x -> trim(x) != '' AND try_cast(x AS INT) IS NULL)")
    fail = F.raise_error(F.concat(F.lit(f"{path}: uid "), F.coalesce("_c0", F.lit("")), F.lit(" has a count that is no whole number: "), F.array_join(wrong, ", ")))
    is_header = F.coalesce(F.lower("_c0") == "uid", F.lit(False))
    return raw.where(F.when(is_header | (F.size(wrong) == 0), F.lit(True)).otherwise(fail)).selectExpr(*columns)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """A country time-series CSV: Province/State, Country/Region, Lat, Long, days."""
    header = _header(spark, path)
    fields, renames = [], []
    for i, text in enumerate(header):
        day = _day_header(text)
        fields.append(T.StructField(f"_c{i}", T.StringType()))
        if day is not None:
            renames.append(F.col(f"_c{i}").try_cast("bigint").alias(day))
        else:
            key = text.strip().lower()
            name = {
                "province/state": "province_state",
                "country/region": "country_region",
                "lat": "lat",
                "long": "lon",
                "long_": "lon",
            }.get(key, key.replace("/", "_").replace(" ", "_"))
            col = F.col(f"_c{i}")
            if name == "country_region":
                col = F.coalesce(col, F.lit(""))
            renames.append((col.try_cast("double") if name in ("lat", "lon") else col).alias(name))
    raw = _read_csv(spark, path, header=True, schema=T.StructType(fields))
    return raw.select(*renames)


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily observation reports: every column kept as text, renamed to snake_case."""
    raw = _read_csv(spark, path, header=True)
    names = {
        "sno": "sno",
        "entryno": "sno",
        "observationdate": "observation_date",
        "province/state": "province_state",
        "country/region": "country_region",
        "last update": "last_update",
        "last_updated": "last_update",
        "last_update": "last_update",
        "confirmed": "confirmed",
        "deaths": "deaths",
        "recovered": "recovered",
    }
    cols = []
    for c in raw.columns:
        target = names.get(c.strip().lower(), c)
        col = F.col(f"`{c}`")
        cols.append((col.try_cast("bigint") if target == "sno" else col).alias(target))
    return raw.select(*cols)


def state_list_frame(spark: SparkSession, names) -> DataFrame:
    """An allow-list of state names as a one-column table ``States``."""
    return spark.createDataFrame([(n,) for n in names], "States string")

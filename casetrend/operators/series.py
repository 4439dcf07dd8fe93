"""Time series held as one array per place.

A wide table row (one column per day) becomes one ``array<bigint>`` whose
element ``i`` is the count of day ``start + i``. Per-place transforms such as
daily differences, carrying values forward or trailing means then run as
higher-order functions inside the row: no shuffle and no window, whatever the
number of places. ``explode_days`` turns arrays back into one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Wide expressions are written as one SQL text: a single call into the JVM
# builds them, where composing hundreds of Column objects from Python costs
# one round trip each and dominates planning time.


def series_array(columns: list[str]) -> Column:
    """The given day columns, in order, as one ``array<bigint>``."""
    return F.expr("array(" + ", ".join(f"CAST({quote_name(c)} AS BIGINT)" for c in columns) + ")")


def null_series(n: int) -> Column:
    return F.array_repeat(F.lit(None).cast("bigint"), n)


def last_present(columns: list[str], days: list[dt.date]) -> tuple[Column, Column]:
    """Last non-NULL cell of a wide row and its day, scanning days in order.

    The latest report is not the largest one: counts can fall when a source
    corrects itself, so this takes position, not value.
    """
    rev = list(zip(columns, days))[::-1]
    value = F.expr("coalesce(" + ", ".join(f"CAST({quote_name(c)} AS BIGINT)" for c, _ in rev) + ")")
    day = F.expr(
        "coalesce("
        + ", ".join(f"CASE WHEN {quote_name(c)} IS NOT NULL THEN DATE'{d.isoformat()}' END" for c, d in rev)
        + ")"
    )
    return value, day


def daily_change(arr: Column | str) -> Column:
    """Element i minus element i-1; element 0 unchanged; NULL when either is NULL.

    The array is zipped with itself shifted one day (a leading 0), so no
    lambda refers back to the array. Filters pushed through a projection
    inline the array's defining expression wherever it is named; inside a
    lambda that would rebuild the whole array once per element.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    shifted = F.slice(F.concat(F.array(F.lit(0).cast("bigint")), a), 1, F.size(a))
    return F.zip_with(a, shifted, lambda x, p: x - p)


def carried_forward(arr: Column | str) -> Column:
    """Each NULL replaced by the latest earlier non-NULL element (leading NULLs stay)."""
    a = F.col(arr) if isinstance(arr, str) else arr
    start = F.struct(
        F.lit(None).cast("bigint").alias("last"),
        F.array().cast("array<bigint>").alias("out"),
    )

    def step(acc, x):
        carried = F.coalesce(x, acc["last"])
        return F.struct(carried.alias("last"), F.array_append(acc["out"], carried).alias("out"))

    return F.when(a.isNotNull(), F.aggregate(a, start, step, lambda acc: acc["out"]))


def explode_days(
    df: DataFrame, keys: list[str], arrays: list[str], start: dt.date, n: int
) -> DataFrame:
    """One row per key and day: ``keys``, ``date`` and element of each array.

    A NULL array (place absent from a table) yields NULL for every day.
    """
    pos = F.col("_pos")
    return df.select(*keys, *arrays, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_pos")).select(
        *keys,
        F.date_add(F.lit(start), pos).alias("date"),
        *[F.try_element_at(F.col(a), pos + 1).alias(a) for a in arrays],
    )

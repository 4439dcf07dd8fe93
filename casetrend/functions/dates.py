"""Date-column naming for wide time-series tables.

Wide tables carry one count column per day, named ``dYYYY_MM_DD``. These
helpers read that layout from the schema only; they never touch the data.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame

_DATE_COLUMN = re.compile(r"^d(\d{4})_(\d{2})_(\d{2})$")

# The six checkpoint days of the country comparison. The fifth is the 20th of
# February 2021, not the 2nd: these are the literal days the analysis uses.
DEFAULT_CHECKPOINTS = (
    dt.date(2020, 2, 2),
    dt.date(2020, 5, 2),
    dt.date(2020, 8, 2),
    dt.date(2020, 11, 2),
    dt.date(2021, 2, 20),
    dt.date(2021, 5, 2),
)


def column_for(day: dt.date) -> str:
    """Name of the wide column holding the count of ``day``."""
    return f"d{day:%Y_%m_%d}"


def date_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column, day) for every day column of a wide table, in date order."""
    found = []
    for name in df.columns:
        m = _DATE_COLUMN.match(name)
        if m:
            found.append((name, dt.date(int(m[1]), int(m[2]), int(m[3]))))
    return sorted(found, key=lambda p: p[1])


def span_of(df: DataFrame) -> list[dt.date]:
    """The days of a wide table's columns; they must be consecutive."""
    days = [d for _, d in date_columns(df)]
    if not days:
        raise ValueError("table has no dYYYY_MM_DD day columns")
    for a, b in zip(days, days[1:]):
        if (b - a).days != 1:
            raise ValueError(f"day columns are not consecutive between {a} and {b}")
    return days


def require_columns(df: DataFrame, days) -> list[str]:
    """Column names for ``days``; a missing day column fails at once."""
    names = [column_for(d) for d in days]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing checkpoint columns: {', '.join(missing)}")
    return names


def as_date(day) -> dt.date:
    """Accept a date, 'YYYY-MM-DD' or the M/D/YY form used for checkpoints."""
    if isinstance(day, dt.date):
        return day
    text = str(day)
    if "/" in text:
        m, d, y = (int(p) for p in text.split("/"))
        return dt.date(2000 + y if y < 100 else y, m, d)
    return dt.date.fromisoformat(text)

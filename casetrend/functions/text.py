"""Lenient parsing of the text fields found in regional reports.

Every parser is a plain Column expression (JVM-side, inside whole-stage
codegen) and returns NULL for text it does not recognise, so dirty rows never
fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, optionally a point and digits: '12', '-3', '12.7'.
_COUNT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
_MDY4 = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_MDY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_TS_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TS_MDY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"
# White space that is not a single space between words.
_UNTIDY = r"^ | $|  |[^\S ]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_count(c: Column | str) -> Column:
    """Integer part of a count written as text ('12.7' -> 12); NULL for junk.

    The integer part is cut out with a regular expression before the cast,
    because a plain cast of '12.0' to an integer fails (or, tried, gives NULL).
    """
    # regexp_extract gives '' when the whole text does not match, and ''
    # casts to NULL, so one anchored pattern both validates and extracts.
    return F.regexp_extract(_c(c), _COUNT_PATTERN, 1).try_cast("bigint")


def parse_mdy_date(c: Column | str) -> Column:
    """Month/day/four-digit-year text, padded or not, as a date; else NULL."""
    c = _c(c)
    return F.when(c.rlike(_MDY4), F.try_to_date(c, "M/d/yyyy"))


def parse_report_date(c: Column | str) -> Column:
    """Observation day in any of the layouts reports use; else NULL.

    Accepted: M/D/YYYY (padded or not), YYYY-MM-DD and M/D/YY meaning 20YY.
    Impossible dates such as 2/30/2020 give NULL.
    """
    c = _c(c)
    # Two-digit years parse with base 2000 ('yy' reads 20 as 2020).
    return (
        F.when(c.rlike(_MDY4), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-M-d"))
        .when(c.rlike(_MDY2), F.try_to_date(c, "M/d/yy"))
    )


def parse_update_time(c: Column | str) -> Column:
    """Last-update stamp in the three layouts sources use, as a timestamp.

    'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SS' and 'M/D/YY H:MM' (20YY).
    """
    c = _c(c)
    # A cast reads the standard layouts much faster than a pattern does.
    return F.when(c.rlike(_TS_ISO), c.try_cast("timestamp")).when(c.rlike(_TS_MDY2), F.try_to_timestamp(c, F.lit("M/d/yy H:mm")))


def clean_name(c: Column | str) -> Column:
    """Trim white space, collapse inner runs to one space, keep case; '' -> NULL."""
    c = _c(c)
    squeezed = F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", "")
    # Most names are tidy, and finding that out costs far less than replacing.
    tidy = F.when(c.rlike(_UNTIDY), squeezed).otherwise(c)
    return F.when(tidy != "", tidy)


def fold_name(c: Column | str) -> Column:
    """Match key for a place name: cleaned as clean_name, then lower-cased."""
    return F.lower(clean_name(c))

"""Top-one and bottom-one rows of a measure, with an optional floor.

NULL measures are never taken, and ties go to the smallest key, so the answer
is the same whatever the input order. Spark plans ``orderBy().limit(1)`` as a
``TakeOrderedAndProject``: each task keeps its own best row and only those
rows meet in one place, so this scales with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extreme_row(
    df: DataFrame,
    key: str,
    measure: str,
    highest: bool,
    floor_column: str | None = None,
    floor: float | None = None,
) -> DataFrame:
    rows = df.filter(F.col(measure).isNotNull())
    if floor is not None:
        rows = rows.filter(F.col(floor_column) > F.lit(floor))
    order = F.col(measure).desc() if highest else F.col(measure).asc()
    return rows.select(key, measure).orderBy(order, F.col(key).asc()).limit(1)

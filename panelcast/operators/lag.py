"""Seasonal lag: the same series' value a whole number of weeks earlier.

The lag is a date lookup, not a row offset, so gaps in a series never shift
it: the history is moved forward by ``days`` and equi-joined on
(Store, Dept, Date).  Both sides keep the (Store, Dept) partitioning of the
clean history, so the join adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import CELL_KEY, SEASON_DAYS


def shifted(history: DataFrame, days: int = SEASON_DAYS, name: str = "lag_52",
            group: tuple = ()) -> DataFrame:
    """History moved ``days`` later: (group..., Store, Dept, Date, <name>)."""
    return history.select(*group, "Store", "Dept",
                          F.date_add("Date", days).alias("Date"),
                          F.col("Weekly_Sales").alias(name))


def with_seasonal_lag(rows: DataFrame, history: DataFrame, days: int = SEASON_DAYS,
                      name: str = "lag_52", group: tuple = ()) -> DataFrame:
    """Add ``<name>``: the history value ``days`` before the row's Date, or NULL."""
    return rows.join(shifted(history, days, name, group), [*group, *CELL_KEY], "left")

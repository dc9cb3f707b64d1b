"""Seasonal-naive forecast with cold-start fallbacks.

The deterministic baseline every model is compared with: a requested row is
predicted by its series' value 364 days earlier in the fitted history; else
by the series' mean; else by the mean of its department, else of its store,
else of all fitted history.

The fitted state is a set of tables (history cells, series means and the
three fallback levels), so it can be saved, reloaded and applied to raw
rows later.  ``group`` lets several fits run at once (one per fold), each
with its own history slice; rows and history then carry the group columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import CELL_KEY, SEASON_DAYS, SERIES_KEY
from ..sources.sinks import materialize
from .statistics import series_sums, stored_level_means

STATE_TABLES = ("history", "series", "dept", "store", "global")


def fit_naive_state(fitted: DataFrame, group: tuple = ()) -> dict[str, DataFrame]:
    """The baseline's fitted state as DataFrames keyed by table name."""
    g = tuple(group)
    sums = materialize(series_sums(fitted, g), "series_sums")
    return {
        "history": fitted.select(*g, *CELL_KEY, "Weekly_Sales"),
        "series": sums.select(*g, *SERIES_KEY,
                              (F.col("sum_y") / F.col("n_rows")).alias("series_mean")),
        **stored_level_means(sums, g),
    }


def score_naive(rows: DataFrame, state: dict[str, DataFrame], group: tuple = (),
                days: int = SEASON_DAYS) -> DataFrame:
    """Add ``lag_52``, ``series_mean``, ``fallback``, ``p`` and ``from_lag`` to ``rows``."""
    g = list(group)
    lagged = state["history"].select(*g, "Store", "Dept",
                                     F.date_add("Date", days).alias("Date"),
                                     F.col("Weekly_Sales").alias("lag_52"))
    out = (rows.join(lagged, [*g, *CELL_KEY], "left")
           .join(state["series"], [*g, *SERIES_KEY], "left")
           .join(state["dept"], [*g, "Dept"], "left")
           .join(state["store"], [*g, "Store"], "left"))
    gm = F.broadcast(state["global"])
    out = out.join(gm, g, "left") if g else out.crossJoin(gm)
    out = out.withColumn("fallback", F.coalesce("dept_mean", "store_mean", "global_mean"))
    return (out.drop("dept_mean", "store_mean", "global_mean")
            .withColumn("p", F.coalesce("lag_52", "series_mean", "fallback"))
            .withColumn("from_lag", F.col("lag_52").isNotNull()))


def seasonal_naive(rows: DataFrame, fitted: DataFrame, group: tuple = ()) -> DataFrame:
    """Fit on ``fitted`` and score ``rows`` in one plan."""
    return score_naive(rows, fit_naive_state(fitted, group), group)

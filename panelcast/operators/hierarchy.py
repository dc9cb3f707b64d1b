"""Store roll-up, department shares and top-down allocation.

Store-level models forecast one weekly total per store; department
forecasts are the store forecast times the department's share of the
store's history.  Shares use signed sums, so they can be negative or exceed
1; a store whose history sums to 0 has no shares.

Store totals come from a per-series aggregation rolled up by store, so a
store with very many departments or rows is never gathered in one window
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import SERIES_KEY


def store_weekly_totals(history: DataFrame) -> DataFrame:
    """(Store, Date, total, n_depts): sum of the store's department values that week."""
    return history.groupBy("Store", "Date").agg(F.sum("Weekly_Sales").alias("total"),
                                                F.count(F.lit(1)).alias("n_depts"))


def department_shares(history: DataFrame) -> DataFrame:
    """(Store, Dept, dept_sum, store_sum, share); share NULL where store_sum is 0."""
    series = history.groupBy(*SERIES_KEY).agg(F.sum("Weekly_Sales").alias("dept_sum"))
    stores = series.groupBy("Store").agg(F.sum("dept_sum").alias("store_sum"))
    out = series.join(stores, "Store", "inner")
    return out.select("Store", "Dept", "dept_sum", "store_sum",
                      F.when(F.col("store_sum") != 0, F.col("dept_sum") / F.col("store_sum"))
                      .alias("share"))


def allocate(rows: DataFrame, store_forecast: DataFrame, shares: DataFrame,
             forecasts: tuple = (("store_pred", "yhat"),)) -> DataFrame:
    """Add ``share`` and ``yhat = store forecast * share``, 0 if either is missing.

    ``forecasts`` names several store forecasts (for instance one for each model
    setting) and what each becomes; all are allocated in one pass over the rows.
    """
    out = (rows.join(store_forecast.select("Store", "Date", *[pred for pred, _ in forecasts]), ["Store", "Date"], "left")
           .join(shares.select("Store", "Dept", "share"), list(SERIES_KEY), "left"))
    return out.withColumns({yhat: F.coalesce(F.col(pred) * F.col("share"), F.lit(0.0)) for pred, yhat in forecasts})

"""Per-series statistics, level means and the cold-start fallback.

Fitted state of feature building and of the seasonal-naive baseline:

* per series (Store, Dept): row count, mean, sample deviation (0 for one row),
  exact median and the mean over holiday rows;
* per department, per store and overall: the mean over rows (not over
  series means), the fallback for series without history, in that order.

``group`` columns (for instance a fold number) compute the same state for
several training sets in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from ..spec import SERIES_KEY

LEVELS = ("own", "dept", "store", "global")


def series_statistics(history: DataFrame, group: tuple = ()) -> DataFrame:
    y = F.col("Weekly_Sales")
    return history.groupBy(*group, *SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(y).alias("series_mean"),
        F.coalesce(F.stddev_samp(y), F.lit(0.0)).alias("series_std"),
        F.median(y).alias("series_median"),
        F.avg(F.when(F.col("IsHoliday"), y)).alias("series_holiday_mean"),
    )


def series_sums(history: DataFrame, group: tuple = ()) -> DataFrame:
    """Per series: ``sum_y`` and ``n_rows``, from which every mean level rolls up."""
    return history.groupBy(*group, *SERIES_KEY).agg(
        F.sum("Weekly_Sales").alias("sum_y"), F.count(F.lit(1)).alias("n_rows"))


def roll_up_mean(sums: DataFrame, keys: tuple, name: str) -> DataFrame:
    g = sums.groupBy(*keys) if keys else sums.groupBy()
    return g.agg(F.try_divide(F.sum("sum_y"), F.sum("n_rows").cast("double")).alias(name))


def stored_level_means(sums: DataFrame, group: tuple = ()) -> dict[str, DataFrame]:
    """Department, store and overall means as stored tables, from stored ``series_sums``.

    The size of a stored table is known before a join is planned.  Small ones are
    broadcast then, and rows need no shuffle by department, where one key may hold
    a large share of them.
    """
    return {
        "dept": materialize(roll_up_mean(sums, (*group, "Dept"), "dept_mean"), "dept_means"),
        "store": materialize(roll_up_mean(sums, (*group, "Store"), "store_mean"), "store_means"),
        "global": roll_up_mean(sums, tuple(group), "global_mean"),
    }


def level_means(history: DataFrame) -> DataFrame:
    """One row per department, per store and overall: level, id, mean, n_rows.

    All three levels roll up from one per-series aggregation of the history.
    """
    sums = series_sums(history)

    def level(keys: tuple, name: str, id_col):
        g = sums.groupBy(*keys) if keys else sums.groupBy()
        a = g.agg(F.try_divide(F.sum("sum_y"), F.sum("n_rows").cast("double")).alias("mean"),
                  F.sum("n_rows").alias("n_rows"))
        return a.select(F.lit(name).alias("level"), id_col.alias("id"), "mean", "n_rows")

    return (level(("Dept",), "dept", F.col("Dept").cast("bigint"))
            .unionByName(level(("Store",), "store", F.col("Store").cast("bigint")))
            .unionByName(level((), "global", F.lit(None).cast("bigint"))))


def with_fallback(rows: DataFrame, sums: DataFrame, group: tuple = ()) -> DataFrame:
    """Add ``fallback``: department mean, else store mean, else overall mean.

    ``sums`` is ``series_sums`` of the fitted history: the level means roll up
    from it, so the history itself is aggregated only once.  Also adds
    ``fallback_source`` ('dept', 'store' or 'global').  The overall mean is one
    row per group and always broadcast.
    """
    dm, sm, gm = stored_level_means(materialize(sums, "series_sums"), group).values()
    out = rows.join(dm, [*group, "Dept"], "left").join(sm, [*group, "Store"], "left")
    out = out.join(F.broadcast(gm), list(group), "left") if group else out.crossJoin(F.broadcast(gm))
    return (out.withColumn("fallback", F.coalesce("dept_mean", "store_mean", "global_mean"))
            .withColumn("fallback_source",
                        F.when(F.col("dept_mean").isNotNull(), F.lit("dept"))
                        .when(F.col("store_mean").isNotNull(), F.lit("store"))
                        .otherwise(F.lit("global")))
            .drop("dept_mean", "store_mean", "global_mean"))


def presence_level(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``level``: 'own' if the series has history, else 'dept', 'store', 'global'.

    ``cells`` is any history with Store and Dept columns; only which keys occur
    matters.
    """
    series = cells.select(*SERIES_KEY).distinct().withColumn("_own", F.lit(True))
    depts = cells.select("Dept").distinct().withColumn("_dept", F.lit(True))
    stores = cells.select("Store").distinct().withColumn("_store", F.lit(True))
    out = (rows.join(series, list(SERIES_KEY), "left")
           .join(depts, "Dept", "left").join(stores, "Store", "left"))
    return (out.withColumn("level",
                           F.when(F.col("_own"), F.lit("own"))
                           .when(F.col("_dept"), F.lit("dept"))
                           .when(F.col("_store"), F.lit("store"))
                           .otherwise(F.lit("global")))
            .withColumn("store_known", F.coalesce(F.col("_store"), F.lit(False)))
            .drop("_own", "_dept", "_store"))

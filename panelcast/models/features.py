"""Feature building for tabular models: fitted state and the 34-column matrix.

``fit_feature_state(history, store_weeks, store_info, calendar)`` keeps, as
tables: the cleaned covariate side table (whole table, no cutoff), the
fitted history cells (for the seasonal lag), per-series statistics and the
department, store and overall means (cold-start fallbacks).  The state is
fitted on whatever history it is given, so each backtest fold refits it on
its own training part.

``transform(rows, state)`` turns raw rows (Store, Dept, Date, IsHoliday, ...)
into the feature columns, in this order::

    Store, Dept, Type, Size, IsHoliday, week, year, week_sin, week_cos, t,
    Temperature, Fuel_Price, CPI, Unemployment, is_SuperBowl, is_LaborDay,
    is_Thanksgiving, is_Christmas, wk_to_thanksgiving, wk_to_christmas,
    series_mean, series_std, series_median, series_holiday_mean,
    is_new_series, MarkDown1..5, md_total, has_markdown, lag_52, lag_52_missing

all as doubles except Store and Dept, which stay the integer keys (a model
casts them when it assembles its feature vector); a covariate without a
matching store-week stays NULL.  The
joins on the series key reuse the rows' (Store, Dept) partitioning; the
side table is joined on (Store, Date); the calendar enters as one broadcast
row of date arrays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.covariates import store_side_table
from ..operators.holidays import (HOLIDAY_NAMES, drop_holiday_arrays, holiday_flag,
                                  weeks_to_nearest, with_holiday_arrays)
from ..operators.statistics import stored_level_means
from ..sources.sinks import materialize
from ..spec import CELL_KEY, MARKDOWN_COLS, SERIES_KEY

FEATURE_COLS = (
    "Store", "Dept", "Type", "Size", "IsHoliday",
    "week", "year", "week_sin", "week_cos", "t",
    "Temperature", "Fuel_Price", "CPI", "Unemployment",
    "is_SuperBowl", "is_LaborDay", "is_Thanksgiving", "is_Christmas",
    "wk_to_thanksgiving", "wk_to_christmas",
    "series_mean", "series_std", "series_median", "series_holiday_mean",
    "is_new_series",
    *MARKDOWN_COLS, "md_total", "has_markdown",
    "lag_52", "lag_52_missing",
)

MARKDOWN_FEATURES = (*MARKDOWN_COLS, "md_total", "has_markdown")
LAGS = (52,)


def feature_columns(lags: tuple = LAGS, markdowns: bool = True) -> tuple:
    """``FEATURE_COLS`` with these seasonal lags (in weeks), with or without markdowns."""
    fixed = [c for c in FEATURE_COLS if not c.startswith("lag_") and (markdowns or c not in MARKDOWN_FEATURES)]
    return (*fixed, *[c for k in lags for c in (f"lag_{k}", f"lag_{k}_missing")])


STATE_TABLES = ("side", "history", "stats", "dept", "store", "global", "calendar")
ORIGIN = dt.date(2010, 2, 5)


def fit_feature_state(history: DataFrame, store_weeks: DataFrame, store_info: DataFrame,
                      calendar: DataFrame) -> dict[str, DataFrame]:
    """Fitted feature state as DataFrames keyed by table name.

    Statistics and level means are stored, so the history is aggregated once.
    """
    y = F.col("Weekly_Sales")
    stats = materialize(history.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(y).alias("sum_y"),
        F.avg(y).alias("series_mean"),
        F.coalesce(F.stddev_samp(y), F.lit(0.0)).alias("series_std"),
        F.median(y).alias("series_median"),
        F.avg(F.when(F.col("IsHoliday"), y)).alias("series_holiday_mean"),
        F.avg(F.abs(y)).alias("series_abs_mean")), "series_statistics")
    return {
        "side": store_side_table(store_weeks, store_info),
        "history": history.select(*CELL_KEY, "Weekly_Sales"),
        "stats": stats.drop("n_rows", "sum_y"),
        **stored_level_means(stats),
        "calendar": calendar.select("holiday", "Date", "lead_weeks"),
    }


def save_feature_state(state: dict[str, DataFrame], path: str) -> str:
    for name, df in state.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    return path


def load_feature_state(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{path}/{name}") for name in STATE_TABLES}


def transform(rows: DataFrame, state: dict[str, DataFrame], origin: dt.date = ORIGIN,
              keep: tuple = (), lags: tuple = LAGS, markdowns: bool = True) -> DataFrame:
    """Feature rows: the cell key, ``keep`` columns and ``feature_columns(lags, markdowns)``.

    Also adds ``scale`` = max(mean |y| of the series, 1), with the fallback
    mean for new series, which tree models use to put every series on one
    footing.
    """
    d = F.col("Date")
    out = rows
    for k in lags:
        lagged = state["history"].select(*SERIES_KEY, F.date_add("Date", 7 * k).alias("Date"),
                                         F.col("Weekly_Sales").alias(f"lag_{k}"))
        out = out.join(lagged, list(CELL_KEY), "left")
    out = (out.join(state["stats"], list(SERIES_KEY), "left")
           .join(state["dept"], "Dept", "left")
           .join(state["store"], "Store", "left")
           .crossJoin(F.broadcast(state["global"])))
    out = out.join(state["side"], ["Store", "Date"], "left")
    out = with_holiday_arrays(out, state["calendar"])
    fallback = F.coalesce("dept_mean", "store_mean", "global_mean")
    new = F.col("series_mean").isNull()
    series_mean = F.coalesce(F.col("series_mean"), fallback)
    feats = {
        "Store": F.col("Store"), "Dept": F.col("Dept"), "Type": F.col("Type_code"),
        "Size": F.col("Size"), "IsHoliday": F.col("IsHoliday").cast("int"),
        "week": cal.iso_week(d), "year": cal.calendar_year(d),
        "week_sin": cal.week_sin(d), "week_cos": cal.week_cos(d),
        "t": cal.weeks_since(d, origin),
        "Temperature": F.col("Temperature"), "Fuel_Price": F.col("Fuel_Price"),
        "CPI": F.col("CPI"), "Unemployment": F.col("Unemployment"),
        **{f"is_{n}": holiday_flag(d, n) for n in HOLIDAY_NAMES},
        "wk_to_thanksgiving": weeks_to_nearest(d, "Thanksgiving"),
        "wk_to_christmas": weeks_to_nearest(d, "Christmas"),
        "series_mean": series_mean,
        "series_std": F.coalesce(F.col("series_std"), F.lit(0.0)),
        "series_median": F.coalesce(F.col("series_median"), fallback),
        "series_holiday_mean": F.coalesce(F.col("series_holiday_mean"), fallback),
        "is_new_series": new.cast("int"),
        **{c: F.col(c) for c in MARKDOWN_COLS},
        "md_total": F.col("md_total"),
        "has_markdown": F.coalesce(F.col("has_markdown"), F.lit(False)).cast("int"),
    }
    for k in lags:
        feats[f"lag_{k}"] = F.coalesce(F.col(f"lag_{k}"), series_mean)
        feats[f"lag_{k}_missing"] = F.col(f"lag_{k}").isNull().cast("int")
    scale = F.greatest(F.coalesce(F.col("series_abs_mean"), F.abs(fallback)), F.lit(1.0))
    out = out.select(*CELL_KEY, *[F.col(k) for k in keep if k not in CELL_KEY],
                     *[feats[c].cast("double").alias(c) for c in feature_columns(lags, markdowns)
                       if c not in SERIES_KEY],
                     scale.alias("scale"))
    return drop_holiday_arrays(out)

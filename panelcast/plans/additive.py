"""Per-store additive model jobs: year-back search, components and final forecast.

Stores are fitted in parallel, one group per store, on weekly store totals;
store forecasts are allocated to departments by their history shares
(0 where the store forecast or the share is missing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import holiday_weight
from ..models.additive import (FORECAST_SCHEMA, SEARCH_GRID, AdditiveSetting, lead_window_lists,
                               store_forecaster, store_series)
from ..operators.hierarchy import allocate, department_shares, store_weekly_totals
from ..operators.holidays import lead_windows
from ..operators.splits import dev_train, dev_valid
from ..operators.metrics import wmae_expr
from ..session import new_run_dir
from ..sources.history import clean_history
from ..sources.sinks import append_run_results, materialize, metric_records, search_id, write_table
from ..spec import CELL_KEY, DEFAULT_DATES, BacktestDates
from .common import Inputs

MODEL = "store_additive"


def fridays(start: dt.date, end: dt.date) -> list[dt.date]:
    out, d = [], start
    while d <= end:
        out.append(d)
        d += dt.timedelta(weeks=1)
    return out


def store_forecasts(inp: Inputs, fitted: DataFrame, future: list[dt.date], settings) -> DataFrame:
    """(setting, Store, Date, store_pred, trend, yearly, holiday) for every store of ``fitted``.

    The holiday lead windows come from the calendar table, which is fixed and
    small (one row per holiday week), so they travel with the function.
    """
    windows = lead_window_lists(lead_windows(inp.holiday_weeks).collect())
    totals = store_weekly_totals(fitted).select("Store", "Date", "total")
    fn = store_forecaster(future, settings, windows)
    # The fits take far longer than their few bytes suggest, so every core gets some.
    parts = 2 * inp.spark.sparkContext.defaultParallelism
    return store_series(totals.repartition(parts, "Store")).mapInPandas(fn, FORECAST_SCHEMA)


def forecast_columns(settings) -> tuple:
    """(store forecast, allocated forecast): the column names of each setting."""
    return tuple((f"store_pred_{i}", f"yhat_{i}") for i in range(len(settings)))


def year_back_search(inp: Inputs, run: str, settings=SEARCH_GRID):
    """Fit every setting on the development part; score the validation rows.

    Returns (per-setting scores, validation rows with the forecasts of all settings).
    Both are stored in ``run``, as are the store forecasts and shares.
    """
    h = inp.history
    d = inp.dates
    fitted = dev_train(h, d)
    fc = materialize(store_forecasts(inp, fitted, fridays(d.dev_valid_start, d.dev_valid_end), settings),
                     MODEL, "valid_store_forecasts", run)
    shares = materialize(department_shares(fitted), MODEL, "shares", run)
    rows = dev_valid(h, d).select(*CELL_KEY, F.col("Weekly_Sales").alias("y"),
                                  holiday_weight("IsHoliday").alias("w"))
    names = forecast_columns(settings)
    by_week = fc.groupBy("Store", "Date").agg(*[
        F.max(F.when(F.col("setting") == s.name, F.col("store_pred"))).alias(pred) for s, (pred, _) in zip(settings, names)])
    pred = materialize(allocate(rows, by_week, shares, names), MODEL, "predictions", run)
    scores = pred.agg(*[wmae_expr(p=yhat).alias(yhat) for _, yhat in names]).select(F.inline(F.array(*[
        F.struct(F.lit(s.name).alias("setting"), F.col(yhat).alias("wmae")) for s, (_, yhat) in zip(settings, names)])))
    return materialize(scores, MODEL, "scores", run), pred


def best_setting(scores: DataFrame, settings=SEARCH_GRID) -> AdditiveSetting:
    order = {s.name: i for i, s in enumerate(settings)}
    rows = sorted(scores.collect(), key=lambda r: (r["wmae"] if r["wmae"] is not None else float("inf"),
                                                   order[r["setting"]]))
    return next(s for s in settings if s.name == rows[0]["setting"])


def store_additive_year_back(spark: SparkSession, data_dir: str,
                             dates: BacktestDates = DEFAULT_DATES, inp: Inputs | None = None) -> DataFrame:
    """Validation rows allocated from the best setting's store forecasts.

    ``inp`` are tables whose history is stored, if the caller has them.
    """
    run = new_run_dir(spark, "store_additive_year_back")
    inp = inp or Inputs.with_stored_history(spark, data_dir, dates, run)
    scores, pred = year_back_search(inp, run)
    for s in SEARCH_GRID:
        append_run_results(metric_records(scores.filter(F.col("setting") == s.name), MODEL,
                                          "year_back", s.name,
                                          {"changepoint_scale": s.changepoint_scale,
                                           "yearly_order": s.yearly_order}),
                           search_id(run), data_dir)
    store_pred, yhat = forecast_columns(SEARCH_GRID)[SEARCH_GRID.index(best_setting(scores))]
    return pred.select(*CELL_KEY, F.col(store_pred).alias("store_pred"), "share", F.col(yhat).alias("yhat"), "y", "w")


def store_additive_components(spark: SparkSession, data_dir: str,
                              setting: AdditiveSetting = AdditiveSetting(),
                              dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Trend, yearly and holiday parts of each store's forecast for the 39 weeks
    after the history ends, fitted on all clean history."""
    inp = Inputs(spark, data_dir, dates)
    # Only store totals are needed, so the rows of a series need not be brought together.
    history = clean_history(inp.raw_sales, partition=False)
    fc = store_forecasts(inp, history, fridays(dates.score_start, dates.score_end), [setting])
    return fc.select("Store", "Date", "trend", "yearly", "holiday", "store_pred")


class ForecastCheckError(RuntimeError):
    """A store lacks some forecast week, or a forecast is not a number."""


def refit(inp: Inputs, best: AdditiveSetting, run: str) -> DataFrame:
    """Fit a setting on all history; save store forecasts and shares in ``run``."""
    future = fridays(inp.dates.score_start, inp.dates.score_end)
    fc = store_forecasts(inp, inp.history, future, [best]).select("Store", "Date", "store_pred")
    write_table(fc, f"{run}/store_forecast")
    write_table(department_shares(inp.history), f"{run}/shares")
    fc = inp.spark.read.parquet(f"{run}/store_forecast")
    bad = fc.groupBy("Store").agg(F.count(F.lit(1)).alias("n"),
                                  F.count_if(F.isnan("store_pred") | F.col("store_pred").isNull())
                                  .alias("nan")).filter((F.col("n") != len(future)) | (F.col("nan") > 0))
    if bad.limit(1).count():
        raise ForecastCheckError("some store lacks a full, finite 39-week forecast")
    return fc


def store_additive_final_forecast(spark: SparkSession, data_dir: str,
                                  dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Refit the searched setting on all history; save store forecasts and shares."""
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "store_additive_final_forecast")
    inp.store_history(run)
    scores, _ = year_back_search(inp, f"{run}/search")
    best = best_setting(scores)
    fc = refit(inp, best, run)
    append_run_results(metric_records(scores.filter(F.col("setting") == best.name), MODEL,
                                      "year_back_chosen", best.name,
                                      {"changepoint_scale": best.changepoint_scale,
                                       "yearly_order": best.yearly_order},
                                      state_path=run), search_id(run), data_dir)
    return fc


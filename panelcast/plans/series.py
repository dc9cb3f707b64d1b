"""Series-model inputs: the weekly grid, scales, windows, contexts and patches.

Global series models (decomposition-linear, residual-stack, patch-attention)
see every series on one Friday grid, divided by its mean absolute scale.
These jobs build those inputs and the repeat-last-year baselines on them.

All arrays are per series, so each is bounded by the number of grid weeks.
History bounds are scalar subqueries evaluated once; the calendar's holiday
dates enter as one scalar array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import week_ending
from ..functions.ids import series_id
from ..operators.grid import (array_sum, bool_to_double, dense_from_entries, history_bounds,
                              left_padded, long_grid, mean_abs_scale, moving_average_trend,
                              patches, edge_padded, robust_array, robust_scaled, scale_array,
                              series_arrays, week_step, window_ends, window_slices,
                              with_cutoffs, with_robust_stats)
from ..operators.holidays import holiday_arrays
from ..spec import CELL_KEY, DEFAULT_DATES, HOLIDAY_WEIGHT, HORIZON, INPUT_LEN, SERIES_KEY, \
    BacktestDates
from .common import Inputs
from .enrichment import scoring_cells

KERNELS = (7, 13, 25)


def default_cutoffs(dates: BacktestDates) -> tuple[dt.date, dt.date]:
    """Development and final cutoffs."""
    return dates.dev_train_end, dates.history_end


def friday_range(spark: SparkSession, data_dir: str,
                 dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Every Friday from the first to the last usable history week, indexed from 0."""
    inp = Inputs(spark, data_dir, dates)
    b = inp.usable.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    weeks = F.sequence(week_ending("lo"), F.col("hi"), F.expr("INTERVAL 7 DAYS"))
    return (b.filter(F.col("lo").isNotNull())
            .select(F.posexplode(weeks).alias("week_index", "Date"))
            .select("Date", F.col("week_index").cast("int").alias("week_index")))


def full_grid(inp: Inputs) -> DataFrame:
    h = inp.history
    lo, hi = history_bounds(inp.usable)
    series = h.select(*SERIES_KEY).distinct()
    return long_grid(h, series, lo, hi)


def weekly_grid(spark: SparkSession, data_dir: str,
                dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """One row per series and grid week: y (0 where absent) and observed."""
    return full_grid(Inputs(spark, data_dir, dates)).select(*CELL_KEY, "y", "observed")


def long_series_format(spark: SparkSession, data_dir: str,
                       dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """The grid as (unique_id, ds, y, observed)."""
    g = full_grid(Inputs(spark, data_dir, dates))
    return g.select(series_id().alias("unique_id"), F.col("Date").alias("ds"), "y", "observed")


def grid_profile(spark: SparkSession, data_dir: str, input_len: int = INPUT_LEN,
                 horizon: int = HORIZON, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Series, weeks, cells, observed share and training-window count of the grid."""
    inp = Inputs(spark, data_dir, dates)
    cells = inp.cells
    lo, hi = history_bounds(inp.usable)
    n_weeks = (F.floor(F.datediff(hi, lo) / 7).cast("int") + 1)
    idx = F.floor(F.datediff("Date", lo) / 7).cast("int")
    per = cells.groupBy(*SERIES_KEY).agg(F.collect_list(idx).alias("ix"), F.count(F.lit(1)).alias("n"))
    per = per.withColumn("T", n_weeks)
    ends = window_ends(F.col("T"), input_len, horizon)
    per = per.select("n", F.size(F.filter(
        ends, lambda e: F.exists("ix", lambda i: (i >= e) & (i <= e + horizon - 1)))).alias("nw"))
    out = per.agg(F.count(F.lit(1)).alias("n_series"), F.sum("n").alias("n_obs"),
                  F.sum("nw").alias("n_windows"))
    return out.select(
        "n_series", F.coalesce(n_weeks, F.lit(0)).alias("n_weeks"),
        (F.col("n_series") * F.coalesce(n_weeks, F.lit(0))).cast("bigint").alias("n_cells"),
        F.try_divide(F.col("n_obs").cast("double"),
                     (F.col("n_series") * n_weeks).cast("double")).alias("observed_share"),
        F.coalesce(F.col("n_windows"), F.lit(0)).cast("bigint").alias("n_windows"))


def series_scale(spark: SparkSession, data_dir: str,
                 dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Per cutoff and series with history up to it: n_obs and max(mean |y|, 1)."""
    inp = Inputs(spark, data_dir, dates)
    hc = with_cutoffs(inp.history, default_cutoffs(dates))
    return mean_abs_scale(hc, ("cutoff",)).select("cutoff", *SERIES_KEY, "n_obs", "scale")


def scaled_arrays(inp: Inputs, cutoffs, extra: dict | None = None) -> DataFrame:
    """Per cutoff and series: scale, scaled ``values``, ``observed`` and ``dates``
    over the Fridays from the first history week to the cutoff."""
    h = inp.history
    lo, _ = history_bounds(inp.usable)
    hc = with_cutoffs(h, cutoffs)
    scales = mean_abs_scale(hc, ("cutoff",))
    grid = long_grid(hc, scales, lo, F.col("cutoff"), group=("cutoff",))
    arr = series_arrays(grid, ("cutoff",), extra)
    out = arr.join(scales, ["cutoff", *SERIES_KEY], "inner")
    return out.withColumn("values", scale_array(F.col("values"), F.col("scale")))


def scaled_history(spark: SparkSession, data_dir: str,
                   dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    out = scaled_arrays(inp, default_cutoffs(dates))
    return out.select("cutoff", *SERIES_KEY, "scale", "values", "observed")


def with_holiday_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``h_all``: every calendar holiday date, one scalar array for all rows."""
    return df.withColumn("h_all", holiday_arrays(calendar).select("h_all").scalar())


def holiday_weight_array(dates_col):
    """Per-week calendar weight: 5 on a listed holiday Friday, else 1 (needs ``h_all``)."""
    return F.transform(dates_col, lambda d: F.when(
        F.coalesce(F.array_contains(F.col("h_all"), d), F.lit(False)),
        F.lit(HOLIDAY_WEIGHT)).otherwise(F.lit(1.0)))


def windows_of(arr: DataFrame, calendar: DataFrame, input_len: int = INPUT_LEN,
               horizon: int = HORIZON, keep=("cutoff",)) -> DataFrame:
    """Explode series arrays into (e, x, y, w) training windows with any weight."""
    h = holiday_weight_array(F.col("dates"))
    o = bool_to_double(F.col("observed"))
    base = with_holiday_dates(arr, calendar).select(*keep, *SERIES_KEY, "values", o.alias("o"),
                                                    h.alias("h"))
    ex = base.select("*", F.explode(window_ends(F.size("values"), input_len, horizon)).alias("e"))
    x, y, w = window_slices(F.col("values"), F.col("o"), F.col("h"), F.col("e"), input_len, horizon)
    out = ex.select(*keep, *SERIES_KEY, F.col("e").cast("int").alias("e"),
                    x.alias("x"), y.alias("y"), w.alias("w"))
    return out.filter(F.exists("w", lambda v: v > 0))


def series_windows(arr: DataFrame, calendar: DataFrame, input_len: int = INPUT_LEN,
                   horizon: int = HORIZON) -> DataFrame:
    """The windows of ``windows_of`` without copying their overlaps.

    Per series: ``values``, ``weights`` (of each week as a target) and ``starts``,
    the 0-based weeks in which its windows with any weight start.
    """
    weights = F.zip_with(bool_to_double(F.col("observed")), holiday_weight_array(F.col("dates")), lambda o, h: o * h)
    # Every observed week has a weight.  Asking only for observed weeks keeps the
    # weights out of the filter, which would build them anew for each window.
    seen = lambda first, length: F.array_contains(F.slice("observed", first, length), True)
    n = F.size("observed")
    some = arr.filter(F.when(n >= input_len + horizon, seen(input_len + 1, n - input_len)).otherwise(False))
    ends = F.filter(window_ends(n, input_len, horizon), lambda e: seen(e + 1, horizon))
    return with_holiday_dates(some, calendar).select(*SERIES_KEY, "values", weights.alias("weights"),
                                                     F.transform(ends, lambda e: e - input_len).alias("starts"))


def training_windows(spark: SparkSession, data_dir: str,
                     dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """52-week inputs, 39-week targets and holiday-weighted masks per cutoff."""
    inp = Inputs(spark, data_dir, dates)
    arr = scaled_arrays(inp, default_cutoffs(dates))
    return windows_of(arr, inp.holiday_weeks)


def context_arrays(inp: Inputs, cutoffs, input_len: int = INPUT_LEN) -> DataFrame:
    """Per cutoff and series: scale and the last ``input_len`` scaled weeks."""
    hc = with_cutoffs(inp.history, cutoffs)
    scales = mean_abs_scale(hc, ("cutoff",))
    lo = F.date_sub(F.col("cutoff"), 7 * (input_len - 1))
    grid = long_grid(hc, scales, lo, F.col("cutoff"), group=("cutoff",))
    arr = series_arrays(grid, ("cutoff",))
    out = arr.join(scales, ["cutoff", *SERIES_KEY], "inner")
    return out.select("cutoff", *SERIES_KEY, "scale", F.col("cutoff").alias("last_date"),
                      scale_array(F.col("values"), F.col("scale")).alias("context"))


def forecast_context(spark: SparkSession, data_dir: str,
                     dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    return context_arrays(inp, default_cutoffs(dates))


def trend_season_split(spark: SparkSession, data_dir: str, kernels=KERNELS,
                       dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Centred moving-average trend and season of each series' last 52 weeks."""
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    scales = mean_abs_scale(h)
    end = F.lit(dates.history_end)
    grid = long_grid(h, scales, F.date_sub(end, 7 * (INPUT_LEN - 1)), end)
    arr = series_arrays(grid).join(scales, list(SERIES_KEY), "inner")
    x = arr.select(*SERIES_KEY, scale_array(F.col("values"), F.col("scale")).alias("x"))
    parts = []
    for k in kernels:
        padded = x.withColumn("_pad", edge_padded(F.col("x"), k))
        t = moving_average_trend(F.col("_pad"), F.size("x"), k)
        parts.append(padded.select(F.lit(k).alias("kernel"), *SERIES_KEY, t.alias("trend"), "x"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kernel", *SERIES_KEY, "trend",
                      F.zip_with("x", "trend", lambda a, b: a - b).alias("season"))


def last_weeks_grid(inp: Inputs, n: int) -> DataFrame:
    """Per series of the history: its last ``n`` grid weeks, unscaled, in long form."""
    h = inp.history
    _, hi = history_bounds(inp.usable)
    series = h.select(*SERIES_KEY).distinct()
    return long_grid(h, series, F.date_sub(hi, 7 * (n - 1)), hi)


def robust_window_scaling(spark: SparkSession, data_dir: str, n: int = 104,
                          dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Each series' last ``n`` weeks centred on their median, divided by their MAD."""
    inp = Inputs(spark, data_dir, dates)
    return robust_scaled(last_weeks_grid(inp, n))


def window_patches(spark: SparkSession, data_dir: str, n: int = 104, patch_len: int = 8,
                   stride: int = 4, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """The robust-scaled context cut into overlapping patches (patch-attention tokens)."""
    inp = Inputs(spark, data_dir, dates)
    z = robust_scaled(last_weeks_grid(inp, n)).select(*SERIES_KEY, "z")
    p = patches(F.col("z"), patch_len, stride)
    return z.select(*SERIES_KEY, p.alias("patches"), F.size(p).cast("int").alias("n_patches"))


def grid_values(inp: Inputs, cutoff: dt.date) -> DataFrame:
    """Per series with history up to ``cutoff``: unscaled ``values`` for every
    Friday from the series' own first week to the cutoff, 0 where a week is
    absent.  Starting at the series' first week keeps weeks before a series
    existed out of its windows."""
    hc = inp.history.filter(F.col("Date") <= F.lit(cutoff))
    first = hc.groupBy(*SERIES_KEY).agg(F.min("Date").alias("first"))
    weeks = first.select(*SERIES_KEY, F.posexplode(
        F.sequence(F.col("first"), F.lit(cutoff), week_step())).alias("week_index", "Date"))
    cells = hc.select(*SERIES_KEY, "Date", F.col("Weekly_Sales").alias("y"))
    grid = weeks.join(cells, [*SERIES_KEY, "Date"], "left").select(
        *SERIES_KEY, F.col("week_index").cast("int").alias("week_index"), "Date",
        F.coalesce("y", F.lit(0.0)).alias("y"), F.col("y").isNotNull().alias("observed"))
    return series_arrays(grid).select(*SERIES_KEY, "values")


# With fewer real weeks than this, a spread may come out far too small by chance.
SHORT_WEEKS = 13
LEAST_SHARE = 0.1


def guarded_spread(df: DataFrame, values: str, short_weeks: int) -> DataFrame:
    """``df`` with a spread of at least a tenth of the center's size where ``values`` is short."""
    least = F.when(F.size(values) < short_weeks, F.abs("center") * LEAST_SHARE).otherwise(0.0)
    return df.withColumn("spread", F.greatest("spread", least))


def patch_windows(values: DataFrame, input_len: int = 104, horizon: int = HORIZON,
                  min_weeks: int = 1, short_weeks: int = SHORT_WEEKS) -> DataFrame:
    """Training windows of the patch-attention network, one per series and end week.

    A window ending at week e (1-based, e >= ``min_weeks``) takes up to
    ``input_len`` weeks before and including e as input, zero-padded in front
    when the series is shorter, and the ``horizon`` weeks after e as target.
    Input and target are centred on the median of the real input weeks and
    divided by their median absolute deviation, which ``guarded_spread`` keeps
    usable over few weeks.  Every target week counts equally (w = 1): plain MAE.
    """
    n = F.size("values")
    ends = F.when(n - horizon >= min_weeks, F.sequence(F.lit(min_weeks), n - horizon)).otherwise(
        F.array().cast("array<int>"))
    ex = values.select(*SERIES_KEY, "values", F.explode(ends).alias("e"))
    m = F.least(F.col("e"), F.lit(input_len))
    ex = with_robust_stats(ex.withColumn("_x", F.slice("values", F.col("e") - m + 1, m)), "_x")
    ex = guarded_spread(ex, "_x", short_weeks)
    return ex.select(*SERIES_KEY, F.col("e").cast("int").alias("e"),
                     left_padded(robust_array(F.col("_x")), input_len).alias("x"),
                     robust_array(F.slice("values", F.col("e") + 1, horizon)).alias("y"),
                     F.array_repeat(F.lit(1.0), horizon).alias("w"), "center", "spread")


def patch_contexts(values: DataFrame, input_len: int = 104,
                   short_weeks: int = SHORT_WEEKS) -> DataFrame:
    """Per series: the robust-scaled last ``input_len`` weeks (zero-padded in front),
    with the ``center`` and ``scale`` that turn forecasts back into sales."""
    n = F.size("values")
    m = F.least(n, F.lit(input_len))
    ex = with_robust_stats(values.withColumn("_x", F.slice("values", n - m + 1, m)), "_x")
    ex = guarded_spread(ex, "_x", short_weeks)
    return ex.select(*SERIES_KEY, "center", F.col("spread").alias("scale"),
                     left_padded(robust_array(F.col("_x")), input_len).alias("context"))


def window_seasonal_naive_loss(spark: SparkSession, data_dir: str,
                               input_len: int = INPUT_LEN, horizon: int = HORIZON,
                               dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Masked holiday-weighted window loss of repeating the value 52 weeks back."""
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    lo, hi = history_bounds(inp.usable)
    scales = mean_abs_scale(h)
    grid = long_grid(h, scales, lo, hi)
    arr = series_arrays(grid).join(scales, list(SERIES_KEY), "inner").withColumn(
        "values", scale_array(F.col("values"), F.col("scale")))
    hw = holiday_weight_array(F.col("dates"))
    base = with_holiday_dates(arr, inp.holiday_weeks).select(
        *SERIES_KEY, "values", bool_to_double(F.col("observed")).alias("o"), hw.alias("h"))
    ex = base.select("*", F.explode(window_ends(F.size("values"), input_len, horizon)).alias("e"))
    _, y, w = window_slices(F.col("values"), F.col("o"), F.col("h"), F.col("e"), input_len, horizon)
    p = F.slice(F.col("values"), F.col("e") - input_len + 1, horizon)
    err = F.zip_with(F.zip_with(y, p, lambda a, b: F.abs(a - b)), w, lambda a, b: a * b)
    out = ex.select(*SERIES_KEY, F.col("e").cast("int").alias("e"), w.alias("w"), err.alias("err"))
    out = out.filter(F.exists("w", lambda v: v > 0))
    ws = array_sum(F.col("w"))
    return out.select(*SERIES_KEY, "e",
                      (array_sum(F.col("err")) / F.greatest(ws, F.lit(1.0))).alias("loss"),
                      ws.alias("weight_sum"))


def repeat_last_year_forecast(h: DataFrame, last, horizon: int = HORIZON) -> DataFrame:
    """Per series of ``h``: ``fc`` array, step k the value at last + 7(k+1) - 364 days."""
    first = F.date_sub(last, 364 - 7)
    k = F.floor(F.datediff("Date", first) / 7).cast("int")
    entries = (h.filter((F.col("Date") >= first) & (F.col("Date") <= F.date_add(first, 7 * (horizon - 1))))
               .select(*SERIES_KEY, F.struct(k.alias("k"), F.col("Weekly_Sales").alias("v")).alias("e"))
               .groupBy(*SERIES_KEY).agg(F.collect_list("e").alias("entries")))
    series = h.select(*SERIES_KEY).distinct()
    out = series.join(entries, list(SERIES_KEY), "left")
    ent = F.coalesce(F.col("entries"), F.array().cast("array<struct<k:int,v:double>>"))
    return out.select(*SERIES_KEY, dense_from_entries(ent, horizon).alias("fc"))


def answer_by_step(cells: DataFrame, fc: DataFrame, last, horizon: int = HORIZON) -> DataFrame:
    """Requested cells answered from per-series forecast arrays by horizon step."""
    step = (F.floor(F.datediff("Date", last) / 7) - 1).cast("int")
    out = cells.join(fc.withColumn("_known", F.lit(True)), list(SERIES_KEY), "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    ok = known & (F.col("step") >= 0) & (F.col("step") < horizon)
    return (out.withColumn("step", step)
            .select(*CELL_KEY, "step", known.alias("known"),
                    F.when(ok, F.try_element_at("fc", F.col("step") + 1)).otherwise(F.lit(0.0))
                    .alias("yhat")))


def grid_seasonal_naive_forecast(spark: SparkSession, data_dir: str,
                                 dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    _, last = history_bounds(inp.usable)
    fc = repeat_last_year_forecast(h, last)
    return answer_by_step(scoring_cells(inp), fc, last)

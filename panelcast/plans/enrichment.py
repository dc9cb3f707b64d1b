"""Per-cell enrichment jobs over the requested scoring cells, and fitted state.

These are the pieces of feature building, one job each: store attributes,
cleaned covariates, the seasonal lag, identifiers, per-series statistics,
level means and the cold-start fallback.

Scoring cells are hash-partitioned on (Store, Dept) once, the same
partitioning the clean history has, so the lag and statistics joins need no
further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ids import dept_of, series_id, store_of, submission_id
from ..operators.covariates import clean_covariates, coded_stores, with_covariates
from ..operators.lag import with_seasonal_lag
from ..operators.statistics import (LEVELS, level_means as level_means_of, presence_level,
                                    series_statistics as series_statistics_of, series_sums,
                                    with_fallback)
from ..sources.sinks import materialize
from ..spec import CELL_KEY, DEFAULT_DATES, SERIES_KEY, BacktestDates
from .common import Inputs


def scoring_cells(inp: Inputs) -> DataFrame:
    """Distinct requested (Store, Dept, Date), partitioned by (Store, Dept)."""
    return inp.score_rows.select(*CELL_KEY).distinct().repartition(*SERIES_KEY)


def requested_cells(score_rows: DataFrame) -> DataFrame:
    """One row per requested cell with ``n_requested`` (its repeats) and IsHoliday.

    Repeats are counted map-side before anything shuffles, so a cell requested
    very many times costs one row; the result is partitioned by (Store, Dept)
    like the clean history.
    """
    cells = score_rows.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("n_requested"),
                                             F.bool_or("IsHoliday").alias("IsHoliday"))
    return cells.repartition(*SERIES_KEY)


def back_to_rows(score_rows: DataFrame, per_cell: DataFrame) -> DataFrame:
    """Every requested row (repeats included) with its cell's columns.

    The cells are stored first: adaptive execution splits a cell requested very
    often only if no aggregation stands between the shuffle and the join.
    """
    cols = [c for c in per_cell.columns if c not in (*CELL_KEY, "IsHoliday", "n_requested")]
    cells = materialize(per_cell.select(*CELL_KEY, *cols), "requested_cells")
    return score_rows.join(cells, list(CELL_KEY), "left")


def store_enrichment(spark: SparkSession, data_dir: str,
                     dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    out = scoring_cells(inp).join(coded_stores(inp.store_info), "Store", "left")
    return out.select(*CELL_KEY, "Type_code", "Size")


def covariate_enrichment(spark: SparkSession, data_dir: str,
                         dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    out = with_covariates(scoring_cells(inp), clean_covariates(inp.store_weeks))
    return out.select(*CELL_KEY, "Temperature", "Fuel_Price", "MarkDown1", "MarkDown2",
                      "MarkDown3", "MarkDown4", "MarkDown5", "md_total", "has_markdown",
                      "CPI", "Unemployment")


def seasonal_lag(spark: SparkSession, data_dir: str,
                 dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    out = with_seasonal_lag(scoring_cells(inp), inp.history)
    return out.select(*CELL_KEY, "lag_52", F.col("lag_52").isNull().cast("int").alias("lag_52_missing"))


def submission_ids(spark: SparkSession, data_dir: str,
                   dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    cells = inp.score_rows.select(*CELL_KEY).distinct()
    out = cells.select(*CELL_KEY, submission_id().alias("Id"), series_id().alias("unique_id"))
    return out.select(*CELL_KEY, "Id", "unique_id", store_of("unique_id").alias("store_back"),
                      dept_of("unique_id").alias("dept_back"))


def series_statistics(spark: SparkSession, data_dir: str,
                      dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    return series_statistics_of(inp.history).select(
        "Store", "Dept", "n_rows", "series_mean", "series_std", "series_median",
        "series_holiday_mean")


def level_means(spark: SparkSession, data_dir: str,
                dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return level_means_of(Inputs(spark, data_dir, dates).history)


def impute_statistics(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Series statistics and lag for ``rows`` with the cold-start fallback.

    A series without history takes the department, else store, else overall
    mean for its mean, median and holiday mean, and deviation 0; a known series
    without holiday rows also takes that fallback for its holiday mean.  The
    lag falls back to the (filled) series mean.
    """
    stats = series_statistics_of(history).drop("n_rows")
    out = with_seasonal_lag(rows, history)
    out = out.join(stats, list(SERIES_KEY), "left")
    out = with_fallback(out, series_sums(history))
    new = F.col("series_mean").isNull()
    return (out.withColumn("fallback_level", F.when(new, F.col("fallback_source"))
                           .otherwise(F.lit("own")))
            .withColumn("is_new_series", new.cast("int"))
            .withColumn("series_mean", F.coalesce("series_mean", "fallback"))
            .withColumn("series_median", F.coalesce("series_median", "fallback"))
            .withColumn("series_std", F.coalesce("series_std", F.lit(0.0)))
            .withColumn("series_holiday_mean", F.coalesce("series_holiday_mean", "fallback"))
            .withColumn("lag_52_missing", F.col("lag_52").isNull().cast("int"))
            .withColumn("lag_52", F.coalesce("lag_52", "series_mean"))
            .drop("fallback", "fallback_source"))


def imputed_series_statistics(spark: SparkSession, data_dir: str,
                              dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    out = impute_statistics(scoring_cells(inp), inp.history)
    return out.select(*CELL_KEY, "series_mean", "series_std", "series_median",
                      "series_holiday_mean", "is_new_series", "lag_52", "lag_52_missing",
                      "fallback_level")


def cold_start_series(spark: SparkSession, data_dir: str,
                      dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Requested series without history, the level standing in for them."""
    inp = Inputs(spark, data_dir, dates)
    requested = inp.score_rows.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    out = presence_level(requested, inp.cells).filter(F.col("level") != "own")
    return out.select("Store", "Dept", "n_rows", F.col("level").alias("fallback_level"),
                      "store_known")


def fallback_level_counts(spark: SparkSession, data_dir: str,
                          dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Scoring rows per fallback level (all four levels, possibly 0) and share."""
    inp = Inputs(spark, data_dir, dates)
    requested = inp.score_rows.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("n"))
    per = (presence_level(requested, inp.cells)
           .groupBy("level").agg(F.sum("n").alias("n_rows")))
    levels = spark.createDataFrame([(lv,) for lv in LEVELS], "level string")
    out = F.broadcast(levels).join(per, "level", "left").select(
        "level", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return out.withColumn("share", F.try_divide(F.col("n_rows"), total.cast("double")))

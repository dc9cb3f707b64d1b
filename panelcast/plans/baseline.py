"""Backtests of the seasonal-naive baseline.

The baseline predicts a row by the same series' value 364 days earlier, with
series, department, store and overall means as fallbacks.  These jobs score
it on the year-back split (overall, per store, worst series) and on the
expanding folds, and report how much of the error weight falls on holidays
and how often a real lag value exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ..functions.calendar import holiday_weight
from ..operators.lag import shifted, with_seasonal_lag
from ..operators.metrics import wmae, wmae_expr
from ..operators.naive import seasonal_naive
from ..operators import splits
from ..operators.splits import dev_train, dev_valid, fold_table
from ..sources.sinks import append_run_results, materialize, metric_records
from ..spec import CELL_KEY, DEFAULT_DATES, BacktestDates
from .common import Inputs
from .enrichment import requested_cells

MODEL = "seasonal_naive"
PARAMS = {"lag_days": 364, "fallback": "series,dept,store,global", "holiday_weight": 5.0}


def year_back_split(spark: SparkSession, data_dir: str,
                    dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Clean history rows with role 'train' (to the cutoff) or 'valid' (39 weeks after)."""
    h = Inputs(spark, data_dir, dates).history
    return splits.year_back_split(h, dates).select(*CELL_KEY, "Weekly_Sales", "IsHoliday", "role")


def expanding_folds(spark: SparkSession, data_dir: str,
                    dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """(fold, Store, Dept, Date, role) for the three expanding folds."""
    h = Inputs(spark, data_dir, dates).history
    return splits.expanding_folds(h, dates).select("fold", *CELL_KEY, "role")


def year_back_predictions(inp: Inputs) -> DataFrame:
    """Validation rows with y, w and the baseline's prediction p."""
    h = inp.history
    fitted = dev_train(h, inp.dates)
    rows = dev_valid(h, inp.dates).select(*CELL_KEY, F.col("Weekly_Sales").alias("y"),
                                          "IsHoliday")
    return seasonal_naive(rows, fitted).withColumn("w", holiday_weight("IsHoliday"))


def seasonal_naive_year_back(spark: SparkSession, data_dir: str,
                             dates: BacktestDates = DEFAULT_DATES, inp: Inputs | None = None) -> DataFrame:
    """Year-back WMAE of the baseline: n_valid, wmae, real_lag_share.

    The one-row score is written, then appended to the run-results table.
    ``inp`` are the opened tables, if the caller has them.
    """
    pred = year_back_predictions(inp or Inputs(spark, data_dir, dates))
    score = pred.agg(
        F.count(F.lit(1)).alias("n_valid"),
        wmae_expr("y", "p", "w").alias("wmae"),
        F.try_divide(F.count_if("from_lag"), F.count(F.lit(1)).cast("double")).alias("real_lag_share"),
    )
    score = materialize(score, "seasonal_naive_year_back")
    append_run_results(metric_records(score, MODEL, "year_back", "default", PARAMS),
                       data_set=data_dir)
    return score


def seasonal_naive_wmae_by_store(spark: SparkSession, data_dir: str,
                                 dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Year-back WMAE of the baseline per store: Store, n_valid, wmae."""
    pred = year_back_predictions(Inputs(spark, data_dir, dates))
    return wmae(pred, "y", "p", "w", by=("Store",)).select("Store", "n_valid", "wmae")


def series_error_top_k(spark: SparkSession, data_dir: str, k: int = 20,
                       dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """The ``k`` series with the largest year-back WMAE, ranked 1..k."""
    pred = year_back_predictions(Inputs(spark, data_dir, dates))
    per = wmae(pred, "y", "p", "w", by=("Store", "Dept"))
    top = per.orderBy(F.desc("wmae"), "Store", "Dept").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("wmae"), "Store", "Dept"))
    return top.select(rank.cast("int").alias("rank"), "Store", "Dept", "n_valid", "wmae")


def fold_predictions(inp: Inputs) -> DataFrame:
    """Per fold: validation rows with y, w and the baseline fitted before the block."""
    rows = splits.expanding_folds(inp.history, inp.dates)
    fitted = rows.filter(F.col("role") == "train").drop("role", "valid_start", "valid_end")
    valid = rows.filter(F.col("role") == "valid").select(
        "fold", *CELL_KEY, F.col("Weekly_Sales").alias("y"), "IsHoliday")
    return (seasonal_naive(valid, fitted, group=("fold",))
            .withColumn("w", holiday_weight("IsHoliday")))


def seasonal_naive_fold_wmae(spark: SparkSession, data_dir: str,
                             dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Baseline WMAE per expanding fold and their unweighted mean."""
    inp = Inputs(spark, data_dir, dates)
    per = wmae(fold_predictions(inp), "y", "p", "w", by=("fold",))
    folds = F.broadcast(fold_table(spark, dates))
    out = folds.join(per, "fold", "left").select(
        "fold", "valid_start", "valid_end",
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"), "wmae")
    return out.withColumn("mean_wmae", F.avg("wmae").over(Window.partitionBy()))


def forecast_table_lookup(spark: SparkSession, data_dir: str,
                          dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Validation rows joined to a forecast table (history moved 364 days on).

    A row the table lacks is predicted 0, as series-model scoring does.
    """
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    table = shifted(dev_train(h, dates), name="yhat")
    rows = dev_valid(h, dates).select(*CELL_KEY, F.col("Weekly_Sales").alias("y"),
                                      holiday_weight("IsHoliday").alias("w"))
    out = rows.join(table, list(CELL_KEY), "left")
    return out.select(*CELL_KEY, "y", "w", F.coalesce("yhat", F.lit(0.0)).alias("yhat"),
                      F.col("yhat").isNotNull().alias("found"))


def coverage_diagnostics(spark: SparkSession, data_dir: str,
                         dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Holiday share of error weight and real-lag share, validation and scoring."""
    inp = Inputs(spark, data_dir, dates)
    h = inp.history

    def summary(rows: DataFrame, fitted: DataFrame, scope: str) -> DataFrame:
        r = with_seasonal_lag(rows, fitted).withColumn("w", holiday_weight("IsHoliday"))
        n = F.col("n_requested")
        return r.agg(
            F.lit(scope).alias("scope"),
            F.sum(n).cast("bigint").alias("n_rows"),
            F.try_divide(F.sum(F.when(F.col("IsHoliday"), F.col("w") * n).otherwise(0.0)),
                         F.sum(F.col("w") * n)).alias("holiday_weight_share"),
            F.try_divide(F.sum(F.when(F.col("lag_52").isNotNull(), n).otherwise(0)),
                         F.sum(n).cast("double")).alias("real_lag_share"))

    valid = dev_valid(h, dates).select(*CELL_KEY, "IsHoliday", F.lit(1).alias("n_requested"))
    scoring = requested_cells(inp.score_rows)
    return summary(valid, dev_train(h, dates), "valid").unionByName(
        summary(scoring, h, "scoring"))

"""Feature-matrix jobs: training features from history, scoring features from saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.features import (LAGS, fit_feature_state, load_feature_state, save_feature_state,
                               transform)
from ..session import new_run_dir
from ..sources.sinks import write_table
from ..spec import CELL_KEY, DEFAULT_DATES, BacktestDates
from .common import Inputs
from .enrichment import back_to_rows, requested_cells


def feature_state(inp: Inputs, history: DataFrame) -> dict[str, DataFrame]:
    return fit_feature_state(history, inp.store_weeks, inp.store_info, inp.holiday_weeks)


def build_training_features(spark: SparkSession, data_dir: str,
                            dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Every clean history row as the 34 features, with its label Weekly_Sales.

    The state is fitted on the same history, so a row's series statistics
    include its own label (as in the backtests, which refit per split).
    """
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    return transform(h, feature_state(inp, h), dates.origin, keep=("Weekly_Sales",))


def scoring_matrix(inp: Inputs, state: dict[str, DataFrame], lags: tuple = LAGS, markdowns: bool = True) -> DataFrame:
    """Every requested row, repeats included, with its features and ``scale``."""
    cells = transform(requested_cells(inp.score_rows), state, inp.dates.origin, lags=lags, markdowns=markdowns)
    # The holiday mark is the row's own; all else belongs to the cell.
    rows = inp.score_rows.select(*CELL_KEY, F.col("IsHoliday").cast("int").cast("double").alias("IsHoliday"))
    return back_to_rows(rows, cells).select(cells.columns)


def build_scoring_features(spark: SparkSession, data_dir: str,
                           dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Every requested row as the 34 features, from feature state saved and reloaded."""
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "build_scoring_features")
    inp.store_history(run, partition=False)
    save_feature_state(feature_state(inp, inp.history), f"{run}/feature_state")
    state = load_feature_state(spark, f"{run}/feature_state")
    return scoring_matrix(inp, state)


SEASONAL_LAGS = (52, 104)


def multi_lag_features(spark: SparkSession, data_dir: str,
                       dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Requested rows with two seasonal lags and no markdown columns, for chains without promotions.

    The whole matrix (25 features and two columns a lag) is written; the keys and
    the lags are returned.
    """
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "multi_lag_features")
    matrix = scoring_matrix(inp, feature_state(inp, inp.history), SEASONAL_LAGS, markdowns=False)
    write_table(matrix.drop("scale"), f"{run}/features")
    lags = [c for k in SEASONAL_LAGS for c in (F.col(f"lag_{k}"), F.col(f"lag_{k}_missing").cast("int"))]
    return spark.read.parquet(f"{run}/features").select(*CELL_KEY, *lags)

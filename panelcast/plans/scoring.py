"""Batch scoring of the seasonal-naive baseline and its summaries.

The scoring job fits the baseline on all clean history, saves the fitted
state as tables, reloads it, scores every requested row (repeats included),
checks the result and writes the submission CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import submission_id
from ..operators.naive import STATE_TABLES, fit_naive_state, score_naive, seasonal_naive
from ..session import new_run_dir
from ..sources.sinks import write_submission, write_table
from ..spec import DEFAULT_DATES, BacktestDates
from .common import Inputs
from .enrichment import back_to_rows, requested_cells


class ScoringCheckError(RuntimeError):
    """Scoring lost, duplicated or left unanswered a requested row."""


def save_state(state: dict[str, DataFrame], path: str) -> str:
    for name, df in state.items():
        write_table(df, f"{path}/{name}")
    return path


def load_state(spark: SparkSession, path: str, names=STATE_TABLES) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{path}/{name}") for name in names}


def check_scoring(requested: DataFrame, pred: DataFrame, value: str = "Weekly_Sales") -> None:
    """One prediction per requested row, none NULL or NaN, every date answered."""
    n_in = requested.count()
    stats = pred.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(value).isNull() | F.isnan(value)).alias("bad")).first()
    if stats["n"] != n_in:
        raise ScoringCheckError(f"{stats['n']} predictions for {n_in} requested rows")
    if stats["bad"]:
        raise ScoringCheckError(f"{stats['bad']} requested rows have no prediction")
    missing = requested.select("Date").subtract(pred.select("Date")).limit(1).count()
    if missing:
        raise ScoringCheckError("some requested dates got no prediction")


def finish_submission(spark: SparkSession, requested: DataFrame, scored: DataFrame,
                      run: str, value: str = "p") -> DataFrame:
    """Write scored rows, check them, write the CSV; return (Id, Weekly_Sales)."""
    out = scored.select("Store", "Dept", "Date", submission_id().alias("Id"),
                        F.col(value).alias("Weekly_Sales"))
    write_table(out, f"{run}/predictions")
    pred = spark.read.parquet(f"{run}/predictions")
    check_scoring(requested, pred)
    write_submission(pred, f"{run}/submission")
    return pred.select("Id", "Weekly_Sales")


def seasonal_naive_submission(spark: SparkSession, data_dir: str,
                              dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "seasonal_naive_submission")
    save_state(fit_naive_state(inp.history), f"{run}/state")
    state = load_state(spark, f"{run}/state")
    requested = inp.score_rows
    scored = score_naive(requested_cells(requested), state)
    return finish_submission(spark, requested, back_to_rows(requested, scored), run)


def scoring_predictions(inp: Inputs) -> DataFrame:
    """Every requested cell with ``n_requested`` (its repeats) and the prediction p."""
    return seasonal_naive(requested_cells(inp.score_rows), inp.history)


def history_forecast_totals(spark: SparkSession, data_dir: str,
                            dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Weekly totals in millions: 'history' from clean history, 'forecast' from p."""
    inp = Inputs(spark, data_dir, dates)
    hist = inp.history.groupBy("Date").agg(
        (F.sum("Weekly_Sales") / 1e6).alias("total_millions"), F.count(F.lit(1)).alias("n_rows"))
    fc = scoring_predictions(inp).groupBy("Date").agg(
        (F.sum(F.col("p") * F.col("n_requested")) / 1e6).alias("total_millions"),
        F.sum("n_requested").cast("bigint").alias("n_rows"))
    return (hist.select(F.lit("history").alias("kind"), "Date", "total_millions", "n_rows")
            .unionByName(fc.select(F.lit("forecast").alias("kind"), "Date", "total_millions",
                                   "n_rows")))


def prediction_summary(spark: SparkSession, data_dir: str,
                       dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    pred = scoring_predictions(Inputs(spark, data_dir, dates))
    n = F.col("n_requested")
    return pred.agg(F.sum(n).cast("bigint").alias("n_rows"), F.min("p").alias("min_pred"),
                    F.try_divide(F.sum(F.col("p") * n), F.sum(n).cast("double")).alias("mean_pred"),
                    F.max("p").alias("max_pred"),
                    F.try_divide(F.sum(F.when(F.col("p") < 0, n).otherwise(0)),
                                 F.sum(n).cast("double")).alias("negative_share"))

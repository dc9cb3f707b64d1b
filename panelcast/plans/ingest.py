"""Ingest jobs: the clean history, the scoring frame and the covariate side table.

Each job reads its input with a declared schema, writes its tables into a
fresh run folder and returns the written table, so later steps read the
stored result instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import is_friday, lit_date
from ..operators.covariates import store_side_table
from ..session import new_run_dir
from ..sources.history import clean_history, histories_as_of, normalise_sales, quarantine
from ..sources.sinks import write_table
from ..sources.tables import Tables
from ..spec import CELL_KEY, DEFAULT_DATES, BacktestDates
from .common import Inputs
from .enrichment import back_to_rows

HISTORY_COLS = ("Store", "Dept", "Date", "Weekly_Sales", "IsHoliday", "loaded_at")


def ingest_sales_history(spark: SparkSession, data_dir: str,
                         dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Write the clean history and the quarantine; return the clean history.

    The clean table is sorted by series and date within each file, so
    Parquet statistics let readers skip row groups by Store and Date.
    """
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "ingest_sales_history")
    write_table(quarantine(inp.raw_sales), f"{run}/quarantine")
    h = clean_history(inp.raw_sales).select(*HISTORY_COLS)
    write_table(h.sortWithinPartitions(*CELL_KEY), f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def scoring_status(dates: BacktestDates = DEFAULT_DATES):
    d = F.col("Date")
    return (F.when(~is_friday(d), F.lit("not_friday"))
            .when((d < lit_date(dates.score_start)) | (d > lit_date(dates.score_end)),
                  F.lit("beyond_horizon"))
            .otherwise(F.lit("ok")))


def scoring_frame(score_rows: DataFrame, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Every requested row with ``status`` and ``dup_count``; none dropped.

    Repeats are counted per cell and joined back to the rows.
    """
    counts = score_rows.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("dup_count"))
    return (back_to_rows(score_rows, counts)
            .select("Store", "Dept", "Date", "IsHoliday",
                    scoring_status(dates).alias("status"), "dup_count"))


def ingest_scoring_rows(spark: SparkSession, data_dir: str,
                        dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Write the scoring frame and a status report; return the scoring frame."""
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "ingest_scoring_rows")
    write_table(scoring_frame(inp.score_rows, dates), f"{run}/scoring_frame")
    frame = spark.read.parquet(f"{run}/scoring_frame")
    report = frame.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dup_count") > 1).alias("n_rows_repeated_key"))
    write_table(report, f"{run}/report")
    return frame


def prepare_store_covariates(spark: SparkSession, data_dir: str,
                             dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Write the cleaned covariate side table; return it."""
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "prepare_store_covariates")
    side = store_side_table(inp.store_weeks, inp.store_info)
    write_table(side, f"{run}/side")
    return spark.read.parquet(f"{run}/side")


def point_in_time_training_sets(spark: SparkSession, data_dir: str,
                                dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """What each backtest may train on: the clean history as delivered when its validation began.

    A backtest on today's history also sees corrections that came later.  These
    sets leave them out, so a later delivery never changes an old result.
    """
    return histories_as_of(Inputs(spark, data_dir, dates).raw_sales, dates.valid_starts())


CSV_TABLES = ("weekly_sales", "score_rows", "store_weeks", "store_info")


def import_csv_dataset(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the four plain CSV files of a data set into typed tables; return the history.

    All files are opened and their columns checked before anything is written.
    Rows are taken as they are: cleaning is left to the ingest jobs.  The history
    has no delivery times.
    """
    source = Tables(spark, csv_dir, "csv")
    tables = {name: source.read(name) for name in CSV_TABLES}
    run = new_run_dir(spark, "import_csv_dataset")
    for name, rows in tables.items():
        write_table(normalise_sales(rows) if name == "weekly_sales" else rows, f"{run}/{name}.parquet")
    return spark.read.parquet(f"{run}/weekly_sales.parquet").drop("loaded_at")

"""Store-level jobs: weekly store totals, department shares and allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hierarchy as hz
from ..spec import CELL_KEY, DEFAULT_DATES, BacktestDates
from .common import Inputs
from .enrichment import scoring_cells


def store_weekly_totals(spark: SparkSession, data_dir: str,
                        dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return hz.store_weekly_totals(Inputs(spark, data_dir, dates).history)


def department_shares(spark: SparkSession, data_dir: str,
                      dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return hz.department_shares(Inputs(spark, data_dir, dates).history)


def top_down_allocation(spark: SparkSession, data_dir: str,
                        dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Allocate a stand-in store forecast (last year's store total) by shares."""
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    totals = hz.store_weekly_totals(h)
    store_fc = totals.select("Store", F.date_add("Date", 364).alias("Date"),
                             F.col("total").alias("store_pred"))
    out = hz.allocate(scoring_cells(inp), store_fc, hz.department_shares(h))
    return out.select(*CELL_KEY, "store_pred", "share", "yhat")

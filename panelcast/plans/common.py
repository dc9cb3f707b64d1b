"""Shared inputs of the jobs in ``plans``.

Each job is a function ``job(spark, data_dir, ...) -> DataFrame`` reading the
panel's tables from ``data_dir``.  ``Inputs`` opens them and derives the clean
history once per job.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import apply_panel_conf, ship_package
from ..sources.history import clean_history, usable_cells, usable_rows
from ..sources.sinks import materialize
from ..sources.tables import Tables
from ..spec import DEFAULT_DATES, BacktestDates


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str,
                 dates: BacktestDates = DEFAULT_DATES, fmt: str = "parquet"):
        apply_panel_conf(spark)
        ship_package(spark)
        self.spark = spark
        self.tables = Tables(spark, data_dir, fmt)
        self.dates = dates

    @cached_property
    def raw_sales(self) -> DataFrame:
        return self.tables.weekly_sales()

    @cached_property
    def history(self) -> DataFrame:
        """Clean history H, partitioned by (Store, Dept)."""
        return clean_history(self.raw_sales)

    def store_history(self, run: str, partition: bool = True) -> None:
        """Write the clean history into the folder of a run, for jobs that read it many times.

        Rows of a series lie together unless ``partition`` is off, which saves a shuffle.
        """
        history = clean_history(self.raw_sales, partition).drop("loaded_at")
        self.history = materialize(history, "history", "history", run)

    @classmethod
    def with_stored_history(cls, spark: SparkSession, data_dir: str, dates: BacktestDates, run: str) -> Inputs:
        inp = cls(spark, data_dir, dates)
        inp.store_history(run)
        return inp

    @cached_property
    def usable(self) -> DataFrame:
        return usable_rows(self.raw_sales)

    @cached_property
    def last_week(self) -> dt.date:
        """The latest week of the history; the configured one if there is no history."""
        return self.usable.agg(F.max("Date")).first()[0] or self.dates.history_end

    @cached_property
    def cells(self) -> DataFrame:
        """Distinct usable (Store, Dept, Date) cells, without values."""
        return usable_cells(self.raw_sales)

    @cached_property
    def score_rows(self) -> DataFrame:
        return self.tables.score_rows()

    @cached_property
    def store_weeks(self) -> DataFrame:
        return self.tables.store_weeks()

    @cached_property
    def store_info(self) -> DataFrame:
        return self.tables.store_info()

    @cached_property
    def holiday_weeks(self) -> DataFrame:
        return self.tables.holiday_weeks()


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns, if there is one."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))

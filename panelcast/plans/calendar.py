"""Calendar jobs: per-week calendar features, holiday flags and distances.

They run over the distinct dates that the history or the scoring rows
mention (any weekday).  The distinct step is an aggregation combined
map-side, so its shuffle carries at most one row per date and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.holidays import (HOLIDAY_NAMES, calendar_weight, holiday_flag, lead_windows,
                                  weeks_to_nearest, with_holiday_arrays)
from ..spec import DEFAULT_DATES, BacktestDates
from .common import Inputs


def mentioned_dates(inp: Inputs) -> DataFrame:
    return (inp.raw_sales.select("Date").unionByName(inp.score_rows.select("Date"))
            .distinct())


def calendar_features(spark: SparkSession, data_dir: str,
                      dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Date, ISO week, calendar year, week_sin/cos, trend index t, holiday weight."""
    inp = Inputs(spark, data_dir, dates)
    d = F.col("Date")
    rows = with_holiday_arrays(mentioned_dates(inp), inp.holiday_weeks)
    return rows.select(
        "Date", cal.iso_week(d).alias("week"), cal.calendar_year(d).alias("year"),
        cal.week_sin(d).alias("week_sin"), cal.week_cos(d).alias("week_cos"),
        cal.weeks_since(d, dates.origin).alias("t"),
        calendar_weight(d).alias("holiday_weight"))


def holiday_flags(spark: SparkSession, data_dir: str,
                  dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Date and one 0/1 flag per named holiday, plus is_any."""
    inp = Inputs(spark, data_dir, dates)
    d = F.col("Date")
    rows = with_holiday_arrays(mentioned_dates(inp), inp.holiday_weeks)
    flags = [holiday_flag(d, n).alias(f"is_{n}") for n in HOLIDAY_NAMES]
    out = rows.select("Date", *flags)
    return out.withColumn("is_any", F.greatest(*[F.col(f"is_{n}") for n in HOLIDAY_NAMES]))


def nearest_holiday_distance(spark: SparkSession, data_dir: str,
                             dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Date, signed weeks to the nearest Thanksgiving and Christmas, clipped to ±6."""
    inp = Inputs(spark, data_dir, dates)
    d = F.col("Date")
    rows = with_holiday_arrays(mentioned_dates(inp), inp.holiday_weeks)
    return rows.select("Date",
                       weeks_to_nearest(d, "Thanksgiving").alias("wk_to_thanksgiving"),
                       weeks_to_nearest(d, "Christmas").alias("wk_to_christmas"))


def holiday_lead_windows(spark: SparkSession, data_dir: str,
                         dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """holiday, holiday_date, offset 0..-lead_weeks and the lead-in Friday."""
    return lead_windows(Inputs(spark, data_dir, dates).holiday_weeks)

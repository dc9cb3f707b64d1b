"""Holiday calendar operators.

The calendar is a small input table (holiday, Date, lead_weeks).  It is
folded into one row of date arrays per holiday name and broadcast, so
holiday flags and nearest-holiday distances are per-row array expressions
with no shuffle of the rows they annotate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import HOLIDAY_WEIGHT

HOLIDAY_NAMES = ("SuperBowl", "LaborDay", "Thanksgiving", "Christmas")


def holiday_arrays(calendar: DataFrame, names=HOLIDAY_NAMES) -> DataFrame:
    """One row: ``h_<name>`` arrays of that holiday's dates and ``h_all``."""
    aggs = [F.array_sort(F.collect_set(F.when(F.col("holiday") == n, F.col("Date"))))
            .alias(f"h_{n}") for n in names]
    aggs.append(F.array_sort(F.collect_set("Date")).alias("h_all"))
    return calendar.agg(*aggs)


def with_holiday_arrays(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    return rows.crossJoin(F.broadcast(holiday_arrays(calendar)))


def drop_holiday_arrays(rows: DataFrame) -> DataFrame:
    return rows.drop(*[c for c in rows.columns if c.startswith("h_")])


def holiday_flag(date: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(F.col(f"h_{name}"), date), F.lit(False)).cast("int")


def calendar_weight(date: Column) -> Column:
    """5 on a calendar holiday week, else 1 (whatever the row's own flag says)."""
    return F.when(F.coalesce(F.array_contains(F.col("h_all"), date), F.lit(False)),
                  F.lit(HOLIDAY_WEIGHT)).otherwise(F.lit(1.0))


def weeks_to_nearest(date: Column, name: str, clip: int = 6) -> Column:
    """Signed weeks from the nearest listed ``name`` date, half-even rounded, clipped.

    Negative before the holiday; on a tie the earlier holiday wins.
    """
    hs = F.col(f"h_{name}")
    best = F.array_min(F.transform(
        hs, lambda h: F.struct(F.abs(F.datediff(date, h)).alias("a"), h.alias("h"),
                               F.datediff(date, h).alias("d"))))
    wk = F.bround(best["d"] / F.lit(7.0), 0)
    clipped = F.greatest(F.lit(-clip), F.least(F.lit(clip), wk.cast("int")))
    return F.when(date.isNull() | (F.size(hs) == 0), F.lit(None).cast("int")).otherwise(clipped)


def lead_windows(calendar: DataFrame) -> DataFrame:
    """Weekly lead-in rows: for k in 0..lead_weeks, offset -k at Date - 7k."""
    k = F.explode(F.sequence(F.lit(0), F.greatest(F.col("lead_weeks"), F.lit(0)))).alias("k")
    return (calendar.select("holiday", F.col("Date").alias("holiday_date"), k)
            .select("holiday", "holiday_date", (-F.col("k")).cast("int").alias("offset"),
                    F.date_sub("holiday_date", F.col("k") * 7).alias("Date")))

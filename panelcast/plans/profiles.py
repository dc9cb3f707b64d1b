"""Data-quality and overview jobs run before modelling.

Weekly chain totals, the spread of series levels, markdown coverage, late
and repeated deliveries, off-grid dates, and checks that scoring will cover
every requested row.  Each is a single aggregation (combined map-side) over
the table it profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import is_friday, n_fridays, next_friday, utc_date
from ..operators.covariates import distinct_store_weeks
from ..sources.history import nan_to_null
from ..spec import CELL_KEY, DEFAULT_DATES, HORIZON, MARKDOWN_COLS, SERIES_KEY, BacktestDates
from .common import Inputs


def chain_weekly_totals(history: DataFrame) -> DataFrame:
    return history.groupBy("Date").agg(F.sum("Weekly_Sales").alias("total"),
                                       F.bool_or("IsHoliday").alias("holiday"),
                                       F.count(F.lit(1)).alias("n_rows"))


def weekly_totals(spark: SparkSession, data_dir: str,
                  dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return chain_weekly_totals(Inputs(spark, data_dir, dates).history)


def recent_weekly_totals(spark: SparkSession, data_dir: str, n: int = 60,
                         dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """The ``n`` latest history weeks with their chain total, in millions."""
    t = chain_weekly_totals(Inputs(spark, data_dir, dates).history)
    return (t.orderBy(F.desc("Date")).limit(n)
            .select("Date", (F.col("total") / 1e6).alias("total_millions")))


def scale_histogram(spark: SparkSession, data_dir: str, bins: int = 50,
                    dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Equal-width bins of log10(max(series mean, 1)); every bin present."""
    inp = Inputs(spark, data_dir, dates)
    v = (inp.history.groupBy(*SERIES_KEY)
         .agg(F.log10(F.greatest(F.avg("Weekly_Sales"), F.lit(1.0))).alias("v")))
    b = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = b.select("lo").scalar(), b.select("hi").scalar()
    d = (hi - lo) / F.lit(float(bins))

    def edge(k):
        return lo + (k - 1) * d

    raw = F.floor((F.col("v") - lo) / d).cast("int") + 1
    b0 = F.when(d > 0, F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).otherwise(F.lit(1))
    assigned = v.withColumn("b", b0)
    # Floating-point guard: make membership agree exactly with the bin edges.
    assigned = assigned.withColumn(
        "b", F.when((d > 0) & (F.col("b") > 1) & (F.col("v") < edge(F.col("b"))), F.col("b") - 1)
        .when((d > 0) & (F.col("b") < bins) & (F.col("v") >= edge(F.col("b") + 1)), F.col("b") + 1)
        .otherwise(F.col("b")))
    counts = assigned.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("b"))
    out = all_bins.join(counts, "b", "left")
    return out.select(F.col("b").alias("bin"), edge(F.col("b")).alias("bin_lo"),
                      (lo + F.col("b") * d).alias("bin_hi"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n_series"))


def has_markdown(df: DataFrame):
    return F.coalesce(*[F.col(c) for c in MARKDOWN_COLS]).isNotNull()


def markdown_coverage(spark: SparkSession, data_dir: str,
                      dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    sw = distinct_store_weeks(Inputs(spark, data_dir, dates).store_weeks)
    out = sw.groupBy("Date").agg(F.count(F.lit(1)).alias("n_stores"),
                                 F.count_if(has_markdown(sw)).alias("n_with_markdown"))
    return out.withColumn("share", F.col("n_with_markdown") / F.col("n_stores"))


def horizon_coverage_check(spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                           dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Requested dates that are not one of the ``horizon`` Fridays after history."""
    inp = Inputs(spark, data_dir, dates)
    last = inp.usable.agg(F.max("Date")).scalar()
    per = inp.score_rows.groupBy("Date").agg(F.count(F.lit(1)).alias("n_rows"))
    gap = F.datediff("Date", last)
    covered = (gap % 7 == 0) & (gap >= 7) & (gap <= 7 * horizon)
    return per.filter(~F.coalesce(covered, F.lit(False))).select("Date", "n_rows")


def scoring_cardinality_check(spark: SparkSession, data_dir: str,
                              dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    per = inp.score_rows.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("c"))
    out = per.agg(F.sum("c").alias("n_input"), F.count(F.lit(1)).alias("n_keys"),
                  F.count_if(F.col("c") >= 2).alias("n_repeated_keys"))
    return out.select(F.coalesce("n_input", F.lit(0)).cast("bigint").alias("n_input"),
                      "n_keys", "n_repeated_keys",
                      (F.coalesce("n_input", F.lit(0)) - F.col("n_keys")).cast("bigint")
                      .alias("n_extra_rows"))


def off_grid_rows(spark: SparkSession, data_dir: str,
                  dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    raw = Inputs(spark, data_dir, dates).raw_sales
    return raw.filter(~is_friday("Date")).select(
        "Store", "Dept", "Date", nan_to_null("Weekly_Sales").alias("Weekly_Sales"),
        "loaded_at", next_friday("Date").alias("friday"))


def duplicate_cells(spark: SparkSession, data_dir: str,
                    dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Cells delivered more than once; NULL and NaN each count as a value."""
    raw = Inputs(spark, data_dir, dates).raw_sales
    s = F.col("Weekly_Sales")
    out = raw.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct(s) + F.max(F.when(s.isNull(), 1).otherwise(0))).alias("n_values"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return (out.filter(F.col("n_rows") >= 2)
            .withColumn("n_values", F.col("n_values").cast("bigint")))


def late_arrival_profile(spark: SparkSession, data_dir: str, late_days: int = 7,
                         dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    raw = Inputs(spark, data_dir, dates).raw_sales
    delay = F.datediff(utc_date("loaded_at"), F.col("Date"))
    out = raw.select("Date", delay.alias("delay")).groupBy("Date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > late_days).alias("n_late"),
        F.max("delay").cast("int").alias("max_delay_days"))
    return out.withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def sales_quality_profile(spark: SparkSession, data_dir: str,
                          dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    series = h.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Weekly_Sales") < 0).alias("neg"),
        F.count_if("IsHoliday").alias("hol"))
    hp = series.agg(F.sum("n").alias("n_rows"), F.sum("neg").alias("n_negative"),
                    F.try_divide(F.sum("hol"), F.sum("n").cast("double")).alias("holiday_share"),
                    F.count(F.lit(1)).alias("n_series"))
    sw = distinct_store_weeks(inp.store_weeks)
    cov = sw.agg(F.try_divide(F.count_if(has_markdown(sw)),
                              F.count(F.lit(1)).cast("double")).alias("markdown_row_coverage"))
    return hp.select(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                     F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"),
                     "holiday_share", "n_series",
                     cov.select("markdown_row_coverage").scalar().alias("markdown_row_coverage"))


def date_extent(spark: SparkSession, data_dir: str,
                dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    inp = Inputs(spark, data_dir, dates)
    hb = inp.usable.agg(F.lit("history").alias("source"), F.min("Date").alias("min_date"),
                        F.max("Date").alias("max_date"))
    sb = inp.score_rows.agg(F.lit("scoring").alias("source"), F.min("Date").alias("min_date"),
                            F.max("Date").alias("max_date"))
    out = hb.unionByName(sb)
    return out.withColumn("n_fridays", n_fridays("min_date", "max_date").cast("int"))


"""Time-ordered splits of the clean history.

The year-back split trains on everything up to a cutoff one year before the
history ends and validates on the 39 weeks after it.  Expanding folds
validate adjacent 13-week blocks ending at the end of history, each training
on every earlier row.  Folds are a three-row table joined by a date range
(broadcast, so the history is not shuffled); a row can belong to several
folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import lit_date
from ..spec import DEFAULT_DATES, BacktestDates

FOLD_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType(), False),
    T.StructField("valid_start", T.DateType(), False),
    T.StructField("valid_end", T.DateType(), False),
])


def year_back_role(dates: BacktestDates = DEFAULT_DATES):
    """'train' up to the development cutoff, 'valid' in the validation weeks."""
    d = F.col("Date")
    return (F.when(d <= lit_date(dates.dev_train_end), F.lit("train"))
            .when(d.between(lit_date(dates.dev_valid_start), lit_date(dates.dev_valid_end)),
                  F.lit("valid")))


def year_back_split(history: DataFrame, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """History rows with a ``role``; rows after the validation part are dropped."""
    return (history.withColumn("role", year_back_role(dates))
            .filter(F.col("role").isNotNull()))


def dev_train(history: DataFrame, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return history.filter(F.col("Date") <= lit_date(dates.dev_train_end))


def dev_valid(history: DataFrame, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return history.filter(F.col("Date").between(lit_date(dates.dev_valid_start),
                                                lit_date(dates.dev_valid_end)))


def fold_table(spark: SparkSession, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    rows = [(f.fold, f.valid_start, f.valid_end) for f in dates.expanding_folds()]
    return spark.createDataFrame(rows, FOLD_SCHEMA)


def expanding_folds(history: DataFrame, dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """One row per (fold, history row) with the row's fold ``role``.

    Rows dated after a fold's validation block are not in that fold.
    """
    folds = F.broadcast(fold_table(history.sparkSession, dates))
    return (history.join(folds, F.col("Date") <= F.col("valid_end"), "inner")
            .withColumn("role", F.when(F.col("Date") < F.col("valid_start"), F.lit("train"))
                        .otherwise(F.lit("valid"))))

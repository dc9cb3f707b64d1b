"""Cleaning of weekly store covariates and store attributes.

The side table that feature building joins on (Store, Date):

* NaN is NULL and identical repeated rows count once;
* CPI and Unemployment are filled within each store in date order from the
  nearest earlier value, else the nearest later one, over the whole table
  (no history cutoff applies); a store with none stays NULL;
* ``has_markdown`` is true when any markdown is present (0.0 counts), NULL
  markdowns become 0 and ``md_total`` is their sum;
* the store format is coded 0, 1, 2 for exactly 'A', 'B', 'C', else NULL.

The fill is a window per store ordered by date: one store's partition holds
one row per week, so it stays small however many stores there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.history import nan_to_null
from ..spec import MARKDOWN_COLS

DOUBLE_COLS = ("Temperature", "Fuel_Price", *MARKDOWN_COLS, "CPI", "Unemployment")
FILLED_COLS = ("CPI", "Unemployment")
TYPE_CODES = {"A": 0, "B": 1, "C": 2}  # store format letter -> ordinal code


def type_code(c="Type") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(None).cast("int")
    for letter, code in reversed(list(TYPE_CODES.items())):
        out = F.when(c == F.lit(letter), F.lit(code)).otherwise(out)
    return out


def coded_stores(store_info: DataFrame) -> DataFrame:
    """Store, Type_code, Size."""
    return store_info.select("Store", type_code("Type").alias("Type_code"), "Size")


def distinct_store_weeks(store_weeks: DataFrame) -> DataFrame:
    """NaN as NULL, one row per (Store, Date) (repeated rows are copies)."""
    df = store_weeks.select("Store", "Date", *[nan_to_null(c).alias(c) for c in DOUBLE_COLS],
                            "IsHoliday")
    return df.dropDuplicates(["Store", "Date"])


def fill_forward_backward(df: DataFrame, cols=FILLED_COLS) -> DataFrame:
    w = Window.partitionBy("Store").orderBy("Date")
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Where nothing came before, the nearest later value is the store's first one.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.last(c, True).over(before),
                                          F.first(c, True).over(whole)))
    return df


def with_markdown_features(df: DataFrame) -> DataFrame:
    present = F.coalesce(*[F.col(c) for c in MARKDOWN_COLS]).isNotNull()
    df = df.withColumn("has_markdown", present)
    for c in MARKDOWN_COLS:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    total = F.col(MARKDOWN_COLS[0])
    for c in MARKDOWN_COLS[1:]:
        total = total + F.col(c)
    return df.withColumn("md_total", total)


def clean_covariates(store_weeks: DataFrame) -> DataFrame:
    """Store, Date, Temperature, Fuel_Price, MarkDown1..5, md_total, has_markdown,
    CPI, Unemployment."""
    df = with_markdown_features(fill_forward_backward(distinct_store_weeks(store_weeks)))
    return df.select("Store", "Date", "Temperature", "Fuel_Price", *MARKDOWN_COLS,
                     "md_total", "has_markdown", "CPI", "Unemployment")


def store_side_table(store_weeks: DataFrame, store_info: DataFrame) -> DataFrame:
    """Cleaned covariates with the store's Type_code and Size (NULL if unlisted)."""
    return clean_covariates(store_weeks).join(coded_stores(store_info), "Store", "left")


COVARIATE_COLS = ("Temperature", "Fuel_Price", *MARKDOWN_COLS, "md_total",
                  "has_markdown", "CPI", "Unemployment")


def with_covariates(rows: DataFrame, side: DataFrame) -> DataFrame:
    """Left join on (Store, Date); an unmatched row keeps NULLs and has_markdown false."""
    cols = [c for c in side.columns if c not in ("Store", "Date")]
    out = rows.join(side.select("Store", "Date", *cols), ["Store", "Date"], "left")
    return out.withColumn("has_markdown", F.coalesce(F.col("has_markdown"), F.lit(False)))

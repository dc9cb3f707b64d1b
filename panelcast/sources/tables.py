"""Declared schemas of the panel's input tables and their readers.

Inputs are read with a declared schema; a required column that the stored
table lacks fails the read before any Spark job runs (only file footers are
touched).  A ``Tables`` object opens the inputs of one data folder lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEEKLY_SALES = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Dept", T.IntegerType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("IsHoliday", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCORE_ROWS = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Dept", T.IntegerType()),
    T.StructField("Date", T.DateType()),
    T.StructField("IsHoliday", T.BooleanType()),
])

STORE_WEEKS = T.StructType(
    [T.StructField("Store", T.LongType()), T.StructField("Date", T.DateType()),
     T.StructField("Temperature", T.DoubleType()), T.StructField("Fuel_Price", T.DoubleType())]
    + [T.StructField(f"MarkDown{i}", T.DoubleType()) for i in range(1, 6)]
    + [T.StructField("CPI", T.DoubleType()), T.StructField("Unemployment", T.DoubleType()),
       T.StructField("IsHoliday", T.BooleanType())])

STORE_INFO = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Size", T.IntegerType()),
])

HOLIDAY_WEEKS = T.StructType([
    T.StructField("holiday", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("lead_weeks", T.IntegerType()),
])

SCHEMAS = {
    "weekly_sales": WEEKLY_SALES,
    "score_rows": SCORE_ROWS,
    "store_weeks": STORE_WEEKS,
    "store_info": STORE_INFO,
    "holiday_weeks": HOLIDAY_WEEKS,
}


# Columns that a plain CSV export may lack; they read as NULL.
OPTIONAL_IN_CSV = ("loaded_at",)


class MissingColumnError(ValueError):
    """A table lacks a column its declared schema requires."""


def check_columns(found: list[str], schema: T.StructType, what: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in set(found)]
    if missing:
        raise MissingColumnError(f"{what} lacks required columns {missing}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType,
                 what: str | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema.

    The stored schema is checked first, so a missing column fails here rather
    than reading silently as NULL.
    """
    stored = spark.read.parquet(path).schema.fieldNames()
    check_columns(stored, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             what: str | None = None) -> DataFrame:
    """Read a CSV table with a header and a declared schema.

    Lines may end in LF, CRLF or a bare CR; ``NA`` and empty fields are
    missing values.  ``path`` may be a file or a folder of files (a
    ``train.csv/train.csv`` layout reads the same as ``train.csv``).  Columns
    may stand in any order; further ones are ignored, and those of
    ``OPTIONAL_IN_CSV`` may be absent.
    """
    header = (spark.read.option("header", True).option("inferSchema", False)
              .csv(path).schema.fieldNames())
    check_columns(header, T.StructType([f for f in schema if f.name not in OPTIONAL_IN_CSV]), what or path)
    declared = {f.name: f for f in schema}
    stored = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header])
    rows = (spark.read.schema(stored)
            .option("header", True)
            .option("nullValue", "NA")
            .option("emptyValue", None)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path))
    return rows.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema])


class Tables:
    """Lazy access to the input tables of one data folder.

    ``fmt`` is ``parquet`` (``<dir>/<name>.parquet``) or ``csv``
    (``<dir>/<name>.csv``).
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        if self.fmt == "csv":
            return read_csv(self.spark, self.path(name), schema, name)
        return read_parquet(self.spark, self.path(name), schema, name)

    def weekly_sales(self) -> DataFrame:
        return self.read("weekly_sales")

    def score_rows(self) -> DataFrame:
        return self.read("score_rows")

    def store_weeks(self) -> DataFrame:
        return self.read("store_weeks")

    def store_info(self) -> DataFrame:
        return self.read("store_info")

    def holiday_weeks(self) -> DataFrame:
        return self.read("holiday_weeks")

"""The weekly grid and per-series arrays for global series models.

Every series is laid on one Friday grid; an absent week is 0 and unobserved.
The grid is built series by series: each series row explodes its own week
sequence and is left-joined to the history on (Store, Dept, Date).  Both
sides keep the history's (Store, Dept) partitioning, so neither the grid nor
the arrays built from it shuffle the history again.  A series array holds
one element per grid week, so its size is bounded by the length of the
calendar, not by the data.

Arrays are 0-based in the docs (``s[i]``) and 1-based in Spark's ``slice``
and ``element_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import week_ending
from ..spec import HORIZON, INPUT_LEN, SERIES_KEY


def week_step() -> Column:
    return F.expr("INTERVAL 7 DAYS")


def history_bounds(history: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries: the earliest and the latest history Date.

    Usable delivered rows have the same bounds as the clean history and need no
    shuffle, so jobs pass those.
    """
    b = history.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    return b.select("lo").scalar(), b.select("hi").scalar()


def cutoff_table(spark, cutoffs) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cutoffs],
                                 T.StructType([T.StructField("cutoff", T.DateType(), False)]))


def with_cutoffs(history: DataFrame, cutoffs) -> DataFrame:
    """History rows repeated for each cutoff they fall on or before."""
    ct = F.broadcast(cutoff_table(history.sparkSession, cutoffs))
    return history.join(ct, F.col("Date") <= F.col("cutoff"), "inner")


def series_weeks(series: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Each series row exploded to (week_index, Date) for every Friday lo..hi."""
    first = week_ending(lo)
    weeks = F.when(first <= hi, F.sequence(first, hi, week_step())).otherwise(
        F.array().cast("array<date>"))
    return series.select("*", F.posexplode(weeks).alias("week_index", "Date"))


def long_grid(history: DataFrame, series: DataFrame, lo: Column, hi: Column,
              group: tuple = (), value: str = "Weekly_Sales") -> DataFrame:
    """(group..., Store, Dept, week_index, Date, y, observed) over Fridays lo..hi."""
    keys = [*group, *SERIES_KEY]
    cells = history.select(*keys, "Date", F.col(value).alias("y"))
    grid = series_weeks(series.select(*keys), lo, hi)
    out = grid.join(cells, [*keys, "Date"], "left")
    return out.select(*keys, F.col("week_index").cast("int").alias("week_index"), "Date",
                      F.coalesce("y", F.lit(0.0)).alias("y"),
                      F.col("y").isNotNull().alias("observed"))


def series_arrays(grid: DataFrame, group: tuple = (), extra: dict | None = None) -> DataFrame:
    """Per series: ``values`` and ``observed`` arrays in week order (and ``dates``).

    ``extra`` maps output names to per-week columns to collect alongside.
    """
    extra = extra or {}
    fields = [F.col("week_index"), F.col("y"), F.col("observed"), F.col("Date")]
    fields += [F.col(src).alias(name) for name, src in extra.items()]
    arr = F.array_sort(F.collect_list(F.struct(*fields)))
    out = grid.groupBy(*group, *SERIES_KEY).agg(arr.alias("_w"))
    cols = [F.col("_w.y").alias("values"), F.col("_w.observed").alias("observed"),
            F.col("_w.Date").alias("dates")]
    cols += [F.col(f"_w.{name}").alias(name) for name in extra]
    return out.select(*group, *SERIES_KEY, *cols)


def mean_abs_scale(history: DataFrame, group: tuple = ()) -> DataFrame:
    """Per series: ``n_obs`` and ``scale = max(mean |y|, 1)``."""
    return history.groupBy(*group, *SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.greatest(F.avg(F.abs("Weekly_Sales")), F.lit(1.0)).alias("scale"))


def scale_array(values: Column, scale: Column) -> Column:
    return F.transform(values, lambda v: v / scale)


def bool_to_double(arr: Column) -> Column:
    return F.transform(arr, lambda b: F.when(b, F.lit(1.0)).otherwise(F.lit(0.0)))


def window_ends(n_weeks: Column, input_len: int = INPUT_LEN, horizon: int = HORIZON) -> Column:
    """Array of window ends e = L .. T-H (empty when T < L + H)."""
    return F.when(n_weeks >= input_len + horizon,
                  F.sequence(F.lit(input_len), n_weeks - horizon)).otherwise(
        F.array().cast("array<int>"))


def window_slices(s: Column, o: Column, h: Column, e: Column,
                  input_len: int = INPUT_LEN, horizon: int = HORIZON) -> tuple[Column, Column, Column]:
    """x = s[e-L .. e-1], y = s[e .. e+H-1], w = o*h over the target weeks."""
    x = F.slice(s, e - input_len + 1, input_len)
    y = F.slice(s, e + 1, horizon)
    w = F.zip_with(F.slice(o, e + 1, horizon), F.slice(h, e + 1, horizon), lambda a, b: a * b)
    return x, y, w


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def edge_padded(x: Column, kernel: int) -> Column:
    """``x`` with its first value repeated (k-1)//2 times in front and its last after."""
    left = (kernel - 1) // 2
    right = kernel - 1 - left
    return F.concat(F.array_repeat(F.try_element_at(x, F.lit(1)), left), x,
                    F.array_repeat(F.try_element_at(x, F.lit(-1)), right))


def moving_average_trend(padded: Column, n: Column, kernel: int) -> Column:
    """Centred moving mean of width ``kernel`` over an ``edge_padded`` array of ``n`` values."""
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: array_sum(F.slice(padded, i, kernel)) / F.lit(float(kernel)))


def robust_scaled(grid: DataFrame, group: tuple = ()) -> DataFrame:
    """Per series of a long grid: center, spread and the robust-scaled ``z`` array.

    center = exact median of the series' grid values, spread = exact median of
    |value - center| (1 when that is 0), z = (value - center) / spread in week
    order.  The grid is aggregated once, to one array per series; both medians
    are taken from that array, which holds one value per grid week.
    """
    weeks = F.array_sort(F.collect_list(F.struct("week_index", "y")))
    out = grid.groupBy(*group, *SERIES_KEY).agg(weeks["y"].alias("_y"))
    out = out.withColumn("center", array_median(F.col("_y")))
    out = out.withColumn("_dev", array_median(F.transform("_y", lambda v: F.abs(v - F.col("center")))))
    out = out.withColumn("spread", F.when(F.col("_dev") == 0, F.lit(1.0)).otherwise(F.col("_dev")))
    return out.select(*group, *SERIES_KEY, "center", "spread", robust_array(F.col("_y")).alias("z"))


def patches(z: Column, patch_len: int = 8, stride: int = 4) -> Column:
    """Overlapping patches: patch j is z[stride*j .. stride*j + patch_len - 1]."""
    n = F.size(z)
    count = F.floor((n - patch_len) / stride).cast("int") + 1
    return F.when(n >= patch_len, F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda j: F.slice(z, j * stride + 1, patch_len))).otherwise(
        F.array().cast("array<array<double>>"))


def array_median(arr: Column) -> Column:
    """Exact median of a non-empty numeric array (mean of the two middle values)."""
    s = F.array_sort(arr)
    n = F.size(arr)
    lower = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(s, F.floor(n / 2).cast("int") + 1)
    return (lower + upper) / 2


# Median absolute deviation of a normal distribution per unit standard deviation.
MAD_PER_STD = 0.6744897501960817


def with_robust_stats(df: DataFrame, values: str) -> DataFrame:
    """Add ``center`` (median of ``values``) and ``spread`` per row.

    ``spread`` is the median absolute deviation from the center; where that
    is 0 (more than half the values equal), the standard deviation times
    MAD_PER_STD; where that is 0 too, 1.
    """
    x = F.col(values)
    df = df.withColumn("center", array_median(x))
    mad = array_median(F.transform(x, lambda v: F.abs(v - F.col("center"))))
    mean = array_sum(x) / F.size(x)
    std = F.sqrt(array_sum(F.transform(x, lambda v: (v - mean) * (v - mean))) / F.size(x))
    spread = (F.when(mad > 0, mad).when(std > 0, std * F.lit(MAD_PER_STD))
              .otherwise(F.lit(1.0)))
    return df.withColumn("spread", spread)


def robust_array(values: Column) -> Column:
    """``values`` centred on ``center`` and divided by ``spread``."""
    return F.transform(values, lambda v: (v - F.col("center")) / F.col("spread"))


def left_padded(x: Column, length: int) -> Column:
    """``x`` with zeros in front up to ``length`` values."""
    return F.concat(F.array_repeat(F.lit(0.0), F.lit(length) - F.size(x)), x)


def dense_from_entries(entries: Column, n: int) -> Column:
    """A length-``n`` array from (k, v) entries, 0 where no entry has that k."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.coalesce(F.try_element_at(F.filter(entries, lambda e: e["k"] == i),
                                              F.lit(1))["v"],
                             F.lit(0.0)))

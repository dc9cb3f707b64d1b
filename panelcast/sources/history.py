"""From delivered weekly sales to the clean history every job reads.

Delivered rows can be resent, restated by a later delivery, arrive late, carry
NaN or NULL sales, or be dated off the Friday grid.  The clean history keeps,
for each cell (Store, Dept, Date), the usable row delivered last; a tie in
delivery time keeps the larger sales value.  Unusable rows go to quarantine
with a reason.

The cell reduction is one aggregation: ``max(struct(loaded_at, sales, flag))``
per cell, combined map-side, so a cell resent many times costs one row per
map task before anything shuffles.  The reduced history, at most one row per
series and week, is then hash-partitioned on the series key (Store, Dept):
the per-series statistics and the lag and statistics joins downstream all
reuse that one partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import is_friday
from ..spec import CELL_KEY, SERIES_KEY

REASON_NULL = "null_sales"
REASON_NOT_FRIDAY = "not_friday"


def nan_to_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def normalise_sales(raw: DataFrame) -> DataFrame:
    """NaN sales become NULL; every other value is kept as delivered."""
    return raw.withColumn("Weekly_Sales", nan_to_null("Weekly_Sales"))


def unusable_reason(df: DataFrame) -> Column:
    return (F.when(F.col("Weekly_Sales").isNull(), F.lit(REASON_NULL))
            .when(~is_friday("Date"), F.lit(REASON_NOT_FRIDAY)))


def usable_rows(raw: DataFrame) -> DataFrame:
    """Rows with non-NULL (non-NaN) sales on a Friday, keyed by a whole cell key.

    The key test states what every later join infers anyway, so all readers of
    the history share one scan and one reduction in the physical plan.
    """
    df = normalise_sales(raw)
    return df.filter(F.col("Weekly_Sales").isNotNull() & is_friday("Date")
                     & F.col("Store").isNotNull() & F.col("Dept").isNotNull())


def quarantine(raw: DataFrame) -> DataFrame:
    """Unusable delivered rows, each with the reason it was set aside."""
    df = normalise_sales(raw)
    return (df.withColumn("reason", unusable_reason(df))
            .filter(F.col("reason").isNotNull()))


def latest_per_cell(usable: DataFrame) -> DataFrame:
    """One row per (Store, Dept, Date): the latest delivery, then the larger value."""
    r = F.max(F.struct("loaded_at", "Weekly_Sales", "IsHoliday")).alias("r")
    return (usable.groupBy(*CELL_KEY).agg(r)
            .select(*CELL_KEY, "r.Weekly_Sales", "r.IsHoliday", "r.loaded_at"))


def histories_as_of(raw: DataFrame, starts: list[dt.date]) -> DataFrame:
    """The clean history as it stood when each of several periods began.

    For every date in ``starts`` (column ``valid_start``) only rows dated before
    it and delivered before its midnight (UTC) exist; of these each cell keeps
    its latest value.  All past states come from one aggregation: a cell carries
    one running maximum for each start, so the deliveries are shuffled once,
    however many starts there are.
    """
    rows = usable_rows(raw).filter((F.col("Date") < F.lit(max(starts))) & F.col("loaded_at").isNotNull())
    delivery = F.struct("loaded_at", "Weekly_Sales", "IsHoliday")

    def known(start: dt.date) -> Column:
        midnight = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
        return (F.col("Date") < F.lit(start)) & (F.unix_micros("loaded_at") < int(midnight.timestamp()) * 1_000_000)

    states = rows.groupBy(*CELL_KEY).agg(F.array(*[
        F.struct(F.lit(s).alias("valid_start"), F.max(F.when(known(s), delivery)).alias("r")) for s in starts]).alias("states"))
    return (states.select(*CELL_KEY, F.inline(F.filter("states", lambda s: s["r"].isNotNull())))
            .select("valid_start", *CELL_KEY, "r.Weekly_Sales", "r.IsHoliday"))


def clean_history(raw: DataFrame, partition: bool = True) -> DataFrame:
    """The clean history H: usable rows reduced to the latest value per cell.

    Columns: Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at.
    """
    h = latest_per_cell(usable_rows(raw))
    return h.repartition(*SERIES_KEY) if partition else h


def usable_cells(raw: DataFrame, partition: bool = True) -> DataFrame:
    """Distinct (Store, Dept, Date) cells with a usable row, no values."""
    cells = usable_rows(raw).select(*CELL_KEY).distinct()
    return cells.repartition(*SERIES_KEY) if partition else cells

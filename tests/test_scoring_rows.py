"""Requested rows joined with their cells, and the week that forecasts start from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.plans.common import Inputs
from panelcast.plans.enrichment import back_to_rows
from panelcast.plans.ingest import scoring_frame

D = dt.date.fromisoformat
SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
}


@pytest.fixture()
def split_early(spark):
    """Size limits low enough for a small table to count as skewed."""
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_cell_requested_very_often_is_split(spark, split_early):
    i = F.col("id")
    rows = spark.range(0, 60000, 1, 8).select(
        F.when(i % 10 > 0, 1).otherwise(i % 300).cast("bigint").alias("Store"), F.lit(1).alias("Dept"),
        F.lit(D("2012-11-02")).alias("Date"), F.lit(False).alias("IsHoliday"), F.xxhash64("id").alias("request"))
    cells = rows.groupBy("Store", "Dept", "Date").agg(F.count(F.lit(1)).alias("n"))
    out = back_to_rows(rows, cells)
    assert len(out.collect()) == 60000
    assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()


def test_repeated_requests_are_counted(spark):
    rows = spark.createDataFrame(
        [(1, 1, D("2012-11-02"), False)] * 3 + [(1, 2, D("2012-11-03"), False), (1, 2, D("2014-01-03"), True)],
        "Store bigint, Dept int, Date date, IsHoliday boolean")
    got = sorted((r.Dept, r.status, r.dup_count) for r in scoring_frame(rows).collect())
    assert got == [(1, "ok", 3)] * 3 + [(2, "beyond_horizon", 1), (2, "not_friday", 1)]


def test_last_week_follows_the_history(spark, tmp_path):
    sales = "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean, loaded_at timestamp"
    at = dt.datetime(2013, 1, 1)
    # The last two rows have no sales and no Friday, so neither belongs to the history.
    rows = [(1, 1, D("2012-11-30"), 5.0, False, at), (1, 1, D("2012-12-07"), 6.0, False, at),
            (1, 1, D("2012-12-14"), None, False, at), (1, 1, D("2012-12-15"), 7.0, False, at)]
    for name, some in (("later", rows), ("empty", [])):
        spark.createDataFrame(some, sales).write.parquet(str(tmp_path / name / "weekly_sales.parquet"))
    assert Inputs(spark, str(tmp_path / "later")).last_week == D("2012-12-07")
    assert Inputs(spark, str(tmp_path / "empty")).last_week == D("2012-10-26")

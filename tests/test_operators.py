"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions import calendar as cal
from panelcast.functions.ids import dept_of, series_id, store_of, submission_id
from panelcast.operators import grid as G
from panelcast.operators.covariates import fill_forward_backward, type_code
from panelcast.operators.hierarchy import department_shares
from panelcast.operators.holidays import lead_windows, weeks_to_nearest, with_holiday_arrays
from panelcast.operators.naive import seasonal_naive
from panelcast.operators.statistics import series_statistics
from panelcast.plans.common import Inputs
from panelcast.sources.history import clean_history, quarantine
from panelcast.sources.tables import HOLIDAY_WEEKS, WEEKLY_SALES, MissingColumnError, read_csv

D = dt.date.fromisoformat
SMALL = [  # Store, Dept, Date, Weekly_Sales, IsHoliday
    (1, 1, "2010-11-19", 100.0, False), (1, 1, "2010-11-26", 200.0, True),
    (1, 1, "2010-12-10", 60.0, False), (1, 2, "2010-11-19", -20.0, False),
    (1, 2, "2010-12-03", 60.0, False), (2, 1, "2010-11-26", 40.0, True),
    (2, 2, "2010-11-19", 80.0, False),
]
CALENDAR = [("SuperBowl", "2010-02-12", 1), ("SuperBowl", "2011-02-11", 1),
            ("LaborDay", "2010-09-10", 1), ("LaborDay", "2011-09-09", 1),
            ("Thanksgiving", "2010-11-26", 2), ("Thanksgiving", "2011-11-25", 2),
            ("Christmas", "2010-12-31", 2), ("Christmas", "2011-12-30", 2)]


@pytest.fixture()
def history(spark):
    rows = [(s, d, D(t), y, h) for s, d, t, y, h in SMALL]
    return spark.createDataFrame(rows, "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean")


@pytest.fixture()
def calendar_df(spark):
    return spark.createDataFrame([(n, D(d), k) for n, d, k in CALENDAR], HOLIDAY_WEEKS)


def test_series_statistics(history):
    got = {(r.Store, r.Dept): r for r in series_statistics(history).collect()}
    r = got[(1, 1)]
    assert (r.n_rows, r.series_mean, r.series_median, r.series_holiday_mean) == (3, 120.0, 100.0, 200.0)
    assert math.isclose(r.series_std, 72.11102550927978)
    assert got[(2, 1)].series_std == 0.0
    assert got[(1, 2)].series_holiday_mean is None


def test_department_shares_sum_to_one(history):
    got = {(r.Store, r.Dept): r.share for r in department_shares(history).collect()}
    assert math.isclose(got[(1, 1)], 0.9) and math.isclose(got[(1, 2)], 0.1)
    assert math.isclose(got[(2, 1)] + got[(2, 2)], 1.0)


def test_seasonal_naive_fallback_order(spark, history):
    rows = spark.createDataFrame(
        [(1, 1, D("2011-11-25")), (1, 1, D("2011-12-02")), (3, 1, D("2011-11-18")),
         (1, 9, D("2011-11-18")), (3, 9, D("2011-11-18"))],
        "Store bigint, Dept int, Date date")
    got = {(r.Store, r.Dept, r.Date): r for r in seasonal_naive(rows, history).collect()}
    assert got[(1, 1, D("2011-11-25"))].p == 200.0          # value 364 days earlier
    assert got[(1, 1, D("2011-12-02"))].p == 120.0          # own series mean
    assert got[(3, 1, D("2011-11-18"))].p == 100.0          # department mean
    assert got[(1, 9, D("2011-11-18"))].p == 80.0           # store mean
    assert math.isclose(got[(3, 9, D("2011-11-18"))].p, 520.0 / 7)  # overall mean


def test_grid_and_windows(spark, history):
    lo, hi = G.history_bounds(history)
    series = history.select("Store", "Dept").distinct()
    grid = G.long_grid(history, series, lo, hi)
    assert grid.count() == 16 and grid.filter("observed").count() == 7
    arr = {(r.Store, r.Dept): r for r in G.series_arrays(grid).collect()}
    assert arr[(1, 1)].values == [100.0, 200.0, 0.0, 60.0]
    assert arr[(1, 1)].observed == [True, True, False, True]

    def n_windows(L, H):
        a = G.series_arrays(grid).select(
            "values", G.bool_to_double(F.col("observed")).alias("o"))
        ex = a.select("*", F.explode(G.window_ends(F.size("values"), L, H)).alias("e"))
        _, _, w = G.window_slices(F.col("values"), F.col("o"), F.col("o"), F.col("e"), L, H)
        return ex.select(w.alias("w")).filter(F.exists("w", lambda v: v > 0)).count()

    assert n_windows(2, 1) == 2
    assert n_windows(1, 2) == 5
    assert n_windows(3, 2) == 0


def test_fill_forward_then_backward(spark):
    vals = [None, 2.0, None, 5.0, None]
    df = spark.createDataFrame([(1, D("2010-02-05") + dt.timedelta(weeks=i), v, v)
                                for i, v in enumerate(vals)],
                               "Store bigint, Date date, CPI double, Unemployment double")
    got = [r.CPI for r in fill_forward_backward(df).orderBy("Date").collect()]
    assert got == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_moving_average_trend_with_edges(spark):
    df = spark.createDataFrame([([1.0, 2.0, 4.0, 8.0],)], "x array<double>")
    t = df.select(G.moving_average_trend(G.edge_padded(F.col("x"), 3), F.size("x"), 3).alias("t")).first().t
    assert [round(v, 4) for v in t] == [1.3333, 2.3333, 4.6667, 6.6667]


def test_nearest_holiday_distance(spark, calendar_df):
    rows = spark.createDataFrame([(D("2011-05-27"),), (D("2011-11-18"),), (D("2011-11-25"),)],
                                 "Date date")
    got = {r.Date: r for r in with_holiday_arrays(rows, calendar_df).select(
        "Date", weeks_to_nearest(F.col("Date"), "Thanksgiving").alias("tg"),
        weeks_to_nearest(F.col("Date"), "Christmas").alias("xm")).collect()}
    assert got[D("2011-05-27")].tg == 6
    assert (got[D("2011-11-18")].tg, got[D("2011-11-18")].xm) == (-1, -6)
    assert (got[D("2011-11-25")].tg, got[D("2011-11-25")].xm) == (0, -5)


def test_calendar_week_year_and_trend_index(spark):
    df = spark.createDataFrame([(D("2010-01-01"),), (D("2011-11-25"),)], "Date date")
    got = {r.Date: r for r in df.select(
        "Date", cal.iso_week("Date").alias("w"), cal.calendar_year("Date").alias("y"),
        cal.weeks_since("Date", D("2010-02-05")).alias("t")).collect()}
    assert (got[D("2010-01-01")].w, got[D("2010-01-01")].y, got[D("2010-01-01")].t) == (53, 2010, -5)
    assert got[D("2011-11-25")].t == 94


def test_ids_round_trip(spark):
    df = spark.createDataFrame([(1, 2, D("2011-11-18")), (45, 99, D("2013-07-26"))],
                               "Store bigint, Dept int, Date date")
    out = df.select("Store", "Dept", submission_id().alias("Id"), series_id().alias("u"))
    out = out.select("*", store_of("u").alias("s"), dept_of("u").alias("d")).collect()
    assert out[0].Id == "1_2_2011-11-18"
    assert all(r.s == r.Store and r.d == r.Dept for r in out)


def test_type_code_is_exact(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), ("a",), (" A",), ("",), (None,)], "Type string")
    assert [r.c for r in df.select(type_code("Type").alias("c")).collect()] == [0, 1, 2, None, None, None, None]


def test_lead_windows(calendar_df):
    got = lead_windows(calendar_df)
    assert got.count() == 2 * 2 + 2 * 2 + 3 * 2 + 3 * 2
    r = got.filter("holiday = 'Thanksgiving' AND offset = -2").orderBy("Date").first()
    assert r.Date == D("2010-11-12")


def test_clean_history_latest_delivery_wins(spark):
    ts = dt.datetime
    # Invented deliveries: a resend, a restatement, a tie on delivery time, a NaN and a Monday.
    rows = [(1, 1, D("2010-02-05"), 10.0, False, ts(2010, 2, 8)),
            (1, 1, D("2010-02-05"), 10.0, False, ts(2010, 2, 8)),
            (1, 1, D("2010-02-12"), 5.0, True, ts(2010, 2, 15)),
            (1, 1, D("2010-02-12"), 7.0, True, ts(2010, 3, 1)),
            (1, 1, D("2010-02-19"), 3.0, False, ts(2010, 2, 22)),
            (1, 1, D("2010-02-19"), 4.0, False, ts(2010, 2, 22)),
            (1, 1, D("2010-02-26"), float("nan"), False, ts(2010, 3, 1)),
            (1, 1, D("2010-03-01"), 9.0, False, ts(2010, 3, 2))]
    raw = spark.createDataFrame(rows, WEEKLY_SALES)
    got = {r.Date: r.Weekly_Sales for r in clean_history(raw).collect()}
    assert got == {D("2010-02-05"): 10.0, D("2010-02-12"): 7.0, D("2010-02-19"): 4.0}
    reasons = sorted(r.reason for r in quarantine(raw).collect())
    assert reasons == ["not_friday", "null_sales"]


def test_robust_scaling_guards_zero_spread(spark):
    rows = [(1, 1, i, D("2010-02-05") + dt.timedelta(weeks=i), v, True)
            for i, v in enumerate([0.0, 0.0, 0.0, 5.0])]
    grid = spark.createDataFrame(rows, "Store bigint, Dept int, week_index int, Date date, y double, observed boolean")
    r = G.robust_scaled(grid).first()
    assert (r.center, r.spread) == (0.0, 1.0) and r.z == [0.0, 0.0, 0.0, 5.0]


def test_patches_layout(spark):
    df = spark.createDataFrame([([float(i) for i in range(104)],)], "z array<double>")
    p = df.select(G.patches(F.col("z"), 8, 4).alias("p")).first().p
    assert len(p) == 25 and p[1] == [float(i) for i in range(4, 12)] and p[-1][-1] == 103.0


def test_ranking_takes_the_best_of_the_newest_search_over_the_same_data(spark):
    from panelcast.plans.champion import ranked_families
    from panelcast.sources.sinks import append_run_results, metric_records

    def log(value, config, run, data):
        append_run_results(metric_records(spark.createDataFrame([(value,)], "wmae double"), "decomposition_linear",
                                          "year_back", config, {}), run, data)

    log(0.5, "old", "r0", "here")
    for value, config in ((1.0, "first"), (2.0, "second"), (3.0, "third")):
        log(value, config, "r1", "here")
    log(0.1, "elsewhere", "r2", "there")
    got = [r for r in ranked_families(spark, "here").collect() if r["model"] == "decomposition_linear"]
    assert [(r["config"], r["wmae"]) for r in got] == [("first", 1.0)]


def test_weekly_totals_ignore_unfinished_attempts(spark):
    from panelcast.streaming.sales import one_attempt_per_batch
    deltas = spark.createDataFrame([(1, "a", 5.0), (1, "b", 7.0), (2, "c", 1.0), (2, "d", 1.0)],
                                   "batch_id bigint, attempt string, d_total double")
    commits = spark.createDataFrame([(1, "b"), (2, "c"), (2, "d")], "batch_id bigint, attempt string")
    kept = one_attempt_per_batch(deltas, commits).orderBy("batch_id").collect()
    assert [(r["attempt"], r["d_total"]) for r in kept] == [("b", 7.0), ("c", 1.0)]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_csv_history_without_delivery_times(spark, tmp_path, end):
    lines = ["Store,Dept,Weekly_Sales,Date,Note,IsHoliday", "1,2,3.5,2010-02-05,x,FALSE", "1,2,NA,2010-02-12,,TRUE"]
    (tmp_path / "sales.csv").write_bytes(end.join([*lines, ""]).encode())
    rows = read_csv(spark, str(tmp_path / "sales.csv"), WEEKLY_SALES)
    assert rows.columns == WEEKLY_SALES.fieldNames()
    assert sorted(map(tuple, rows.collect())) == [(1, 2, D("2010-02-05"), 3.5, False, None),
                                                  (1, 2, D("2010-02-12"), None, True, None)]
    assert clean_history(rows).first().Weekly_Sales == 3.5


def test_csv_without_a_required_column_is_refused(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("Store,Dept,Date\n1,2,2010-02-05\n")
    with pytest.raises(MissingColumnError):
        read_csv(spark, str(tmp_path / "sales.csv"), WEEKLY_SALES)


def test_series_without_windows_are_dropped_before_weights_are_built(spark, sf0001):
    from panelcast.plans.series import scaled_arrays, series_windows

    inp = Inputs(spark, sf0001)
    windows = series_windows(scaled_arrays(inp, [inp.dates.history_end]), inp.holiday_weeks)
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    # The weights are the only zip of two arrays.
    assert plan.count("zip_with(") == 1

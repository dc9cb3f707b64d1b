"""Models: gradients, planted structure, save/load, and the feature rows of a small case."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.models import additive, trees
from panelcast.models.features import FEATURE_COLS, feature_columns, fit_feature_state, transform
from panelcast.operators.naive import seasonal_naive
from panelcast.plans import additive as store_plans
from panelcast.sources.tables import HOLIDAY_WEEKS, STORE_INFO, STORE_WEEKS

D = dt.date.fromisoformat


def _grad_check(net, seed=0):
    rng = np.random.default_rng(seed)
    p = net.init(1)
    x = rng.normal(size=(5, net.L))
    y = rng.normal(size=(5, net.H))
    w = rng.uniform(0.5, 5, size=(5, net.H))

    def loss(pp):
        pred, _ = net.forward(pp, x)
        return (w * (pred - y) ** 2).sum() / 2

    pred, cache = net.forward(p, x)
    grads = net.backward(p, cache, w * (pred - y))
    for k in list(p)[:6]:
        idx = tuple(rng.integers(0, s) for s in p[k].shape)
        e = 1e-6
        hi = {kk: v.copy() for kk, v in p.items()}
        lo = {kk: v.copy() for kk, v in p.items()}
        hi[k][idx] += e
        lo[k][idx] -= e
        num = (loss(hi) - loss(lo)) / (2 * e)
        assert math.isclose(num, grads[k][idx], rel_tol=1e-4, abs_tol=1e-6), (k, num, grads[k][idx])


def test_store_components_do_not_shuffle_by_series(spark, sf0001):
    plan = store_plans.store_additive_components(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_additive_recovers_planted_store():
    dates = [D("2010-02-05") + dt.timedelta(weeks=i) for i in range(143)]
    days = np.array([(d - D("1970-01-01")).days for d in dates], dtype=float)
    t = np.arange(143)
    # Planted store total: linear trend, yearly season and a holiday lift.
    y = 1000 + 2.0 * t + 150 * np.sin(2 * np.pi * days / 365.25)
    windows = [("Thanksgiving", 0, [float((D("2010-11-26") - D("1970-01-01")).days),
                                    float((D("2011-11-25") - D("1970-01-01")).days),
                                    float((D("2012-11-23") - D("1970-01-01")).days)])]
    hol = np.isin(days, windows[0][2])
    y = y + 300 * hol
    hist, fut = slice(0, 120), slice(120, 143)
    r = additive.fit_forecast(np.array(dates)[hist], y[hist], np.array(dates)[fut],
                              additive.AdditiveSetting(0.05, 10), windows)
    err = np.abs(r["yhat"] - y[fut]).mean()
    naive = np.abs(y[fut] - y[hist].mean()).mean()
    assert err < 0.3 * naive
    assert np.allclose(r["trend"] + r["yearly"] + r["holiday"], r["yhat"])


def test_additive_tiny_store_predicts_mean():
    r = additive.fit_forecast([D("2010-02-05")], [42.0], [D("2010-02-12")],
                              additive.AdditiveSetting(), [])
    assert r["yhat"][0] == 42.0


def test_additive_stores_with_equal_weeks_are_solved_together(monkeypatch):
    days, t = np.arange(14645, 14645 + 7 * 60, 7), np.arange(60)
    totals = [100.0 + t, 500 - 2.0 * t, 90 + 20 * np.sin(t / 8), 50.0 + t[:40]]
    stores = pd.DataFrame({"Store": [1, 2, 3, 4], "days": [days] * 3 + [days[:40]], "totals": totals})
    future = [D("2011-04-01") + dt.timedelta(weeks=i) for i in range(4)]
    settings, solve, sizes = additive.SEARCH_GRID[:2], additive._fista, []
    monkeypatch.setattr(additive, "_fista", lambda X, Y, *rest: sizes.append(len(Y)) or solve(X, Y, *rest))
    got = pd.concat(additive.store_forecaster(future, settings, [])(iter([stores])))
    assert sizes == [3, 3, 1, 1] and len(got) == 4 * 4 * 2
    for row in stores.itertuples():
        dates = [D("1970-01-01") + dt.timedelta(days=int(d)) for d in row.days]
        for s in settings:
            alone = additive.fit_forecast(dates, row.totals, future, s, [])
            mine = got[(got["Store"] == row.Store) & (got["setting"] == s.name)]
            assert list(mine["Date"]) == future and np.allclose(mine["store_pred"], alone["yhat"], rtol=1e-3)


def test_additive_solver_takes_one_product_a_step(monkeypatch):
    """Every store has its own penalties, and its coefficients meet the conditions of the optimum."""
    rng = np.random.default_rng(0)
    X, Y = rng.normal(size=(60, 8)), rng.normal(size=(5, 60))
    l1, l2 = np.zeros((5, 8)), rng.uniform(0.1, 2, 5)
    l1[:, 2:5] = rng.uniform(1, 20, (5, 1))
    weights = np.r_[np.zeros(5), np.ones(3)]
    products, product = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda *a, **k: products.append(a[1].shape) or product(*a, **k))
    b = additive._fista(X, Y, l1, l2, weights, iters=2000)
    assert products == [(8, 5)] * 2000
    slope = (b @ X.T - Y) @ X + l2[:, None] * weights * b
    assert np.allclose(np.where(b != 0, slope + l1 * np.sign(b), 0), 0, atol=1e-6)
    assert (np.abs(slope) <= l1 + 1e-6).all() and (b == 0).any()


@pytest.fixture()
def small_tables(spark):
    hist = spark.createDataFrame(
        [(1, 1, D("2010-11-19"), 100.0, False), (1, 1, D("2010-11-26"), 200.0, True),
         (1, 1, D("2010-12-10"), 60.0, False), (1, 2, D("2010-11-19"), -20.0, False),
         (1, 2, D("2010-12-03"), 60.0, False), (2, 1, D("2010-11-26"), 40.0, True),
         (2, 2, D("2010-11-19"), 80.0, False)],
        "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean")
    sw = spark.createDataFrame([(1, D("2011-11-25"), 50.0, 3.0, None, None, None, None, None,
                                 200.0, 7.0, True)], STORE_WEEKS)
    si = spark.createDataFrame([(1, "A", 100), (2, "b", 50)], STORE_INFO)
    cal = spark.createDataFrame([("Thanksgiving", D("2010-11-26"), 2), ("Thanksgiving", D("2011-11-25"), 2),
                                 ("Christmas", D("2010-12-31"), 2), ("Christmas", D("2011-12-30"), 2)],
                                HOLIDAY_WEEKS)
    return hist, sw, si, cal


def test_feature_rows_of_small_case(spark, small_tables):
    hist, sw, si, cal = small_tables
    state = fit_feature_state(hist, sw, si, cal)
    rows = spark.createDataFrame(
        [(1, 1, D("2011-11-25"), True), (1, 1, D("2011-12-02"), False), (1, 2, D("2011-11-18"), False),
         (3, 1, D("2011-11-18"), False), (1, 9, D("2011-11-18"), False), (3, 9, D("2011-11-18"), False)],
        "Store bigint, Dept int, Date date, IsHoliday boolean")
    got = {(r.Store, r.Dept, r.Date): r for r in transform(rows, state).collect()}
    r = got[(1, 1, D("2011-11-25"))]
    assert (r.series_mean, r.series_holiday_mean, r.lag_52, r.lag_52_missing) == (120, 200, 200, 0)
    assert (r.week, r.t, r.wk_to_thanksgiving, r.wk_to_christmas, r.Type) == (47, 94, 0, -5, 0)
    assert r.has_markdown == 0 and r.CPI == 200.0
    r = got[(1, 1, D("2011-12-02"))]
    assert (r.lag_52, r.lag_52_missing, r.t, r.wk_to_thanksgiving) == (120, 1, 95, 1)
    assert got[(1, 2, D("2011-11-18"))].series_holiday_mean == 40.0   # known series, dept fallback
    assert got[(3, 1, D("2011-11-18"))].series_mean == 100.0 and got[(3, 1, D("2011-11-18"))].is_new_series == 1
    assert got[(1, 9, D("2011-11-18"))].series_mean == 80.0
    assert math.isclose(got[(3, 9, D("2011-11-18"))].series_mean, 520 / 7)
    assert got[(3, 9, D("2011-11-18"))].Type is None and got[(3, 9, D("2011-11-18"))].Temperature is None
    out = transform(rows, state)
    assert all(c in out.columns for c in FEATURE_COLS)


def test_rows_are_never_shuffled_by_department(spark, small_tables):
    hist, sw, si, cal = small_tables
    known = seasonal_naive(hist.repartition("Store", "Dept"), hist)
    features = transform(hist.repartition("Store", "Dept"), fit_feature_state(hist, sw, si, cal))
    for out in (known, features):
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(Store" in plan and "hashpartitioning(Dept" not in plan


def test_feature_rows_with_two_lags_and_no_markdowns(spark, small_tables):
    state = fit_feature_state(*small_tables)
    rows = spark.createDataFrame([(1, 1, D("2012-11-23"), True), (1, 1, D("2011-11-25"), True)],
                                 "Store bigint, Dept int, Date date, IsHoliday boolean")
    out = transform(rows, state, lags=(52, 104), markdowns=False)
    got = {r.Date: (r.lag_52, r.lag_52_missing, r.lag_104, r.lag_104_missing) for r in out.collect()}
    assert got == {D("2012-11-23"): (120, 1, 200, 0), D("2011-11-25"): (200, 0, 120, 1)}
    assert not [c for c in out.columns if c.lower().startswith(("md_", "markdown", "has_"))]
    assert feature_columns() == FEATURE_COLS
    assert len(feature_columns((52, 104), False)) == len(FEATURE_COLS) - 7 + 2


def test_tree_model_save_load_scores_identically(spark, small_tables, tmp_path):
    hist, sw, si, cal = small_tables
    state = fit_feature_state(hist, sw, si, cal)
    train = transform(hist, state, keep=("Weekly_Sales",)).withColumn("w", F.lit(1.0))
    params = trees.TreeParams(n_trees=3, max_depth=2)
    model = trees.fit(train, params)
    a = [r.yhat for r in trees.predict(model, train).orderBy("Store", "Dept", "Date").collect()]
    trees.save(spark, model, str(tmp_path / "m"))
    b = [r.yhat for r in trees.predict(trees.load(spark, str(tmp_path / "m")), train)
         .orderBy("Store", "Dept", "Date").collect()]
    assert a == b and all(v is not None for v in a)

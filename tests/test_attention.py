"""Patch-attention network: gradients, patches, robust windows and contexts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from panelcast.plans.common import Inputs
from panelcast.plans.series import grid_values, patch_contexts, patch_windows


def _robust(v):
    v = np.asarray(v, dtype=float)
    c = np.median(v)
    mad = np.median(np.abs(v - c))
    if mad > 0:
        return c, mad
    std = v.std()
    return c, (std * 0.6744897501960817 if std > 0 else 1.0)


def test_patch_windows_match_a_direct_build(spark):
    L, H, m = 6, 2, 3
    series = {
        (1, 1): [5.0, 1.0, 4.0, 2.0, 8.0, 7.0, 3.0, 6.0, 9.0, 0.0],   # even and odd medians
        (1, 2): [4.0, 4.0, 4.0, 4.0, 4.0, 4.0],                       # constant: spread 1
        (2, 1): [3.0, 3.0, 3.0, 9.0, 3.0, 1.0, 2.0],                  # MAD 0, std > 0
        (2, 2): [1.0, 2.0, 3.0, 4.0],                                 # too short for a window
    }
    df = spark.createDataFrame([(s, d, v) for (s, d), v in series.items()],
                               "Store bigint, Dept int, values array<double>")
    got = {(r["Store"], r["Dept"], r["e"]): r for r in
           patch_windows(df, input_len=L, horizon=H, min_weeks=m, short_weeks=0).collect()}
    want = {}
    for (s, d), v in series.items():
        for e in range(m, len(v) - H + 1):
            real = v[max(0, e - L):e]
            c, sp = _robust(real)
            x = [0.0] * (L - len(real)) + [(a - c) / sp for a in real]
            y = [(a - c) / sp for a in v[e:e + H]]
            want[(s, d, e)] = (x, y, c, sp)
    assert set(got) == set(want)
    for k, (x, y, c, sp) in want.items():
        r = got[k]
        assert np.allclose(r["x"], x) and np.allclose(r["y"], y), k
        assert math.isclose(r["center"], c) and math.isclose(r["spread"], sp), k
        assert r["w"] == [1.0] * H


def test_patch_contexts_take_the_last_weeks(spark):
    df = spark.createDataFrame([(1, 1, [1.0, 2.0, 3.0, 10.0, 20.0]), (1, 2, [7.0, 9.0])],
                               "Store bigint, Dept int, values array<double>")
    got = {r["Dept"]: r for r in patch_contexts(df, input_len=3, short_weeks=0).collect()}
    c, sp = _robust([3.0, 10.0, 20.0])
    assert np.allclose(got[1]["context"], [(3 - c) / sp, (10 - c) / sp, (20 - c) / sp])
    c, sp = _robust([7.0, 9.0])
    assert np.allclose(got[2]["context"], [0.0, (7 - c) / sp, (9 - c) / sp])
    assert math.isclose(got[2]["center"], 8.0) and math.isclose(got[2]["scale"], 1.0)


def test_grid_values_start_at_each_series_first_week(spark, odd):
    cutoff = dt.date(2011, 10, 28)
    inp = Inputs(spark, odd)
    h = inp.history.filter(F.col("Date") <= F.lit(cutoff))
    want = {(r["Store"], r["Dept"]): r for r in h.groupBy("Store", "Dept").agg(
        F.min("Date").alias("first"), F.sum("Weekly_Sales").alias("total")).collect()}
    got = {(r["Store"], r["Dept"]): r["values"] for r in grid_values(inp, cutoff).collect()}
    assert set(got) == set(want)
    for k, v in got.items():
        weeks = (cutoff - want[k]["first"]).days // 7 + 1
        assert len(v) == weeks, k
        assert math.isclose(sum(v), want[k]["total"], rel_tol=1e-9, abs_tol=1e-6), k


def test_short_series_give_windows_with_a_usable_spread(spark):
    df = spark.createDataFrame([(1, 1, [100.0, 101.0, 130.0])], "Store bigint, Dept int, values array<double>")
    rows = patch_windows(df, input_len=6, horizon=1).orderBy("e").collect()
    assert [r["e"] for r in rows] == [1, 2]
    assert rows[0]["spread"] == 10.0 and math.isclose(rows[1]["spread"], 10.05)

"""Per-store additive forecaster: piecewise-linear trend + yearly season + holidays.

A store's weekly total is modelled as

    y(t) = m + k t + sum_j d_j (t - s_j)+          trend, changepoints s_j
         + sum_n a_n sin(2 pi n D / 365.25) + b_n cos(...)   yearly season
         + sum_h c_h [week is in holiday h's lead window]  holiday effects

with ``t`` the time scaled to [0, 1] over the store's history and ``D`` days
since 1970-01-01, following Taylor and Letham (2018).  The label is divided by
its largest absolute value.  The fit is the maximum a-posteriori estimate
under the same priors: a Laplace prior of scale ``changepoint_scale`` on the
changepoint deltas (an L1 penalty) and normal priors of scale 10 on the
season and holiday terms (a ridge penalty), weighed against the residual
variance of a first ridge fit.  It is solved by accelerated proximal
gradient (FISTA) in NumPy; a store's series has one value per week, so the
problem is a few hundred numbers.

Stores with totals for the same weeks share their trend, season and holiday
columns.  They are fitted side by side, each with penalties of its own, so that
a step of the solver is one matrix product for all of them.

Spark sends each store as one row with an array of weekly totals, bounded by the
calendar length however many departments or rows the store has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEAR_DAYS = 365.25
SEASON_PRIOR = 10.0
HOLIDAY_PRIOR = 10.0


@dataclass(frozen=True)
class AdditiveSetting:
    changepoint_scale: float = 0.05
    yearly_order: int = 10

    @property
    def name(self) -> str:
        return f"cps{self.changepoint_scale}_yo{self.yearly_order}"


SEARCH_GRID = (AdditiveSetting(0.05, 10), AdditiveSetting(0.05, 20),
               AdditiveSetting(0.5, 10), AdditiveSetting(0.5, 20))


def _days(dates) -> np.ndarray:
    return (pd.to_datetime(pd.Series(dates)).values.astype("datetime64[D]").astype(np.int64)
            .astype(float))


def fourier(days: np.ndarray, order: int) -> np.ndarray:
    n = np.arange(1, order + 1)
    ang = 2 * np.pi * days[:, None] * n[None, :] / YEAR_DAYS
    return np.concatenate([np.sin(ang), np.cos(ang)], axis=1)


def holiday_matrix(days: np.ndarray, windows: list[tuple[str, int, list[float]]]) -> np.ndarray:
    """One 0/1 column per (holiday, offset): the week is one of that lead-in's Fridays."""
    if not windows:
        return np.zeros((len(days), 0))
    cols = [np.isin(days, np.asarray(ds)) for _, _, ds in windows]
    return np.stack(cols, axis=1).astype(float)


@dataclass
class Design:
    t0: float
    t1: float
    changepoints: np.ndarray
    order: int
    windows: list

    def trend(self, days):
        t = (days - self.t0) / max(self.t1 - self.t0, 1.0)
        hinge = np.maximum(t[:, None] - self.changepoints[None, :], 0.0)
        return np.concatenate([np.ones((len(t), 1)), t[:, None], hinge], axis=1)

    def blocks(self, days):
        return self.trend(days), fourier(days, self.order), holiday_matrix(days, self.windows)


def _fista(X, Y, l1, l2, weights, iters=3000):
    """For each row y of ``Y``, with its own l1 and l2:
    argmin 0.5|y - Xb|^2 + 0.5 l2 sum weights b^2 + sum l1 |b|."""
    G = X.T @ X
    # The largest eigenvalue is convex in l2, so it lies below the line through two of its values.
    top = [float(np.linalg.eigvalsh(G + np.diag(k * weights)).max()) for k in (0.0, 1.0)]
    L = (top[0] + float(l2.max()) * (top[1] - top[0])) or 1.0
    # One column for each y, and one step length for all: a gradient step is then a product
    # with ``keep``, and each penalty touches only the rows of the terms that have it.
    keep, target = np.eye(len(G)) - G / L, np.ascontiguousarray(X.T @ Y.T) / L
    rows = lambda some: slice(some.argmax(), len(some) - some[::-1].argmax()) if some.any() else slice(0)
    ridge, sparse = rows(weights > 0), rows((l1 > 0).any(axis=0))
    decay, limit = weights[ridge, None] * l2 / L, np.ascontiguousarray(l1.T[sparse]) / L
    b, z, u = np.zeros((3, *target.shape))
    shrunk, cut = np.empty_like(decay), np.empty_like(limit)
    tk = 1.0
    for _ in range(iters):
        np.matmul(keep, z, out=u)
        u[ridge] -= np.multiply(z[ridge], decay, out=shrunk)
        u += target
        np.minimum(u[sparse], limit, out=cut)
        u[sparse] -= np.maximum(cut, -limit, out=cut)
        t_new = (1 + np.sqrt(1 + 4 * tk * tk)) / 2
        np.subtract(u, b, out=z)
        z *= (tk - 1) / t_new
        z += u
        b, u, tk = u, b, t_new
    return b.T


def fit_forecasts(d: np.ndarray, Y: np.ndarray, fd: np.ndarray, setting: AdditiveSetting,
                  windows: list) -> dict[str, np.ndarray]:
    """Fit each row of ``Y``, one store's totals on the ascending days ``d``.

    Returns trend, yearly, holiday and yhat on the days ``fd``, a row for each store.
    """
    zeros = np.zeros((len(Y), len(fd)))
    if len(d) < 2:
        level = zeros + (Y if len(d) else 0.0)
        return {"trend": level, "yearly": zeros.copy(), "holiday": zeros.copy(), "yhat": level.copy()}
    scale = np.abs(Y).max(axis=1, keepdims=True)
    scale[scale == 0] = 1.0
    Ys = Y / scale
    n_cp = min(N_CHANGEPOINTS, max(len(d) - 2, 0))
    t_all = (d - d[0]) / max(d[-1] - d[0], 1.0)
    hist_cp = int(np.floor(len(d) * CHANGEPOINT_RANGE))
    idx = np.linspace(0, max(hist_cp - 1, 0), n_cp + 1).round().astype(int)[1:] if n_cp else []
    cps = t_all[idx] if len(idx) else np.zeros(0)
    design = Design(d[0], d[-1], np.asarray(cps, dtype=float), setting.yearly_order, windows)
    tr, fo, ho = design.blocks(d)
    X = np.concatenate([tr, fo, ho], axis=1)
    p_tr, p_fo = tr.shape[1], fo.shape[1]
    ridge = np.linalg.lstsq(X.T @ X + 1e-3 * np.eye(X.shape[1]), X.T @ Ys.T, rcond=None)[0]
    sigma2 = np.maximum(((Ys - (X @ ridge).T) ** 2).mean(axis=1), 1e-6)
    l1 = np.zeros((len(Y), X.shape[1]))
    l1[:, 2:p_tr] = sigma2[:, None] / setting.changepoint_scale
    weights = np.zeros(X.shape[1])
    weights[p_tr:p_tr + p_fo] = 1 / SEASON_PRIOR ** 2
    weights[p_tr + p_fo:] = 1 / HOLIDAY_PRIOR ** 2
    b = _fista(X, Ys, l1, sigma2, weights)
    ftr, ffo, fho = design.blocks(fd)
    trend = b[:, :p_tr] @ ftr.T * scale
    yearly = b[:, p_tr:p_tr + p_fo] @ ffo.T * scale
    holiday = b[:, p_tr + p_fo:] @ fho.T * scale
    return {"trend": trend, "yearly": yearly, "holiday": holiday, "yhat": trend + yearly + holiday}


def fit_forecast(hist_dates, hist_y, future_dates, setting: AdditiveSetting,
                 windows: list) -> dict[str, np.ndarray]:
    """Fit one store and return trend, yearly, holiday and yhat at ``future_dates``."""
    d, y = _days(hist_dates), np.asarray(hist_y, dtype=float)
    order = np.argsort(d)
    parts = fit_forecasts(d[order], y[order][None, :], _days(future_dates), setting, windows)
    return {name: values[0] for name, values in parts.items()}


FORECAST_SCHEMA = ("setting string, Store bigint, Date date, store_pred double, trend double, "
                   "yearly double, holiday double")


# Stores fitted side by side; their coefficients then stay in a core's cache.
STORES_AT_ONCE = 256


def store_series(totals: DataFrame) -> DataFrame:
    """(Store, days, totals): each store's weekly totals in order of time."""
    weeks = F.sort_array(F.collect_list(F.struct(F.unix_date("Date").alias("day"), "total")))
    return totals.groupBy("Store").agg(weeks.alias("weeks")).select(
        "Store", F.col("weeks.day").alias("days"), F.col("weeks.total").alias("totals"))


def store_forecaster(future: list[dt.date], settings, windows):
    """The function for ``mapInPandas``: rows of ``store_series`` in, their forecasts out."""
    future = list(future)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fd = _days(future)
        for pdf in batches:
            for _, same in pdf.groupby(pdf["days"].map(lambda d: np.asarray(d).tobytes()), sort=False):
                d = np.asarray(same["days"].iloc[0], dtype=float)
                for at in range(0, len(same), STORES_AT_ONCE):
                    part = same.iloc[at:at + STORES_AT_ONCE]
                    Y = np.stack(part["totals"].to_list()).astype(float)
                    for s in settings:
                        r = fit_forecasts(d, Y, fd, s, windows)
                        yield pd.DataFrame({
                            "setting": s.name, "Store": np.repeat(part["Store"].to_numpy(), len(future)),
                            "Date": future * len(part), "store_pred": r["yhat"].ravel(),
                            "trend": r["trend"].ravel(), "yearly": r["yearly"].ravel(),
                            "holiday": r["holiday"].ravel()})

    return run


def lead_window_lists(lead_rows) -> list[tuple[str, int, list[float]]]:
    """(holiday, offset, [days]) from rows of the lead-window table."""
    groups: dict[tuple[str, int], list[float]] = {}
    for r in lead_rows:
        groups.setdefault((r["holiday"], int(r["offset"])), []).append(
            float((r["Date"] - dt.date(1970, 1, 1)).days))
    return [(h, o, sorted(ds)) for (h, o), ds in sorted(groups.items())]

"""Boosted trees: pruning, leaf values, split counts, and searches that overlap."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelcast.models import trees
from panelcast.plans import trees as jobs
from panelcast.plans.common import Inputs

FEATURES = ("a", "b", "c")


def planted(spark, n: int = 4000):
    """Three levels a thousandfold apart, some outliers, a constant feature."""
    rng = np.random.default_rng(1)
    a, b = rng.uniform(0, 3, n), rng.uniform(0, 1, n)
    y = np.floor(a) * 5 + (b > 0.5) * 3 + rng.standard_normal(n) * 0.1 + (rng.uniform(size=n) < 0.05) * 100
    rows = pd.DataFrame({"a": a, "b": b, "c": 1.0, "Weekly_Sales": y, "scale": 1.0, "w": 1.0 + 4 * (rng.uniform(size=n) < 0.1)})
    return spark.createDataFrame(rows).repartition(2).persist()


def test_leaves_are_medians_and_limited(spark):
    data = planted(spark)
    # No model can foresee the outliers, so the error is taken over the other rows.
    error = lambda pred, name: pred.filter("Weekly_Sales < 50").agg(F.sum(F.col("w") * F.abs(F.col("Weekly_Sales") - F.col(name))) / F.sum("w")).first()[0]
    params = trees.TreeParams(n_trees=6, learning_rate=0.5, max_depth=5, leaves=7, min_rows_per_leaf=20, parallel=2)
    model = trees.fit(data, params, FEATURES)
    assert model.nodes["tree"].nunique() == 6
    leaves = model.nodes[model.nodes["feature"] < 0].groupby("tree").size()
    assert leaves.max() <= 7 and leaves.max() > 4
    assert ((model.nodes["left"] > 0) == (model.nodes["feature"] >= 0)).all()

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(data)
    plain = GBTRegressor(labelCol="Weekly_Sales", weightCol="w", lossType="absolute", maxIter=6, stepSize=0.5, maxDepth=5, seed=1).fit(vectors)
    assert error(trees.predict(model, data), "yhat") < 0.7 * error(plain.transform(vectors), "prediction")


def test_every_loss_learns(spark):
    data = planted(spark)
    for loss in ("squared", "huber"):
        model = trees.fit(data, trees.TreeParams(n_trees=8, learning_rate=0.3, max_depth=3, loss=loss, parallel=4), FEATURES)
        low, high = (trees.predict(model, data.filter(f)).agg(F.avg("yhat")).first()[0] for f in ("a < 1", "a > 2"))
        assert high - low > 1


def test_split_counts_of_a_hand_made_tree(spark, tmp_path):
    nodes = pd.DataFrame([(0, 0, 1, 0.5, 1, 4, 0.0, 9.0), (0, 1, 0, 1.5, 2, 3, 0.0, 1.0), (0, 2, -1, 0.0, -1, -1, 1.0, 0.0),
                          (0, 3, -1, 0.0, -1, -1, 2.0, 0.0), (0, 4, -1, 0.0, -1, -1, 4.0, 0.0),
                          (1, 0, 1, 0.1, 1, 2, 0.0, 2.0), (1, 1, -1, 0.0, -1, -1, 10.0, 0.0), (1, 2, -1, 0.0, -1, -1, 20.0, 0.0)],
                         columns=[c.split()[0] for c in trees.NODES.split(", ")])
    trees.save(spark, trees.TreeModel(FEATURES, 0.5, nodes), str(tmp_path / "m"))
    assert [tuple(r) for r in trees.split_counts(spark, str(tmp_path / "m")).orderBy("rank").collect()] == [("c", 0, 1), ("a", 1, 2), ("b", 2, 3)]
    rows = spark.createDataFrame([(1.0, 0.3, 0.0, 2.0), (2.0, 0.05, 0.0, 1.0), (None, 0.9, 0.0, 1.0)], "a double, b double, c double, scale double")
    got = trees.predict(trees.load(spark, str(tmp_path / "m")), rows)
    assert [r.yhat for r in got.collect()] == [43.0, 12.5, 24.5]


def test_fits_of_a_search_overlap(spark, sf0001, monkeypatch):
    spans, fit = [], trees.fit

    def timed(*args):
        start = time.monotonic()
        model = fit(*args)
        spans.append((start, time.monotonic()))
        return model

    monkeypatch.setattr(trees, "fit", timed)
    grid = {1: trees.TreeParams(n_trees=1, max_depth=2), 2: trees.TreeParams(n_trees=1, max_depth=3)}
    got = jobs.fold_search(Inputs(spark, sf0001), grid, "search_test").collect()
    assert {(r.config, r.fold) for r in got} == {(c, f) for c in (1, 2) for f in (1, 2, 3)}
    best = min(got, key=lambda r: (r.mean_wmae, r.config)).config
    assert all(r.best == (r.config == best) for r in got)
    spans.sort()
    assert any(b[0] < a[1] for a, b in zip(spans, spans[1:]))

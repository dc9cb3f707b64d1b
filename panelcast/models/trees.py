"""Global boosted-tree models on the feature matrix.

One model covers every series.  It learns ``y / scale`` with weight ``w * scale``
(``scale`` = the series' mean absolute sales, at least 1), which is the same
weighted absolute-error objective on one footing, and multiplies predictions back.

A boosting round grows several trees at a time: MLlib fits a forest to the
gradient of the loss, one job a level for all its trees.  A tree's splits are
kept, but its leaves are worked out anew from the rows that fall into them, by one
aggregation over leaf and residual: the weighted median for absolute error, the
mean for squared and the clipped mean for Huber loss.  Before that, each tree is
pruned to the wanted number of leaves, the splits that gain least first.

The model is one table of nodes.  Missing covariates become a sentinel below
every real value, so a tree can still send them down their own branch.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .features import FEATURE_COLS

MISSING = -1.0e9
LABEL = "_label"
WEIGHT = "_weight"
NODES = "tree int, node int, feature int, threshold double, left int, right int, value double, gain double"

# Residuals are counted in bins of equal ratio, a quarter of a doubling wide, on both sides of 0.
BIN_UNIT, BINS_A_DOUBLING, BINS = 1e-4, 4, 80


@dataclass(frozen=True)
class TreeParams:
    """Boosting settings; ``leaves`` limits each tree, ``parallel`` trees are grown a round."""
    n_trees: int = 800
    learning_rate: float = 0.08
    max_depth: int = 8
    subsample: float = 0.9
    feature_fraction: float = 0.8
    min_weight_per_leaf: float = 0.0
    min_rows_per_leaf: int = 1
    loss: str = "absolute"
    leaves: int | None = None
    huber_delta: float = 1.0
    max_bins: int = 64
    seed: int = 42
    parallel: int = 10

    def as_dict(self) -> dict:
        return {k: v for k, v in self.__dict__.items()}


@dataclass
class TreeModel:
    """``nodes`` has the columns of ``NODES``; a leaf has feature -1, and a tree starts at its node 0."""
    features: tuple
    base: float
    nodes: pd.DataFrame


def assembled(df: DataFrame, features=FEATURE_COLS):
    """All features as one array column."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in features])


def read_forest(text: str) -> pd.DataFrame:
    """The nodes of an MLlib forest from its printed form, parents before their children."""
    rows: list[list] = []
    tree, first, open_sides = -1, 0, []
    for line in text.splitlines()[1:]:
        line = line.strip()
        if line.startswith("Tree"):
            tree, first, open_sides = tree + 1, len(rows), []
        if not line.startswith(("If", "Predict")):
            continue
        if open_sides:
            parent, side = open_sides.pop()
            rows[parent][side] = len(rows) - first
        split = re.match(r"If \(feature (\d+) <= (\S+)\)", line)
        if split:
            open_sides += [(len(rows), 5), (len(rows), 4)]
        rows.append([tree, len(rows) - first, int(split[1]) if split else -1, float(split[2]) if split else 0.0, -1, -1, 0.0, 0.0])
    return pd.DataFrame(rows, columns=[c.split()[0] for c in NODES.split(", ")])


class Forest:
    """Node arrays of several trees, for rows given as a matrix."""

    def __init__(self, nodes: pd.DataFrame):
        start = np.flatnonzero(nodes["node"].to_numpy() == 0)
        offset = np.repeat(start, np.diff(np.append(start, len(nodes))))
        self.roots = start
        self.feature, self.threshold, self.value = (nodes[c].to_numpy() for c in ("feature", "threshold", "value"))
        self.left, self.right = (nodes[c].to_numpy() + offset for c in ("left", "right"))

    def leaf(self, x: np.ndarray, root: int) -> np.ndarray:
        """The place in the node table of each row's leaf in one tree."""
        at = np.full(len(x), root)
        rows = np.flatnonzero(self.feature[at] >= 0)
        while len(rows):
            node = at[rows]
            down = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            at[rows] = down
            rows = rows[self.feature[down] >= 0]
        return at

    def total(self, x: np.ndarray) -> np.ndarray:
        return sum((self.value[self.leaf(x, root)] for root in self.roots), np.zeros(len(x)))


def added(spark: SparkSession, nodes: pd.DataFrame):
    """A column function: the sum of all trees for an array of features."""
    held = spark.sparkContext.broadcast(Forest(nodes))

    @F.pandas_udf("double")
    def total(x: pd.Series) -> pd.Series:
        return pd.Series(held.value.total(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

    return total


def gradient(residual, params: TreeParams):
    """What a tree is fitted to, for a column or an array of residuals."""
    lib = np if isinstance(residual, np.ndarray) else F
    if params.loss == "absolute":
        return lib.sign(residual)
    if params.loss == "squared":
        return residual
    d = params.huber_delta
    return np.clip(residual, -d, d) if lib is np else F.greatest(F.lit(-d), F.least(F.lit(d), residual))


def leaf_residuals(data: DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """(at, bin, n, own, w, wr): rows, plain weight, weight and weighted residual by leaf and residual bin."""
    held = data.sparkSession.sparkContext.broadcast(Forest(nodes))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if rows.empty:
                continue
            x, r, w = np.stack(rows["x"].to_numpy()), rows["r"].to_numpy(), rows[WEIGHT].to_numpy()
            size = np.clip(np.log2(np.maximum(np.abs(r), BIN_UNIT) / BIN_UNIT) * BINS_A_DOUBLING, 0, BINS - 1).astype(int) + 1
            code = BINS + np.sign(r).astype(int) * size
            for root in held.value.roots:
                found = pd.DataFrame({"at": held.value.leaf(x, root), "bin": code, "n": 1, "own": rows["w"].to_numpy(), "w": w, "wr": w * r})
                yield found.groupby(["at", "bin"], as_index=False).sum()

    # As many rows at most as leaves times bins.
    return data.select("x", "w", WEIGHT, (F.col(LABEL) - F.col("f")).alias("r")) \
        .mapInPandas(count, "at long, bin long, n long, own double, w double, wr double") \
        .groupBy("at", "bin").agg(*[F.sum(c).alias(c) for c in ("n", "own", "w", "wr")]).toPandas()


def finish_trees(nodes: pd.DataFrame, found: pd.DataFrame, params: TreeParams) -> pd.DataFrame:
    """Prune each tree and give every leaf its value."""
    found = found.assign(g=found["w"] * gradient((found["wr"] / found["w"].where(found["w"] > 0, 1.0)).to_numpy(), params))
    sums = found.groupby("at")[["n", "own", "w", "g"]].sum().reindex(range(len(nodes)), fill_value=0.0).to_numpy(float)
    forest = Forest(nodes)
    feature, gain = forest.feature.copy(), np.zeros(len(nodes))
    parent = np.full(len(nodes), -1)
    for at in range(len(nodes) - 1, -1, -1):
        if feature[at] >= 0:
            a, b = forest.left[at], forest.right[at]
            parent[[a, b]] = at
            sums[at] = sums[a] + sums[b]
            square = lambda s: s[3] ** 2 / s[2] if s[2] > 0 else 0.0
            gain[at] = max(0.0, square(sums[a]) + square(sums[b]) - square(sums[at]))
    small = lambda at: sums[at][0] < params.min_rows_per_leaf or sums[at][1] < params.min_weight_per_leaf
    last = lambda at: feature[at] >= 0 and feature[forest.left[at]] < 0 and feature[forest.right[at]] < 0
    for root, end in zip(forest.roots, np.append(forest.roots[1:], len(nodes))):
        leaves = int((feature[root:end] < 0).sum())
        key = lambda at: (not (small(forest.left[at]) or small(forest.right[at])), gain[at], at)
        queue = [key(at) for at in range(root, end) if last(at)]
        heapq.heapify(queue)
        while queue and (not queue[0][0] or leaves > (params.leaves or end)):
            at = heapq.heappop(queue)[2]
            feature[at], gain[at], leaves = -1, 0.0, leaves - 1
            if parent[at] >= 0 and last(parent[at]):
                heapq.heappush(queue, key(parent[at]))
    # A pruned leaf's rows belong to the highest leaf above it.
    home = np.arange(len(nodes))
    for at in range(len(nodes)):
        if parent[at] >= 0 and (feature[parent[at]] < 0):
            home[at] = home[parent[at]]
    return without_cut_nodes(nodes.assign(feature=feature, gain=gain, value=leaf_values(found.assign(at=home[found["at"]]), len(nodes), params)), home)


def leaf_values(found: pd.DataFrame, size: int, params: TreeParams) -> np.ndarray:
    value = np.zeros(size)
    if params.loss != "absolute":
        total = found.groupby("at")[["w", "wr" if params.loss == "squared" else "g"]].sum()
        value[total.index] = total.iloc[:, 1] / total["w"].where(total["w"] > 0, 1.0)
        return value
    found = found.groupby(["at", "bin"], as_index=False)[["w", "wr"]].sum()
    below = found.groupby("at")["w"].cumsum()
    half = found.groupby("at")["w"].transform("sum") / 2
    median = found[below >= half].groupby("at").first()
    value[median.index] = median["wr"] / median["w"].where(median["w"] > 0, 1.0)
    return value


def without_cut_nodes(nodes: pd.DataFrame, home: np.ndarray) -> pd.DataFrame:
    """The nodes that are left, numbered anew within each tree."""
    start = np.flatnonzero(nodes["node"].to_numpy() == 0)
    offset = np.repeat(start, np.diff(np.append(start, len(nodes))))
    kept = home == np.arange(len(nodes))
    number = np.cumsum(kept) - 1
    number = number - number[offset]
    inner = nodes["feature"].to_numpy() >= 0
    side = lambda c: np.where(inner, number[np.where(inner, nodes[c].to_numpy() + offset, 0)], -1)
    return nodes.assign(node=number, left=side("left"), right=side("right"))[kept].reset_index(drop=True)


def fit(train: DataFrame, params: TreeParams = TreeParams(), features=FEATURE_COLS,
        weight: str = "w") -> TreeModel:
    """Fit on feature rows with Weekly_Sales, ``scale`` and weight column ``weight``."""
    spark = train.sparkSession
    checkpoint_dir(spark)
    data = train.select(assembled(train, features).alias("x"), (F.col("Weekly_Sales") / F.col("scale")).alias(LABEL),
                        F.col(weight).cast("double").alias("w"), (F.col(weight) * F.col("scale")).alias(WEIGHT))
    base = data.agg(F.percentile_approx(LABEL, 0.5)).first()[0] or 0.0
    data = data.withColumn("f", F.lit(base)).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[pd.DataFrame] = []
    while (done := sum(int((t["node"] == 0).sum()) for t in grown)) < params.n_trees:
        count = min(params.parallel, params.n_trees - done)
        forest = RandomForestRegressor(
            featuresCol="features", labelCol="g", weightCol=WEIGHT, numTrees=count, maxDepth=params.max_depth,
            maxBins=params.max_bins, subsamplingRate=params.subsample, featureSubsetStrategy=str(params.feature_fraction),
            minInstancesPerNode=params.min_rows_per_leaf, seed=params.seed + done, maxMemoryInMB=1024)
        target = gradient(F.col(LABEL) - F.col("f"), params).alias("g")
        nodes = read_forest(forest.fit(data.select(array_to_vector("x").alias("features"), target, WEIGHT)).toDebugString)
        nodes = finish_trees(nodes, leaf_residuals(data, nodes), params)
        # As far as ``count`` trees would go one after another.
        nodes["value"] *= (1 - (1 - params.learning_rate) ** count) / count
        grown.append(nodes.assign(tree=nodes["tree"] + done))
        after = data.withColumn("f", F.col("f") + added(spark, nodes)("x"))
        # Every tenth round cuts the chain of earlier rounds.
        after = (after.checkpoint() if len(grown) % 10 == 0 else after).persist(StorageLevel.MEMORY_AND_DISK)
        after.count()
        data.unpersist()
        data = after
    data.unpersist()
    return TreeModel(tuple(features), float(base), pd.concat(grown, ignore_index=True) if grown else read_forest(""))


def predict(model: TreeModel, df: DataFrame, out: str = "yhat") -> DataFrame:
    """Add ``out`` = model prediction times ``scale`` (never NULL)."""
    total = added(df.sparkSession, model.nodes)(assembled(df, model.features))
    return df.withColumn(out, (F.lit(model.base) + total) * F.col("scale"))


def importances(model: TreeModel) -> list[tuple[str, float]]:
    """(feature, importance) pairs: each feature's share of what all splits gain."""
    inner = model.nodes[model.nodes["feature"] >= 0]
    gain = np.bincount(inner["feature"], weights=inner["gain"], minlength=len(model.features))
    return [(f, float(x)) for f, x in zip(model.features, gain / max(gain.sum(), 1e-12))]


def save(spark: SparkSession, model: TreeModel, path: str) -> str:
    spark.createDataFrame(model.nodes, NODES).write.parquet(f"{path}/nodes")
    spark.createDataFrame([(list(model.features), model.base)], "features array<string>, base double").write.parquet(f"{path}/model")
    return path


def load(spark: SparkSession, path: str) -> TreeModel:
    head = spark.read.parquet(f"{path}/model").first()
    return TreeModel(tuple(head["features"]), head["base"],
                     spark.read.parquet(f"{path}/nodes").toPandas().sort_values(["tree", "node"], ignore_index=True))


def split_counts(spark: SparkSession, path: str) -> DataFrame:
    """(feature, splits, rank) of a saved model: how many splits use each feature, fewest first."""
    names = spark.read.parquet(f"{path}/model").select(F.posexplode("features").alias("place", "feature"))
    used = spark.read.parquet(f"{path}/nodes").filter("feature >= 0").groupBy(F.col("feature").alias("place")).agg(F.count("*").alias("splits"))
    counts = names.join(used, "place", "left").select("feature", F.coalesce("splits", F.lit(0)).cast("long").alias("splits"))
    # One row a feature, so a single ordered window is small.
    return counts.withColumn("rank", F.row_number().over(Window.orderBy("splits", "feature")))

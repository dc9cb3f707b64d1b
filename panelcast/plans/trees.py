"""Boosted-tree backtests, feature ranking, ablation and the tree submission.

Each backtest fits the feature state on its training part only, trains one
global model with holiday weights (5 on IsHoliday rows) and scores the
validation rows; scores are appended to the run-results table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import holiday_weight
from ..models import trees
from ..models.features import FEATURE_COLS, fit_feature_state, load_feature_state, \
    save_feature_state, transform
from ..operators.metrics import wmae_expr
from ..operators.splits import dev_train, dev_valid
from ..session import new_run_dir
from ..sources.sinks import append_run_results, materialize, metric_records, search_id
from ..spec import CELL_KEY, DEFAULT_DATES, BacktestDates
from .common import Inputs
from .enrichment import back_to_rows, requested_cells
from .scoring import finish_submission

MODEL = "boosted_trees"
DEFAULT = trees.TreeParams()
FOLD_GRID = {
    1: trees.TreeParams(max_depth=6, learning_rate=0.10, n_trees=800),
    2: trees.TreeParams(max_depth=8, learning_rate=0.08, n_trees=800),
    3: trees.TreeParams(max_depth=8, learning_rate=0.05, n_trees=1500),
    4: trees.TreeParams(max_depth=10, learning_rate=0.05, n_trees=1500, min_weight_per_leaf=10),
}
OBJECTIVE_GRID = {
    1: trees.TreeParams(loss="absolute", leaves=63, min_rows_per_leaf=20, n_trees=2000,
                        learning_rate=0.05),
    2: trees.TreeParams(loss="absolute", leaves=255, min_rows_per_leaf=40, n_trees=2000,
                        learning_rate=0.05),
    3: trees.TreeParams(loss="squared", leaves=127, min_rows_per_leaf=20, n_trees=2000,
                        learning_rate=0.05),
    4: trees.TreeParams(loss="huber", leaves=127, min_rows_per_leaf=20, n_trees=2000,
                        learning_rate=0.05),
}


LEAF_LIMITED = trees.TreeParams(n_trees=2000, learning_rate=0.05, leaves=127, min_rows_per_leaf=20)
FITS_AT_ONCE = 3


def feature_rows(inp: Inputs, fitted: DataFrame, rows: DataFrame, keep=()) -> DataFrame:
    state = fit_feature_state(fitted, inp.store_weeks, inp.store_info, inp.holiday_weeks)
    out = transform(rows, state, inp.dates.origin, keep=keep)
    return out.withColumn("w", holiday_weight(F.col("IsHoliday") == 1))


def fit_and_score(inp: Inputs, fitted: DataFrame, valid: DataFrame, params: trees.TreeParams,
                  features=FEATURE_COLS, run: str | None = None):
    """Train on ``fitted`` (features refitted on it) and predict ``valid``.

    The training matrix is written once, so boosting iterations read it
    instead of recomputing the feature joins.
    """
    train, valid = stored_matrices(inp, fitted, valid, run or new_run_dir(inp.spark, MODEL))
    model = trees.fit(train, params, features)
    return model, scored(model, valid)


def score(pred: DataFrame) -> DataFrame:
    return pred.agg(F.count(F.lit(1)).alias("n_valid"),
                    wmae_expr().alias("wmae"))


def boosted_tree_year_back(spark: SparkSession, data_dir: str, params: trees.TreeParams = DEFAULT,
                           dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Validation rows with y, w and the tree model's yhat.

    The WMAE is logged with the folder of the model refitted on all history.
    """
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "boosted_tree_year_back")
    h = inp.history
    _, pred = fit_and_score(inp, dev_train(h, dates), dev_valid(h, dates), params, run=run)
    pred = materialize(pred, "boosted_tree_year_back", "predictions", run)
    refit(inp, params, run)
    append_run_results(metric_records(score(pred), MODEL, "year_back", "default",
                                      params.as_dict(), state_path=run), search_id(run), data_dir)
    return pred


def leaf_limited_tree_training(spark: SparkSession, data_dir: str, params: trees.TreeParams = LEAF_LIMITED,
                               dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """How many splits of the leaf-limited year-back model use each feature, fewest first.

    The year-back error is logged with the folder of the model refitted on all history.
    """
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "leaf_limited_tree_training")
    model, pred = fit_and_score(inp, dev_train(inp.history, dates), dev_valid(inp.history, dates), params, run=run)
    trees.save(spark, model, f"{run}/year_back_model")
    result = materialize(score(pred), MODEL, "score", run)
    refit(inp, params, run)
    append_run_results(metric_records(result, MODEL, "year_back", "leaf_limited", params.as_dict(), state_path=run),
                       search_id(run), data_dir)
    return trees.split_counts(spark, f"{run}/year_back_model")


def feature_importance(spark: SparkSession, data_dir: str, params: trees.TreeParams = DEFAULT,
                       dates: BacktestDates = DEFAULT_DATES):
    inp = Inputs(spark, data_dir, dates)
    h = inp.history
    model, pred = fit_and_score(inp, dev_train(h, dates), dev_valid(h, dates), params)
    return inp, model, pred


def ranking_frame(spark: SparkSession, imp: list[tuple[str, float]]) -> DataFrame:
    df = spark.createDataFrame(imp, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy("importance", "feature"))
    return df.select("feature", "importance", rank.cast("int").alias("rank")) \
        .withColumn("weakest", F.col("rank") <= 8)


def feature_importance_ranking(spark: SparkSession, data_dir: str,
                               params: trees.TreeParams = DEFAULT,
                               dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """The 34 features ranked by the year-back model's importance, weakest first."""
    _, model, _ = feature_importance(spark, data_dir, params, dates)
    return ranking_frame(spark, trees.importances(model))


def boosted_tree_feature_ablation(spark: SparkSession, data_dir: str,
                                  params: trees.TreeParams = DEFAULT,
                                  dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Year-back WMAE with all features and without the eight weakest."""
    inp, model, pred = feature_importance(spark, data_dir, params, dates)
    imp = sorted(trees.importances(model), key=lambda kv: (kv[1], kv[0]))
    weak = [f for f, _ in imp[:8]]
    kept = [f for f in FEATURE_COLS if f not in weak]
    h = inp.history
    _, pred2 = fit_and_score(inp, dev_train(h, dates), dev_valid(h, dates), params, kept)
    rows = []
    for variant, n, dropped, p in (("all", len(FEATURE_COLS), [], pred),
                                   ("ablated", len(kept), weak, pred2)):
        rows.append(score(p).select(F.lit(variant).alias("variant"), F.lit(n).alias("n_features"),
                                    F.array(*[F.lit(x) for x in dropped]).cast("array<string>")
                                    .alias("dropped"), "wmae"))
    out = materialize(rows[0].unionByName(rows[1]), "boosted_tree_feature_ablation")
    for variant, dropped in (("all", []), ("ablated", weak)):
        append_run_results(metric_records(out.filter(F.col("variant") == variant), MODEL,
                                          "year_back_ablation", variant,
                                          {"dropped": ",".join(dropped)}), data_set=data_dir)
    return out


def stored_matrices(inp: Inputs, fitted: DataFrame, valid: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Training and validation features with state from ``fitted``, written once for any number of fits."""
    rows = lambda part: feature_rows(inp, fitted, part, keep=("Weekly_Sales",))
    name = uuid.uuid4().hex[:12]
    return (materialize(rows(fitted), MODEL, f"train_{name}", run), materialize(rows(valid), MODEL, f"valid_{name}", run))


def scored(model: trees.TreeModel, valid: DataFrame) -> DataFrame:
    return trees.predict(model, valid).select(*CELL_KEY, F.col("Weekly_Sales").alias("y"), "w", "yhat")


def fold_search(inp: Inputs, grid: dict, job: str, loss_names: bool = False, at_once: int = FITS_AT_ONCE) -> DataFrame:
    """Fit every setting of ``grid`` on every fold; the lowest mean error is best.

    A fold's features are stored once.  Several fits run at a time, each in its own
    scheduler pool: a tree level is a short job that leaves most of a cluster idle.
    """
    spark, h = inp.spark, inp.history
    run = new_run_dir(spark, job)
    folds = {f.fold: stored_matrices(inp, h.filter(F.col("Date") < F.lit(f.valid_start)),
                                     h.filter(F.col("Date").between(F.lit(f.valid_start), F.lit(f.valid_end))), run)
             for f in inp.dates.expanding_folds()}

    def fit_one(config: int, fold: int) -> tuple:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"{job}_{config}_{fold}")
        train, valid = folds[fold]
        params = grid[config]
        return config, fold, materialize(score(scored(trees.fit(train, params), valid)), job, f"score_{config}_{fold}", run)

    with ThreadPoolExecutor(at_once) as pool:
        tasks = [pool.submit(inheritable_thread_target(spark)(fit_one), config, fold) for config in grid for fold in folds]
        rows = []
        # Results are appended one after another, as each fit ends.
        for config, fold, result in (t.result() for t in tasks):
            append_run_results(metric_records(result, MODEL, f"fold_{fold}", str(config), grid[config].as_dict()),
                               search_id(run), inp.tables.data_dir)
            rows.append((config, fold, grid[config].loss, result.first()["wmae"]))
    out = spark.createDataFrame(rows, "config int, fold int, loss string, wmae double") \
        .withColumn("mean_wmae", F.avg("wmae").over(Window.partitionBy("config")))
    first = F.first("config").over(Window.orderBy("mean_wmae", "config").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = out.withColumn("best", F.col("config") == first)
    return out if loss_names else out.drop("loss")


def boosted_tree_fold_search(spark: SparkSession, data_dir: str,
                             dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return fold_search(Inputs(spark, data_dir, dates), FOLD_GRID, "boosted_tree_fold_search")


def boosted_tree_objective_search(spark: SparkSession, data_dir: str,
                                  dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    return fold_search(Inputs(spark, data_dir, dates), OBJECTIVE_GRID,
                       "boosted_tree_objective_search", loss_names=True)


def refit(inp: Inputs, params: trees.TreeParams, run: str) -> None:
    """Fit the feature state and the model on all history and save both in ``run``."""
    h = inp.history
    save_feature_state(fit_feature_state(h, inp.store_weeks, inp.store_info, inp.holiday_weeks),
                       f"{run}/feature_state")
    state = load_feature_state(inp.spark, f"{run}/feature_state")
    train = transform(h, state, inp.dates.origin, keep=("Weekly_Sales",)).withColumn(
        "w", holiday_weight(F.col("IsHoliday") == 1))
    train = materialize(train, MODEL, "refit_train", run)
    trees.save(inp.spark, trees.fit(train, params), f"{run}/model")


def saved_predictions(inp: Inputs, run: str) -> DataFrame:
    """Every requested cell with ``p`` from the state and model that ``refit`` saved in ``run``."""
    model = trees.load(inp.spark, f"{run}/model")
    state = load_feature_state(inp.spark, f"{run}/feature_state")
    feats = transform(requested_cells(inp.score_rows), state, inp.dates.origin)
    return trees.predict(model, feats).select(*CELL_KEY, F.coalesce("yhat", F.lit(0.0)).alias("p"))


def boosted_tree_submission(spark: SparkSession, data_dir: str, params: trees.TreeParams = DEFAULT,
                            dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Refit features and model on all history, save both, reload and score raw rows."""
    inp = Inputs(spark, data_dir, dates)
    run = new_run_dir(spark, "boosted_tree_submission")
    refit(inp, params, run)
    rows = back_to_rows(inp.score_rows, saved_predictions(inp, run))
    return finish_submission(spark, inp.score_rows, rows, run)

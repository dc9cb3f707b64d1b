"""Champion selection across model families and batch scoring with the champion.

Selection runs the year-back backtest of each family it is told to run and ranks
the newest year-back score of every family in the run-results table, so families
whose search takes long can be searched by jobs of their own.  The winner is then
fitted on all history, and its state is saved and entered in the same table.

Batch scoring looks up that entry, loads the state and scores every requested
row; it trains nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..models.attention import PatchAttention
from ..models.neural import DLinear, NBeats, forecast, params_from_frame
from ..operators.hierarchy import allocate
from ..operators.naive import fit_naive_state, score_naive
from ..session import new_run_dir
from ..sources.sinks import append_run_results, materialize, metric_records, read_run_results, search_id, write_table
from ..spec import CELL_KEY, DEFAULT_DATES, BacktestDates
from . import additive, baseline, neural, scoring, trees
from .common import Inputs
from .enrichment import back_to_rows, requested_cells

# The split under which the winner's saved state stands in the run-results table.
CHAMPION = "champion"

# The year-back search of each family, and those that are quick enough to run with every selection.
SEARCHES = {
    "seasonal_naive": baseline.seasonal_naive_year_back,
    "store_additive": additive.store_additive_year_back,
    "decomposition_linear": neural.decomposition_kernel_search,
    "residual_stack": neural.residual_stack_training,
    "patch_attention": neural.patch_attention_training,
    "boosted_trees": trees.boosted_tree_year_back,
}
QUICK = ("seasonal_naive", "store_additive", "decomposition_linear")
SERIES_MODELS = ("decomposition_linear", "residual_stack", "patch_attention")


def ranked_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's best year-back score among its latest search over ``data_dir``."""
    rr = read_run_results(spark).filter(
        (F.col("split") == "year_back") & (F.col("metric") == "wmae") & F.col("model").isin(*SEARCHES)
        & F.col("value").isNotNull() & (F.col("data_set") == data_dir))
    per_run = rr.withColumn("_t", F.max("logged_at").over(Window.partitionBy("model", "run_id")))
    newest = per_run.withColumn("_r", F.dense_rank().over(
        Window.partitionBy("model").orderBy(F.desc("_t"))))
    newest = newest.filter(F.col("_r") == 1)
    best = newest.withColumn("_b", F.row_number().over(
        Window.partitionBy("model").orderBy("value", "config"))).filter(F.col("_b") == 1)
    rank = F.row_number().over(Window.orderBy("value", "model"))
    return best.select("model", "config", F.col("value").alias("wmae"),
                       rank.cast("int").alias("rank")).withColumn("champion", F.col("rank") == 1) \
        .select("model", "config", "wmae", "rank", "champion")


def champion_selection(spark: SparkSession, data_dir: str, dates: BacktestDates = DEFAULT_DATES,
                       families: tuple = QUICK) -> DataFrame:
    """Families ranked by year-back WMAE; the first is the champion, fitted on all history and saved.

    ``families`` are searched now; the others count with their newest logged score.
    """
    run = new_run_dir(spark, "champion_selection")
    # The quick searches and the final fit all read the history, several times each.
    inp = Inputs.with_stored_history(spark, data_dir, dates, run)
    for family in families:
        SEARCHES[family](spark, data_dir, dates=dates, **({"inp": inp} if family in QUICK else {}))
    write_table(ranked_families(spark, data_dir), f"{run}/ranking")
    ranking = spark.read.parquet(f"{run}/ranking")
    best = ranking.filter("champion")
    winner = best.first()
    save_champion(inp, winner["model"], winner["config"], f"{run}/state")
    append_run_results(metric_records(best, winner["model"], CHAMPION, winner["config"], {}, state_path=f"{run}/state"),
                       search_id(run), data_dir)
    return ranking


def network(family: str, config: str):
    """The network that a configuration name stands for."""
    if family == "residual_stack":
        blocks, width = neural.RESIDUAL_GRID[int(config.split("_")[-1]) - 1]
        return NBeats(n_blocks=blocks, width=width)
    if family == "patch_attention":
        return PatchAttention(*neural.patch_config(config), neural.PATCH_HEADS)
    return DLinear(kernel=int(config.split("_")[-1]))


def save_champion(inp: Inputs, family: str, config: str, path: str) -> None:
    """Fit a family on all history and save in ``path`` all that scoring needs."""
    spark = inp.spark
    if family == "seasonal_naive":
        scoring.save_state(fit_naive_state(inp.history), path)
    elif family == "store_additive":
        additive.refit(inp, next(s for s in additive.SEARCH_GRID if s.name == config), path)
    elif family == "patch_attention":
        neural.patch_attention_final(inp, config, path)
    elif family in SERIES_MODELS:
        net = network(family, config)
        batch = neural.SMALL_BATCH if family == "residual_stack" else 1024
        neural.save_network(inp, net, neural.train_final(inp, net, batch, neural.EPOCHS, path, config).params, path)
    elif family == "boosted_trees":
        trees.refit(inp, trees.LEAF_LIMITED if config == "leaf_limited" else trees.DEFAULT, path)
    else:
        raise ValueError(f"no saved state for {family}")
    if family in SERIES_MODELS:
        # A series model counts its steps from the last week it has seen.
        write_table(spark.createDataFrame([(inp.last_week,)], "last_week date"), f"{path}/origin")


def champion_predictions(inp: Inputs, family: str, config: str, path: str) -> DataFrame:
    """``p`` for every requested cell from the state saved in ``path``."""
    spark, rows = inp.spark, requested_cells(inp.score_rows)
    saved = lambda name: spark.read.parquet(f"{path}/{name}")
    if family == "seasonal_naive":
        return score_naive(rows, scoring.load_state(spark, path))
    if family == "store_additive":
        return allocate(rows, saved("store_forecast"), saved("shares")).withColumn("p", F.col("yhat"))
    if family == "boosted_trees":
        return trees.saved_predictions(inp, path)
    fc = materialize(forecast(saved("context"), network(family, config), params_from_frame(saved("weights"))), "champion_forecast")
    answers = neural.answer_by_step(rows.select(*CELL_KEY), fc, F.lit(saved("origin").first()["last_week"]))
    return rows.join(answers, list(CELL_KEY), "left").withColumn("p", F.coalesce("yhat", F.lit(0.0)))


def saved_champion(spark: SparkSession, data_dir: str):
    """The newest champion entered for ``data_dir`` (model, config, state_path), or None."""
    return read_run_results(spark).filter((F.col("split") == CHAMPION) & (F.col("data_set") == data_dir)) \
        .orderBy(F.desc("logged_at")).first()


def champion_batch_scoring(spark: SparkSession, data_dir: str,
                           dates: BacktestDates = DEFAULT_DATES) -> DataFrame:
    """Score every raw requested row with the saved champion; write submission and summaries.

    Only where no champion was ever chosen for this data set is one selected first.
    """
    inp = Inputs(spark, data_dir, dates)
    if saved_champion(spark, data_dir) is None:
        champion_selection(spark, data_dir, dates)
    champion = saved_champion(spark, data_dir)
    run = new_run_dir(spark, "champion_batch_scoring")
    scored = champion_predictions(inp, champion["model"], champion["config"], champion["state_path"])
    rows = back_to_rows(inp.score_rows, scored.select(*CELL_KEY, "p"))
    out = scoring.finish_submission(spark, inp.score_rows, rows, run)
    pred = spark.read.parquet(f"{run}/predictions")
    hist = inp.history.groupBy("Date").agg((F.sum("Weekly_Sales") / 1e6).alias("total_millions"))
    fc = pred.groupBy("Date").agg((F.sum("Weekly_Sales") / 1e6).alias("total_millions"))
    write_table(hist.select(F.lit("history").alias("kind"), "Date", "total_millions")
                .unionByName(fc.select(F.lit("forecast").alias("kind"), "Date", "total_millions")),
                f"{run}/weekly_totals")
    write_table(pred.agg(F.count(F.lit(1)).alias("n_rows"), F.min("Weekly_Sales").alias("min_pred"),
                         F.avg("Weekly_Sales").alias("mean_pred"),
                         F.max("Weekly_Sales").alias("max_pred"),
                         F.avg((F.col("Weekly_Sales") < 0).cast("double")).alias("negative_share")),
                f"{run}/prediction_summary")
    return out

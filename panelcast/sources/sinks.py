"""Writers: materialised results, the run-results table, state and submissions.

Every writer puts its output in a folder that did not exist before (see
``session.new_run_dir``), so no run replaces what another left behind.  The
run-results table is shared and only ever appended to.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_dir, workspace

RUN_RESULTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("config", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metric", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("state_path", T.StringType()),
    T.StructField("data_set", T.StringType()),
])


def run_results_path(spark: SparkSession) -> str:
    return f"{workspace(spark)}/run_results"


def write_table(df: DataFrame, path: str, partition_by: tuple = ()) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def materialize(df: DataFrame, job: str, name: str = "result",
                run_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = f"{run_dir or new_run_dir(spark, job)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def params_map(params: dict):
    if not params:
        return F.create_map().cast("map<string,string>")
    kv = []
    for k, v in params.items():
        kv += [F.lit(str(k)), F.lit(str(v))]
    return F.create_map(*kv)


def append_run_results(records: DataFrame, run_id: str | None = None,
                       data_set: str | None = None) -> str:
    """Append run records to the shared run-results table.

    ``records`` has columns model, split, config, params, metric, step, value
    and optionally state_path.  All records of one search share a ``run_id``;
    ``data_set`` names the folder that was read.  Returns the run id written.
    """
    spark = records.sparkSession
    run_id = run_id or uuid.uuid4().hex
    if "state_path" not in records.columns:
        records = records.withColumn("state_path", F.lit(None).cast("string"))
    out = records.select(
        F.lit(run_id).alias("run_id"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("logged_at"),
        F.col("model").cast("string"), F.col("split").cast("string"),
        F.col("config").cast("string"),
        F.col("params").cast("map<string,string>"),
        F.col("metric").cast("string"), F.col("step").cast("int"),
        F.col("value").cast("double"), F.col("state_path").cast("string"),
        F.lit(data_set).cast("string").alias("data_set"))
    out.write.mode("append").parquet(run_results_path(spark))
    return run_id


def metric_records(result: DataFrame, model: str, split: str, config: str,
                   params: dict, metric_col: str = "wmae", metric: str = "wmae",
                   step_col: str | None = None, state_path: str | None = None) -> DataFrame:
    """Run records built from a (small, materialised) result table."""
    return result.select(
        F.lit(model).alias("model"), F.lit(split).alias("split"),
        F.lit(config).alias("config"), params_map(params).alias("params"),
        F.lit(metric).alias("metric"),
        (F.col(step_col) if step_col else F.lit(None)).cast("int").alias("step"),
        F.col(metric_col).cast("double").alias("value"),
        F.lit(state_path).cast("string").alias("state_path"))


def read_run_results(spark: SparkSession) -> DataFrame:
    return read_or_empty(spark, run_results_path(spark), RUN_RESULTS)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one if the path does not exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def search_id(run_dir: str) -> str:
    """The run id that the records of a run folder share."""
    return run_dir.rstrip("/").rsplit("/", 1)[-1]


def write_submission(pred: DataFrame, path: str) -> str:
    """Write ``Id, Weekly_Sales`` as CSV with a header (one file per partition)."""
    pred.select("Id", "Weekly_Sales").write.mode("errorifexists") \
        .option("header", True).csv(path)
    return path

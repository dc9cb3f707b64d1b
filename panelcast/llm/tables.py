"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir, ship_package
from ..sources.sinks import write_table

# Texts sent to a Python worker at a time.  Spark's default of 64 MB is held
# several times over, by the worker and by the executor's own buffers.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus in ``data_dir``; Python workers get this package."""
    ship_package(spark)
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: lineage ends there,
    so a lost executor costs no recomputation of what came before."""
    spark = df.sparkSession
    spark.conf.set(BATCH_CONF, str(BATCH_BYTES))
    path = write_table(df, f"{new_run_dir(spark, 'llm')}/{name}")
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

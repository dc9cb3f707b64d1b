"""Streaming ingest of weekly-sales deliveries.

Deliveries land as Parquet files in a landing folder.  One Structured
Streaming query reads them with the declared schema and keeps, in Spark's
checkpointed state store, the holding row of every cell (Store, Dept, Date):
the latest ``loaded_at``, then the larger value.  No watermark is set, so a
row is applied however late it arrives.

Each micro-batch (``foreachBatch``) appends three things, all tagged with the
batch id and a fresh attempt id:

* ``cells``: the cells whose holding row the batch touched, with that row;
* ``deltas``: per sales week, the change of the chain total and cell count
  (new holding value minus the value the cell held before this batch), so a
  restated cell replaces its old value instead of adding to it;
* ``quarantine``: unusable rows (NULL or NaN sales, non-Friday dates).

Nothing is ever overwritten.  A batch replayed after a stop writes the same
content again under a new attempt id; readers keep one completed attempt per batch id
(the cell table is idempotent anyway: its reader takes the holding row per
cell), so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.history import nan_to_null, unusable_reason
from ..sources.sinks import read_or_empty
from ..sources.tables import WEEKLY_SALES
from ..spec import CELL_KEY



def holding():
    """Ordering of a cell's rows: latest delivery, then larger value."""
    return F.struct("loaded_at", "Weekly_Sales", "IsHoliday")


def _paths(out_dir: str) -> dict[str, str]:
    return {k: f"{out_dir}/{k}" for k in ("cells", "deltas", "commits", "quarantine")}


_read = read_or_empty


CELL_SCHEMA = ("Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean, "
               "loaded_at timestamp, batch_id bigint, attempt string")
DELTA_SCHEMA = "Date date, d_total double, d_cells bigint, batch_id bigint, attempt string"


COMMIT_SCHEMA = "batch_id bigint, attempt string"


def one_attempt_per_batch(df: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep, for each batch id, the rows of one completed attempt."""
    done = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(done, ["batch_id", "attempt"], "left_semi")


def holding_rows(cells: DataFrame) -> DataFrame:
    """The holding row of each cell among recorded cell updates."""
    r = F.max(holding()).alias("r")
    return (cells.groupBy(*CELL_KEY).agg(r)
            .select(*CELL_KEY, "r.Weekly_Sales", "r.IsHoliday", "r.loaded_at"))


def _write_batch(out_dir: str):
    paths = _paths(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = uuid.uuid4().hex
        tag = [F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt")]
        changed = batch.select(*CELL_KEY, "r.Weekly_Sales", "r.IsHoliday", "r.loaded_at").persist()
        dates = changed.select("Date").distinct()
        before = _read(spark, paths["cells"], CELL_SCHEMA).filter(F.col("batch_id") < batch_id)
        before = holding_rows(before.join(F.broadcast(dates), "Date", "left_semi"))
        delta = (changed.alias("n").join(before.alias("o"), list(CELL_KEY), "left")
                 .groupBy("Date").agg(
                     F.sum(F.col("n.Weekly_Sales") - F.coalesce(F.col("o.Weekly_Sales"), F.lit(0.0)))
                     .alias("d_total"),
                     F.count_if(F.col("o.Weekly_Sales").isNull()).alias("d_cells")))
        changed.select("*", *tag).write.mode("append").partitionBy("Date").parquet(paths["cells"])
        delta.select("Date", "d_total", "d_cells", *tag).write.mode("append").parquet(paths["deltas"])
        # Written last: only attempts listed here are complete.
        spark.range(1).select(*tag).write.mode("append").parquet(paths["commits"])
        changed.unpersist()

    return handle


def start_sales_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the ingest over every file now in ``landing_dir``; returns the queries.

    Two queries share the source: the stateful cell query and the quarantine
    query (a plain append to Spark's exactly-once file sink).  Both process
    what is available and stop (``availableNow``).
    """
    # One state row per cell outgrows the heap; this store keeps them on disk.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(WEEKLY_SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_dir).withColumn("Weekly_Sales", nan_to_null("Weekly_Sales"))
    reason = unusable_reason(raw)
    usable = raw.filter(reason.isNull())
    cells = usable.groupBy(*CELL_KEY).agg(F.max(holding()).alias("r"))
    q1 = (cells.writeStream.outputMode("update")
          .option("checkpointLocation", f"{checkpoint}/cells")
          .foreachBatch(_write_batch(out_dir)).trigger(availableNow=True).start())
    bad = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/quarantine")
          .trigger(availableNow=True).start(_paths(out_dir)["quarantine"]))
    return [q1, q2]


def run_until_done(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def current_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed history table: one holding row per cell."""
    return holding_rows(_read(spark, _paths(out_dir)["cells"], CELL_SCHEMA))


def current_weekly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Chain totals per week from the recorded deltas (one attempt per batch)."""
    paths = _paths(out_dir)
    deltas = one_attempt_per_batch(_read(spark, paths["deltas"], DELTA_SCHEMA),
                                   _read(spark, paths["commits"], COMMIT_SCHEMA))
    return (deltas.groupBy("Date").agg(F.sum("d_total").alias("total"),
                                       F.sum("d_cells").cast("bigint").alias("n_cells"))
            .filter(F.col("n_cells") > 0))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, _paths(out_dir)["quarantine"],
                 "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean, "
                 "loaded_at timestamp, reason string")

"""Tower-frequency counts kept up to date as call workbook rows arrive.

A streaming aggregation holds the running count per (statement, cell, carrier)
in the state store. In update mode each micro-batch emits only the groups it
changed; they are written to a partition named by the batch id, replacing any
earlier attempt of the same batch, so a replay after a restart is idempotent.
The table view takes each group's count from its latest batch and attaches the
towers, exactly as the batch job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cdrkit.functions.ids import stable_id
from cdrkit.operators.calls import cell_and_carrier, without_data_sessions
from cdrkit.plans.towers import TOWER_KEYS, tower_side
from cdrkit.sinks.batches import committed_batches, write_batch

GROUP = ["ticket_id", *TOWER_KEYS]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

COUNT_COLUMNS = "ticket_id string, station_code bigint, plot_code bigint, operator int, call_num bigint"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming aggregation state in RocksDB (off-heap, spills to local disk) unless the
    session already chose a provider. It takes effect for new checkpoints only."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_station_frequency_stream(spark: SparkSession, inbox: str, schema: StructType,
                                   counts_path: str, checkpoint: str,
                                   available_now: bool = True,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(inbox)
    counts = (cell_and_carrier(without_data_sessions(rows))
              .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("call_num")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_path, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def station_frequency_view(spark: SparkSession, counts_path: str, towers: DataFrame) -> DataFrame:
    """Latest count of every group, with the matching towers (left join)."""
    updates = committed_batches(spark, counts_path, COUNT_COLUMNS)
    latest = F.max_by(F.col("call_num"), F.col("batch_id")).alias("call_num")
    counts = updates.groupBy(*GROUP).agg(latest)
    joined = counts.join(tower_side(towers), TOWER_KEYS, "left")
    return joined.select(
        stable_id("ticket_id", *TOWER_KEYS, "tower_id").alias("station_frequency_id"),
        "ticket_id", "station_code", "plot_code", "operator", "call_num",
        "latitude", "longitude", "station_place")

"""Placing records into training shards through fixed virtual slots.

A record hashes into one of a fixed number of slots. Which shard a slot belongs
to is a small table with versions. Rebalancing adds a version that moves as few
slots as it can, so most records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.sinks.scratch import stored
from cdrkit.session import scratch_path
from cdrkit.sources.tables import read_table

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record key. A null key has a slot like any other value."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot: str = "virtual_slot", size: str = "size", slots: int = SLOTS) -> DataFrame:
    """(slot, bytes, records) for every slot, empty ones included."""
    loads = records.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(loads, "slot", "left").select("slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                                                    F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def rebalance(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A new slot map (version, slot, shard, bytes, records) with near-equal bytes per shard.

    ``current`` is the map in force, or None for the first one. A shard keeps its
    slots, largest first, up to an equal share of all bytes. The other slots, and
    those of shards that no longer exist, go one by one, largest first, to the
    shard that is lightest at that moment. The slot table has a fixed number of
    rows, so this last step works on one small row.
    """
    if current is None:
        placed = loads.select("*", F.lit(None).cast("int").alias("old"), F.lit(0).alias("version"))
    else:
        old = current.select("slot", F.col("shard").alias("old"), "version")
        placed = loads.join(old, "slot", "left")
    placed = placed.withColumn("old", F.when(F.col("old") < shards, F.col("old")))
    in_shard = Window.partitionBy("old").orderBy(F.desc("bytes"), "slot")
    share = F.sum("bytes").over(Window.partitionBy()) / F.lit(shards)
    placed = (placed.withColumn("share", share).withColumn("filled", F.sum("bytes").over(in_shard))
              .withColumn("kept", F.when(F.col("old").isNotNull() & (F.col("filled") <= F.col("share")), F.col("old"))))
    row = placed.groupBy().agg(
        F.max("version").alias("version"),
        F.sort_array(F.collect_list(F.struct("bytes", "slot", "records", "kept")), asc=False).alias("slots"))
    kept_load = f"""transform(sequence(0, {shards - 1}), k -> aggregate(slots, 0L,
        (t, s) -> t + if(s.kept = k, s.bytes, 0L)))"""
    place = f"""aggregate(slots,
        struct({kept_load} AS loads, cast(array() AS array<int>) AS shards),
        (acc, s) -> named_struct(
            'loads', if(s.kept IS NULL,
                transform(acc.loads, (b, k) -> b + if(k + 1 = array_position(acc.loads, array_min(acc.loads)), s.bytes, 0L)),
                acc.loads),
            'shards', array_append(acc.shards,
                coalesce(s.kept, cast(array_position(acc.loads, array_min(acc.loads)) - 1 AS int)))),
        acc -> acc.shards)"""
    return (row.select("version", F.arrays_zip("slots", F.expr(place).alias("shard")).alias("z"))
            .select((F.col("version") + 1).cast("int").alias("version"), F.explode("z").alias("z"))
            .select("version", "z.slots.slot", "z.shard", "z.slots.bytes", "z.slots.records"))


def save_slot_map(slot_map: DataFrame, path: str) -> None:
    """Append one version of the map; earlier versions stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, by default the latest."""
    versions = spark.read.parquet(path)
    wanted = versions.agg(F.max("version")).first()[0] if version is None else version
    return versions.filter(F.col("version") == wanted)


def has_slot_map(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str], slot: str = "virtual_slot") -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0.

    Records are numbered inside their virtual slot and then shifted by the
    records of the shard's earlier slots, so no task sees a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select(F.col("slot").alias(slot), "shard",
                             F.coalesce(F.sum("records").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(slot).orderBy(*order)
    return (records.withColumn("_at", F.row_number().over(within) - 1)
            .join(starts, slot).withColumn("slot", F.col("_start") + F.col("_at")).drop("_start", "_at"))


def shard_documents(docs: DataFrame, shards: int = 8, map_path: str | None = None) -> DataFrame:
    """Place documents into ``shards`` shards of near-equal bytes.

    A document counts the UTF-8 bytes of its text plus one; a null text counts one
    and has the checksum of an empty text. Repeated rows are placed one by one.
    The slot map is stored at ``map_path`` (by default in the scratch folder); if
    that folder already holds a map, the new version starts from it.
    """
    text = F.coalesce("text", F.lit(""))
    records = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                 F.crc32(text).alias("text_crc32"), virtual_slot(F.col("doc_id")).alias("virtual_slot")),
                     "shard-records")
    spark = docs.sparkSession
    current = load_slot_map(spark, map_path) if map_path and has_slot_map(spark, map_path) else None
    path = map_path or scratch_path(spark, "slot-map")
    save_slot_map(rebalance(slot_loads(records), shards, current), path)
    placed = place_records(records, load_slot_map(spark, path), ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot", "virtual_slot")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

"""Binary row keys for tower ids: hash-prefixed, partition-prefixed, and their decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrkit.functions.keys import hash_prefixed_key_hex, key_to_long, modulo_bucket, modulo_key_hex
from cdrkit.sources.tables import read_table

DEFAULT_MILLIS = 1704067200000


def hash_prefixed_keys(towers: DataFrame, millis: int = DEFAULT_MILLIS) -> DataFrame:
    return towers.select("id", hash_prefixed_key_hex("id", millis).alias("key_hex"))


def modulo_keys(towers: DataFrame, partitions: int = 20) -> DataFrame:
    return towers.select("id", modulo_bucket("id", partitions).alias("bucket"),
                         modulo_key_hex("id", partitions).alias("key_hex"))


def recovered_ids(towers: DataFrame, millis: int = DEFAULT_MILLIS, partitions: int = 20) -> DataFrame:
    """Both key kinds built from the ids, then decoded back from their last 8 bytes."""
    keys = towers.select("id", F.explode(F.array(
        F.struct(F.lit("hash").alias("kind"), hash_prefixed_key_hex("id", millis).alias("k")),
        F.struct(F.lit("modulo").alias("kind"), modulo_key_hex("id", partitions).alias("k")))).alias("_k"))
    return keys.select("id", F.col("_k.kind").alias("kind"),
                       key_to_long(F.unhex(F.col("_k.k"))).alias("recovered"))


def hash_prefixed_keys_job(spark, folder): return hash_prefixed_keys(read_table(spark, folder, "towers"))
def modulo_keys_job(spark, folder): return modulo_keys(read_table(spark, folder, "towers"))
def key_to_long_job(spark, folder): return recovered_ids(read_table(spark, folder, "towers"))


def _be(expr: str, nbytes: int) -> str:
    return f"lpad(printf('%X', {expr}), {nbytes * 2}, '0')"


HASH_PREFIXED_KEYS_SQL = f"""
SELECT id, upper(hex(substr(md5(unhex({_be('id & 4294967295', 4)} || {_be(f'{DEFAULT_MILLIS} & 4294967295', 4)})), 1, 8))
                 || {_be('id', 8)}) AS key_hex
FROM towers
"""

MODULO_KEYS_SQL = f"""
SELECT id, CAST(((id % 20) + 20) % 20 AS BIGINT) AS bucket,
       {_be('((id % 20) + 20) % 20', 8)} || {_be('id', 8)} AS key_hex
FROM towers
"""

KEY_TO_LONG_SQL = "SELECT id, 'hash' AS kind, id AS recovered FROM towers UNION ALL SELECT id, 'modulo', id FROM towers"

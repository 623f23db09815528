"""Row-key builders for the wide-column call table and its range layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def natural_key(user: Column | str, date: Column | str, time: Column | str) -> Column:
    """``user_date_time``; a missing part becomes the text 'null'."""
    return F.concat_ws("_", *[F.coalesce(_c(c), F.lit("null")) for c in (user, date, time)])


def record_salt(cols: list[Column | str], buckets: int) -> Column:
    """A salt in [0, buckets) that is a function of the whole record."""
    return F.pmod(F.xxhash64(*[_c(c) for c in cols]), F.lit(buckets))


def salt_prefix(salt: Column) -> Column:
    """32 lower-case hex digits of MD5 over the salt as 4 big-endian bytes."""
    return F.md5(F.unhex(F.lpad(F.hex(salt.cast("bigint")), 8, "0")))


def salted_key(salt: Column, user: Column | str, date: Column | str, time: Column | str,
               compact: bool = False) -> Column:
    """``<md5>_user_date_time``, or ``<md5>userdatetime`` when compact."""
    if compact:
        return F.concat(salt_prefix(salt),
                        *[F.coalesce(_c(c), F.lit("null")) for c in (user, date, time)])
    return F.concat(salt_prefix(salt), F.lit("_"), natural_key(user, date, time))


def _be32_hex(value: Column) -> Column:
    return F.lpad(F.hex(value.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")


def _be64_hex(value: Column) -> Column:
    return F.lpad(F.hex(value.cast("bigint")), 16, "0")


def hash_prefix(id_col: Column | str, millis: Column | int) -> Column:
    """First 8 hex characters of MD5(low 4 bytes of id, low 4 bytes of millis), big-endian."""
    m = F.lit(millis).cast("bigint") if isinstance(millis, int) else millis.cast("bigint")
    raw = F.unhex(F.concat(_be32_hex(_c(id_col).cast("bigint")), _be32_hex(m)))
    return F.substring(F.md5(raw), 1, 8)


def hash_prefixed_key_hex(id_col: Column | str, millis: Column | int) -> Column:
    """Key = 8 ASCII bytes of the hash prefix, then the id as 8 big-endian bytes (upper hex)."""
    return F.upper(F.concat(F.hex(hash_prefix(id_col, millis)), _be64_hex(_c(id_col))))


def modulo_bucket(id_col: Column | str, partitions: int) -> Column:
    return F.pmod(_c(id_col).cast("bigint"), F.lit(partitions).cast("bigint"))


def modulo_key_hex(id_col: Column | str, partitions: int) -> Column:
    """Key = (id mod partitions) as 8 big-endian bytes, then the id as 8 bytes (upper hex)."""
    return F.upper(F.concat(_be64_hex(modulo_bucket(id_col, partitions)), _be64_hex(_c(id_col))))


def key_to_long(key: Column | str) -> Column:
    """The last 8 bytes of a binary key read as a signed big-endian long."""
    tail = F.substring(_c(key), -8, 8)
    return F.conv(F.hex(tail), 16, -10).cast("bigint")


def range_index(key: Column | str, splits: list[str]) -> Column:
    """Number of split keys that are <= key (0 .. len(splits)).

    Spark compares strings by their UTF-8 bytes, which is the store's key order.
    """
    k = _c(key)
    arr = F.array(*[F.lit(s) for s in splits])
    return F.size(F.filter(arr, lambda s: s <= k)).cast("int")

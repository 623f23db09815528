"""Fixed-width GBK records: layouts, byte slicing and decoding.

A layout is a colon-separated list of field widths in bytes (a Chinese
character takes two). Records are sliced as binary so widths count bytes, then
each field is decoded from GBK. With the legacy coding-error action, bytes that
are not complete GBK decode to U+FFFD, which GBK itself can never produce; such
records are rejected for encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.session import enable_gbk

REPLACEMENT = "�"
FIELD_SEPARATOR = "\u0001"


def layouts_frame(layouts: DataFrame) -> DataFrame:
    """Registry rows with parsed ``widths`` (array<int>), byte ``offsets`` and ``total``."""
    widths = F.transform(F.split("widths", ":"), lambda w: w.cast("int"))
    parsed = layouts.select("table_name", widths.alias("w"))
    offsets = F.transform("w", lambda _, i: F.aggregate(F.slice("w", 1, i), F.lit(0), lambda a, x: a + x))
    return parsed.select("table_name", F.col("w").alias("field_widths"), offsets.alias("offsets"),
                         F.aggregate("w", F.lit(0), lambda a, x: a + x).alias("total"))


def decode_fields(line: Column, offsets: Column, widths: Column, charset: str = "GBK") -> Column:
    """Each field's bytes decoded from ``charset`` (no trimming)."""
    return F.transform(F.arrays_zip(offsets.alias("o"), widths.alias("w")),
                       lambda z: F.decode(F.substring(line, z["o"] + 1, z["w"]), charset))


def strip_spaces(fields: Column) -> Column:
    """Remove leading and trailing U+0020 from every field."""
    return F.transform(fields, lambda f: F.btrim(f, F.lit(" ")))


def squeeze_spaces(fields: Column) -> Column:
    """Remove every U+0020 from every field (the legacy rule for lines with Chinese text)."""
    return F.transform(fields, lambda f: F.regexp_replace(f, " ", ""))


def slice_records(spark: SparkSession, lines: DataFrame, layouts: DataFrame,
                  line_col: str = "line", charset: str = "GBK", squeeze: bool = False) -> DataFrame:
    """Attach each record's layout and classify it.

    Adds ``fields`` (decoded, stripped), ``status`` ('ok', 'length' or 'encoding')
    and ``known``. Records of unregistered tables get ``known = false``. With
    ``squeeze=True`` a record holding any non-ASCII byte loses every space in
    every field instead of being stripped (the legacy conversion rule).
    """
    from cdrkit.operators.joins import broadcast_if_small
    enable_gbk(spark)
    enable_gbk(lines.sparkSession)  # a micro-batch runs in its own (cloned) session
    lay = broadcast_if_small(layouts_frame(layouts).withColumn("known", F.lit(True)))
    joined = lines.join(lay, "table_name", "left")
    raw = decode_fields(F.col(line_col), F.col("offsets"), F.col("field_widths"), charset)
    length_ok = F.octet_length(line_col) == F.col("total")
    fields = F.when(length_ok, raw)
    bad_encoding = F.exists(fields, lambda f: f.contains(REPLACEMENT))
    status = (F.when(~length_ok, "length").when(bad_encoding, "encoding").otherwise("ok"))
    cleaned = strip_spaces(fields)
    if squeeze:
        wide = F.coalesce(F.hex(F.col(line_col)).rlike("^(..)*[89A-F]"), F.lit(False))
        cleaned = F.when(wide, squeeze_spaces(fields)).otherwise(cleaned)
    return (joined.withColumn("known", F.coalesce("known", F.lit(False)))
            .withColumn("fields", cleaned)
            .withColumn("status", F.when(F.col("known"), status)))


def read_fixed_width(spark: SparkSession, path: str, widths: list[int], charset: str = "GBK",
                     squeeze: bool = False) -> DataFrame:
    """Read a fixed-width text file into string columns ``f1..fn`` plus ``status``.

    Lines are read as raw bytes (``read.text`` keeps them undecoded), cut by byte
    widths in one generated ``select`` and decoded field by field. With ``squeeze``,
    lines with Chinese text lose every space.
    """
    enable_gbk(spark)
    lines = spark.read.text(path)
    raw = F.col("value").cast("binary")
    offsets = [sum(widths[:i]) for i in range(len(widths))]
    fields = [F.decode(F.substring(raw, o + 1, w), charset) for o, w in zip(offsets, widths)]
    trimmed = [F.btrim(f, F.lit(" ")) for f in fields]
    wide = F.char_length(F.decode(raw, charset)) < F.octet_length(raw)
    clean = [F.when(wide, F.regexp_replace(f, " ", "")).otherwise(t) if squeeze else t for f, t in zip(fields, trimmed)]
    length_ok = F.octet_length(raw) == sum(widths)
    bad = F.lit(False)
    for f in fields:
        bad = bad | f.contains(REPLACEMENT)
    status = F.when(~length_ok, "length").when(bad, "encoding").otherwise("ok")
    return lines.select(*[F.when(length_ok, c).alias(f"f{i + 1}") for i, c in enumerate(clean)],
                        status.alias("status"))

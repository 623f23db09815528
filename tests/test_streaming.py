"""Streams restarted between two landings of files equal their batch jobs."""

from pyspark.sql import functions as F

from cdrkit.plans import feeds, towers
from cdrkit.sources.tables import read_table
from cdrkit.streaming import feed_conversion as FC
from cdrkit.streaming import station_frequency as SF


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_station_frequency_stream_survives_restart(spark, sf0001, tmp_path):
    calls = read_table(spark, sf0001, "call_records")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    first = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    calls.filter(first).write.parquet(landing + "/1")
    SF.start_station_frequency_stream(spark, landing + "/*", calls.schema, out, ckpt,
                                      max_files_per_trigger=1).awaitTermination()
    calls.filter(~first).write.parquet(landing + "/2")
    SF.start_station_frequency_stream(spark, landing + "/*", calls.schema, out, ckpt).awaitTermination()
    got = SF.station_frequency_view(spark, out, read_table(spark, sf0001, "towers"))
    _same(got, towers.station_frequency_job(spark, sf0001))


def test_feed_stream_survives_restart(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "feed_lines")
    layouts = read_table(spark, sf0001, "feed_layouts")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = F.col("line_no") % 2 == 0
    lines.filter(first).write.parquet(landing + "/1")
    FC.start_feed_conversion(spark, landing + "/*", lines.schema, layouts, out, ckpt).awaitTermination()
    lines.filter(~first).write.parquet(landing + "/2")
    FC.start_feed_conversion(spark, landing + "/*", lines.schema, layouts, out, ckpt).awaitTermination()
    converted, rejects = feeds.convert_feed(spark, lines, layouts)
    _same(FC.converted_records(spark, out), converted)
    _same(FC.rejected_records(spark, out), rejects)

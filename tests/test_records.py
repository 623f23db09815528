import pytest

from cdrkit.plans import records as R
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (R.number_carriers_job, R.NUMBER_CARRIERS_SQL),
    (R.normalized_numbers_job, R.NORMALIZED_NUMBERS_SQL),
    (R.route_source_files_job, R.ROUTE_SOURCE_FILES_SQL),
    (R.exclude_event_type_job, R.EXCLUDE_EVENT_TYPE_SQL),
    (R.drop_blank_rows_job, R.DROP_BLANK_ROWS_SQL),
    (R.recode_call_values_job, R.RECODE_CALL_VALUES_SQL),
    (R.rename_bill_columns_job, R.RENAME_BILL_COLUMNS_SQL),
    (R.quarantine_late_calls_job, R.QUARANTINE_LATE_CALLS_SQL),
    (R.call_epoch_seconds_job, R.CALL_EPOCH_SECONDS_SQL),
    (R.format_call_lines_job, R.FORMAT_CALL_LINES_SQL),
    (R.top_longest_calls_job, R.TOP_LONGEST_CALLS_SQL),
    (R.average_call_duration_job, R.AVERAGE_CALL_DURATION_SQL),
    (R.total_duration_by_number_job, R.TOTAL_DURATION_BY_NUMBER_SQL),
    (R.calls_by_number_job, R.CALLS_BY_NUMBER_SQL),
    (R.numbers_per_cell_job, R.NUMBERS_PER_CELL_SQL),
    (R.cogroup_numbers_job, R.COGROUP_NUMBERS_SQL),
    (R.cell_number_counts_job, R.CELL_NUMBER_COUNTS_SQL),
    (R.partner_counts_job, R.PARTNER_COUNTS_SQL),
    (R.common_contacts_job, R.COMMON_CONTACTS_SQL),
    (R.dedupe_call_records_job, R.DEDUPE_CALL_RECORDS_SQL),
    (R.natural_key_collisions_job, R.NATURAL_KEY_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_carrier_codes_for_every_prefix(spark):
    from cdrkit.functions.carriers import carrier_code, legacy_carrier_code
    # numbers below are made up for the test (prefix followed by zeros)
    rows = [(f"{p}00000000",) for p in range(100, 200)]
    rows += [(None,), ("95533",), ("+86 13800000000",), ("1380000000\n",), ("",)]
    df = spark.createDataFrame(rows, "n string")
    got = {r.n: (r.c, r.l) for r in df.select("n", carrier_code("n").alias("c"),
                                               legacy_carrier_code("n").alias("l")).collect()}
    assert got["13800000000"] == (0, 1)
    assert got["13000000000"] == (1, 2)
    assert got["18900000000"] == (11, 11)
    assert got["18100000000"] == (404, 0)
    assert got["17000000000"] == (404, 0)
    assert got["15200000000"] == (0, 1)
    assert got[None] == (404, 0)
    assert got["95533"] == (404, 0)
    assert got["1380000000\n"] == (404, 0)
    assert got["+86 13800000000"] == (404, 0)


def test_salted_keys(spark, sf001):
    from pyspark.sql import functions as F

    from cdrkit.functions.keys import salt_prefix
    assert spark.range(1).select(salt_prefix(F.lit(7))).first()[0] == "679e19234b295ee432a3920c30fda6ac"
    df = R.salted_keys_job(spark, sf001)
    rows = df.collect()
    assert len(rows) == read_table(spark, sf001, "call_records").count()
    for r in rows[:50]:
        assert r.salted_key[32] == "_" and r.salted_key[33:] == r.natural_key
    hot = (df.filter(F.col("natural_key").startswith("13955500017_"))
           .select(F.substring("salted_key", 1, 32).alias("p")).distinct().count())
    assert hot > 50
    again = R.salted_keys_job(spark, sf001).exceptAll(df).count()
    assert again == 0


def test_compact_salted_key(spark):
    # a made-up call record
    df = spark.createDataFrame([("f", 1, "139", "2024-01-01", "08:00:00")],
                               "source_file string, row_no int, user_number string, "
                               "call_date string, call_time string")
    r = R.salted_keys(df, compact=True).first()
    assert r.salted_key[32:] == "1392024-01-0108:00:00"


def test_late_split_partitions_rows(spark, sf001):
    calls = read_table(spark, sf001, "call_records")
    late, keep = R.split_late_calls(calls)
    assert late.count() + keep.count() == calls.count()
    assert late.count() == R.quarantine_late_calls(calls).count()


def test_quarantine_writes_both_sides(spark, sf0001, tmp_path):
    calls = read_table(spark, sf0001, "call_records")
    R.write_quarantine(calls, str(tmp_path / "late"), str(tmp_path / "load"))
    late = spark.read.parquet(str(tmp_path / "late")).count()
    load = spark.read.parquet(str(tmp_path / "load")).count()
    assert late + load == calls.count() and late == R.quarantine_late_calls(calls).count()


def test_fingerprint_tells_where_a_null_stands(spark):
    rows = spark.createDataFrame([("7", None), (None, "7")], "lai string, ci string")
    assert rows.select(R.row_fingerprint(rows)).distinct().count() == 2

import pytest

from cdrkit.plans import call_tables as T
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (T.call_details_job, T.CALL_DETAILS_SQL),
    (T.call_translation_job, T.CALL_TRANSLATION_SQL),
    (T.call_tables_fan_out_job, T.CALL_TABLES_FAN_OUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_rejects_name_their_reason(spark, sf001):
    good, rejects = T.call_details(read_table(spark, sf001, "call_cells"))
    reasons = {r.reason for r in rejects.collect()}
    assert reasons and all(r.startswith("bad_") for x in reasons for r in x.split(","))
    assert good.filter("call_date IS NULL").count() == 0


def test_dirty_values(spark):
    # made-up records with deliberately malformed dates, times and numbers
    rows = [("k1", "1", "语音", "2024-1-2", " 8:05:09 ", "12", "13800000000", "", "0564", "1",
             "12345678901234567890", "", "1", "2"),
            ("k2", "1", "语音", "2024-02-30", "08:05:09", "1", "1", "1", "1", "1", "1", "1", "1", "1"),
            ("k3", "1", "语音", "2024-01-02", "08:05:09", "12a", "1", "1", "1", "1", "1", "1", "1", "1"),
            ("k4", "1", "GPRS", "2024-01-02", "08:05:09", "1", "1", "1", "1", "1", "1", "1", "1", "1"),
            ("k5", "1", "语音", "2024-01-02", "23:59:60", "1", "1", "1", "1", "1", "1", "1", "1", "1")]
    cols = ["row_key", "record_type_one", "record_type_two", "call_date", "call_time", "call_duration",
            "user_number", "user_affiliation", "imei", "imsi", "other_number", "other_affiliation",
            "lai", "ci"]
    recs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    for c in T.CALL_COLUMNS:
        if c not in cols:
            recs = recs.withColumn(c, recs["row_key"].substr(0, 0))
    good, rejects = T.call_details(recs, from_records=True)
    got = good.collect()
    assert len(got) == 1
    r = got[0]
    assert str(r.call_date) == "2024-01-02 08:05:09" and r.call_time == 12
    assert r.user_affiliation == 0 and r.imei == 564 and r.other_number == 0
    assert sorted(x.row_key for x in rejects.collect()) == ["k2", "k3", "k5"]


def test_record_without_call_fields_is_rejected(spark):
    # a made-up record that holds a remark and nothing else
    cells = spark.createDataFrame([("k", "cf", "remark", "x", 1)], "row_key string, family string, qualifier string, value string, version long")
    rows, rejects = T.call_translation(cells)
    assert rows.count() == 0 and [r.reason for r in rejects.collect()] == ["bad_time"]

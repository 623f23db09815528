"""Non-default parameters of the jobs, checked against plain Python over the same rows."""

from pyspark.sql import functions as F

from cdrkit.operators import cells as C
from cdrkit.plans import feeds as FD
from cdrkit.plans import records as R
from cdrkit.sources.tables import read_table


def _current(spark, folder):
    rows = read_table(spark, folder, "call_cells").collect()
    best = {}
    for r in rows:
        k = (r.row_key, r.family, r.qualifier)
        if k not in best or (r.version, r.value) > (best[k].version, best[k].value):
            best[k] = r
    return best


def test_scan_options(spark, sf0001):
    cells = read_table(spark, sf0001, "call_cells")
    current = _current(spark, sf0001)
    assert C.scan_columns(cells, families=["cf"], columns=[]).count() == sum(1 for k in current if k[1] == "cf")
    assert C.scan_key_range(cells, None, None).count() == len(current)
    assert C.scan_key_range(cells, "15", None).count() == sum(1 for k in current if k[0].encode() >= b"15")
    assert C.scan_columns(cells, columns=["cf:"]).count() == sum(1 for k in current if k[1:] == ("cf", ""))


def test_paging_with_conditions(spark, sf0001):
    cells = read_table(spark, sf0001, "call_cells")
    current = _current(spark, sf0001)
    voice = sorted({k[0] for k, r in current.items() if k[1:] == ("cf", "record_type_two") and r.value == "语音"})
    got = C.page_rows(cells, 3, [("cf:record_type_two", "=", "语音")])
    assert sorted({r.row_key for r in got.collect()}) == voice[:3]
    short = C.filter_by_column(cells, "cf:call_duration", "<", "2", drop_missing=True)
    want = {k[0] for k, r in current.items() if k[1:] == ("cf", "call_duration") and r.value.encode() < b"2"}
    assert {r.row_key for r in short.collect()} == want


def test_record_options(spark, sf0001):
    calls = read_table(spark, sf0001, "call_records")
    rows = calls.collect()
    capped = R.exclude_event_type(calls, value="被叫", limit=5).collect()
    kept = sorted((r.source_file, r.row_no) for r in rows if r.event_type_one is not None and r.event_type_one != "被叫")
    assert [(r.ticket_id, r.row_no) for r in capped] == kept[:5]
    recoded = R.recode_call_values(calls, {"GPRS": "data", "gprs": "data-lower"}).collect()
    assert {r.record_type_two for r in recoded} >= {"data"}
    assert sum(r.record_type_two == "data-lower" for r in recoded) == sum(r.record_type_two == "gprs" for r in rows)
    top3 = R.top_longest_calls(calls, n=3).collect()
    assert [r.rank for r in top3] == [1, 2, 3] and top3[0].duration >= top3[2].duration
    late = R.quarantine_late_calls(calls, days=0).count()
    assert late >= R.quarantine_late_calls(calls, days=30).count()


def test_salt_buckets(spark, sf0001):
    from cdrkit.functions.keys import record_salt
    calls = read_table(spark, sf0001, "call_records")
    salts = calls.select(record_salt([F.col(c) for c in calls.columns], 9999).alias("s")).collect()
    assert all(0 <= r.s < 9999 for r in salts)


def test_custom_splits_and_regions(spark, sf0001):
    cells = read_table(spark, sf0001, "call_cells")
    keys = sorted({r.row_key for r in cells.select("row_key").collect()}, key=lambda k: k.encode())
    ranges = {r.row_key: r.range_id for r in C.assign_key_ranges(cells, ["14", "16", "18"]).collect()}
    assert all(ranges[k] == sum(s.encode() <= k.encode() for s in ["14", "16", "18"]) for k in keys)
    splits = [r.split_key for r in C.split_points(cells, 4).orderBy("seq").collect()]
    step = len(keys) // 4
    assert splits == [keys[i * step] for i in range(1, 4)]


def test_catalog_keyword(spark, sf0001):
    files = read_table(spark, sf0001, "feed_files")
    got = FD.file_catalog(files, keyword="entry", suffixes=[".DAT"]).collect()
    want = sorted((r.file_name, r.source, r.feed_date) for r in files.collect()
                  if r.size_bytes > 0 and "entry" in r.file_name.lower() and r.file_name.lower().endswith(".dat"))
    assert [(r.file_name, r.source, r.feed_date) for r in sorted(got, key=lambda r: r.seq)] == want
    assert [r.seq for r in sorted(got, key=lambda r: r.seq)] == list(range(1, len(want) + 1))

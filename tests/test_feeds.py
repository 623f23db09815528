import pandas as pd
import pytest

from cdrkit.plans import feeds as FD
from tests.compare import assert_same, duck

CASES = [
    (FD.check_feed_manifests_job, FD.CHECK_FEED_MANIFESTS_SQL),
    (FD.check_known_tables_job, FD.CHECK_KNOWN_TABLES_SQL),
    (FD.file_catalog_job, FD.FILE_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def brute_force_conversion(folder):
    """Plain-Python conversion of every record, for comparison."""
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet")
    layouts = pd.read_parquet(f"{folder}/feed_layouts.parquet")
    widths = {r.table_name: [int(x) for x in r.widths.split(":")] for r in layouts.itertuples()}
    good, bad, audit = {}, {}, {}
    for r in lines.itertuples():
        key = (r.source, r.feed_date, r.table_name, r.line_no)
        file_key = (r.source, r.feed_date, r.table_name)
        a = audit.setdefault(file_key, [r.table_name in widths, 0, 0, 0, 0])
        a[1] += 1
        if r.table_name not in widths:
            continue
        data, w = bytes(r.line), widths[r.table_name]
        if len(data) != sum(w):
            bad[key] = "length"
            a[3] += 1
            continue
        fields, pos, ok = [], 0, True
        for width in w:
            try:
                fields.append(data[pos:pos + width].decode("gbk").strip(" "))
            except UnicodeDecodeError:
                ok = False
            pos += width
        if ok:
            good[key] = "\u0001".join(fields)
            a[2] += 1
        else:
            bad[key] = "encoding"
            a[4] += 1
    return good, bad, audit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conversion_matches_brute_force(spark, data_root, scale):
    from cdrkit.sources.tables import read_table
    folder = f"{data_root}/{scale}"
    good, bad, audit = brute_force_conversion(folder)
    converted, rejects = FD.convert_feed(spark, read_table(spark, folder, "feed_lines"),
                                         read_table(spark, folder, "feed_layouts"))
    got = {(r.source, r.feed_date, r.table_name, r.line_no): r.text for r in converted.collect()}
    assert got == good
    got_bad = {(r.source, r.feed_date, r.table_name, r.line_no): r.reason for r in rejects.collect()}
    assert got_bad == bad
    summary = {(r.source, r.feed_date, r.table_name): [r.known, r.records, r.good, r.bad_length, r.bad_encoding]
               for r in FD.feed_audit_summary_job(spark, folder).collect()}
    assert summary == audit


def test_conversion_plan_has_no_shuffle(spark, sf001):
    plan = FD.convert_feed_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan


def test_written_text(spark, sf0001, tmp_path):
    from cdrkit.sources.tables import read_table
    converted, rejects = FD.convert_feed(spark, read_table(spark, sf0001, "feed_lines"), read_table(spark, sf0001, "feed_layouts"))
    for _ in range(2):  # a rerun replaces what it wrote before
        FD.write_converted(converted, rejects, str(tmp_path / "feed"))
    assert spark.read.text(str(tmp_path / "feed/text")).count() == converted.count()
    assert spark.read.parquet(str(tmp_path / "feed/rejects")).count() == rejects.count()


def test_strict_checks_raise(spark, sf001):
    from cdrkit.sources.tables import read_table
    with pytest.raises(FD.FeedCheckError):
        FD.check_feed_manifests(read_table(spark, sf001, "feed_files"), strict=True)
    with pytest.raises(FD.FeedCheckError):
        FD.check_known_tables(read_table(spark, sf001, "feed_files"),
                              read_table(spark, sf001, "feed_layouts"), strict=True)


def test_read_fixed_width_file(spark, tmp_path):
    from cdrkit.sources.feeds import read_fixed_width
    # layout 8:16; the second record is one byte short (made up for the test)
    rec1 = "中文 A".encode("gbk").ljust(8, b" ") + b"x y".ljust(16, b" ")
    rec2 = rec1[:-1]
    path = tmp_path / "feed.dat"
    path.write_bytes(rec1 + b"\n" + rec2 + b"\n")
    rows = read_fixed_width(spark, str(path), [8, 16]).collect()
    assert (rows[0].f1, rows[0].f2, rows[0].status) == ("中文 A", "x y", "ok")
    assert rows[1].status == "length"
    squeezed = read_fixed_width(spark, str(path), [8, 16], squeeze=True).first()
    assert (squeezed.f1, squeezed.f2) == ("中文A", "xy")


def test_squeeze_rule(spark):
    # two made-up records for a 8:16 layout, one with Chinese text
    rows = [("b", "d", "T", 1, "中文 A".encode("gbk").ljust(8, b" ") + b"x y".ljust(16, b" ")),
            ("b", "d", "T", 2, b"a b".ljust(8, b" ") + b"x y".ljust(16, b" "))]
    lines = spark.createDataFrame(rows, "source string, feed_date string, table_name string, line_no bigint, line binary")
    layouts = spark.createDataFrame([("T", "8:16")], "table_name string, widths string")
    plain = {r.line_no: r.text for r in FD.convert_feed(spark, lines, layouts)[0].collect()}
    squeezed = {r.line_no: r.text for r in FD.convert_feed(spark, lines, layouts, squeeze_spaces=True)[0].collect()}
    assert plain == {1: "中文 A\u0001x y", 2: "a b\u0001x y"}
    assert squeezed == {1: "中文A\u0001xy", 2: "a b\u0001x y"}

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cdrkit.operators import dataflow as D
from cdrkit.operators.grouping import cogroup_lists


def _pairs(spark):
    return spark.createDataFrame([("a", 100), ("a", 50), ("b", 99), ("c", 120), ("c", 30)], "k string, v int")


def test_sum_group_and_concat(spark):
    df = _pairs(spark)
    assert {r.k: r["sum(v)"] for r in df.groupBy("k").sum("v").collect()} == {"a": 150, "b": 99, "c": 150}
    assert {r.k: r.values for r in D.group_values(df, "k", "v").collect()} == {"a": [50, 100], "b": [99], "c": [30, 120]}
    sq = spark.createDataFrame([(n, n * n) for n in (1, 1, 2, 2, 1)], "n int, sq int")
    assert {r.n: r.joined for r in D.group_concat(sq, "n", "sq").collect()} == {1: "1 1 1", 2: "4 4"}
    keys = spark.createDataFrame([("c1",), ("c1",), ("c2",), ("c1",)], "k string")
    assert {r.k: r["count"] for r in keys.groupBy("k").count().collect()} == {"c1": 3, "c2": 1}


def test_cogroup_sizes(spark):
    left = spark.createDataFrame([(k, 1) for k in ["s1", "s2", "s3", "s2", "s2"]], "k string, v int")
    right = spark.createDataFrame([(k, 2) for k in ["s1", "s1", "s2", "s3"]], "k string, v int")
    got = {r.k: (len(r.l), len(r.r)) for r in cogroup_lists(left, right, "k", "v", "l", "r").collect()}
    assert got == {"s1": (1, 2), "s2": (3, 1), "s3": (1, 1)}


def test_filters_limits_sets(spark):
    nums = spark.createDataFrame([(n,) for n in (21, 34, 5, 6, 7, 90)], "n int")
    assert sorted(r.n for r in nums.filter("n < 60").collect()) == [5, 6, 7, 21, 34]
    seq = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5, 5, 6)], "n int")
    assert [r.n for r in seq.orderBy("n").limit(3).collect()] == [1, 2, 3]
    a = spark.createDataFrame([("s1",), ("s2",), ("s2",)], "x string")
    b = spark.createDataFrame([("s2",), ("s3",), ("s3",)], "x string")
    assert [r.x for r in a.intersect(b).collect()] == ["s2"]
    assert a.unionByName(b).count() == 6
    assert sum(r.rows for r in D.partition_counts(nums.repartition(3)).collect()) == 6


def test_average_field(spark):
    # "id age" lines with one malformed line (made up for the test)
    lines = spark.createDataFrame([("1 20",), ("2 30",), ("3 x",), ("4  ",)], "value string")
    r = D.average_field(lines).first()
    assert (r.total, r["count"], r.mean) == (50, 2, 25.0)


def test_delimited_parsing_and_sql(spark):
    lines = spark.createDataFrame([("1 Ann 17",), ("2 Bob x",)], "value string")
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("age", IntegerType())])
    rows = D.parse_delimited_typed(lines, " ", schema).collect()
    assert [tuple(r) for r in rows] == [(1, "Ann", 17), (2, "Bob", None)]
    people = D.parse_delimited_strings(spark.createDataFrame([("Ann, 17",)], "value string"), ",", "name age")
    out = D.sql_over_views(spark, {"people": people}, "SELECT name FROM people WHERE trim(age) <= :limit",
                           {"limit": 18}).collect()
    assert [r.name for r in out] == ["Ann"]


def test_lookup_returns_null_for_missing(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "one")], "k int, name string")
    assert {r.k: r.name for r in D.lookup(df, "k", dim).collect()} == {1: "one", 2: None}


def test_sql_functions(spark):
    from cdrkit.functions.sql import register_functions
    register_functions(spark)
    r = spark.sql("SELECT carrier_code('13800000000') a, carrier_code('18100000000') b, "
                  "legacy_carrier_code('15200000000') c, carrier_code(NULL) d").first()
    assert (r.a, r.b, r.c, r.d) == (0, 404, 1, 404)


def test_text_readers(spark, tmp_path):
    from cdrkit.sources.text import file_catalog, read_lines_charset
    (tmp_path / "a.txt").write_bytes("中文 行\nsecond".encode("gbk"))
    got = [r.value for r in read_lines_charset(spark, str(tmp_path / "a.txt"), "GBK").collect()]
    assert got == ["中文 行", "second"]
    (tmp_path / "Call_1.XLSX").write_bytes(b"x")
    (tmp_path / "empty.xls").write_bytes(b"")
    (tmp_path / "other.csv").write_bytes(b"x")
    names = [r.file_name for r in file_catalog(spark, str(tmp_path), keyword="call").collect()]
    assert names == ["Call_1.XLSX"]

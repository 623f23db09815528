"""Property tests: round trips and laws that must hold for any input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cdrkit.operators import cells as C
from cdrkit.plans.feeds import convert_feed

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

gbk_text = st.text(alphabet=st.sampled_from(list("ab xyz019中文号码测试")), max_size=6)


@FAST
@given(st.lists(st.tuples(gbk_text, gbk_text), min_size=1, max_size=6))
def test_fixed_width_round_trip(spark, records):
    widths = [14, 12]
    rows = []
    for i, (a, b) in enumerate(records):
        line = a.encode("gbk").ljust(widths[0], b" ") + b.encode("gbk").ljust(widths[1], b" ")
        rows.append(("br", "20240101", "T", i + 1, line))
    lines = spark.createDataFrame(rows, "source string, feed_date string, table_name string, line_no bigint, line binary")
    layouts = spark.createDataFrame([("T", "14:12")], "table_name string, widths string")
    converted, rejects = convert_feed(spark, lines, layouts)
    got = {r.line_no: r.text for r in converted.collect()}
    assert rejects.count() == 0
    assert got == {i + 1: f"{a.strip(' ')}\u0001{b.strip(' ')}" for i, (a, b) in enumerate(records)}


cell_value = st.one_of(st.none(), st.text(alphabet="ab 1", max_size=3))


@FAST
@given(st.dictionaries(st.text(alphabet="kxy", min_size=1, max_size=3),
                       st.tuples(cell_value, cell_value, cell_value), min_size=1, max_size=6))
def test_rows_cells_rows(spark, table):
    rows = spark.createDataFrame([(k, *v) for k, v in table.items()], "k string, a string, b string, c string")
    back = C.cells_to_rows(C.rows_to_cells(rows, "k", ["a", "b", "c"]), ["a", "b", "c"])
    got = {r.row_key: (r.a, r.b, r.c) for r in back.collect()}
    assert got == {k: v for k, v in table.items() if any(x is not None for x in v)}


put = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["q1", "q2"]), st.text(alphabet="xyz", max_size=2),
                st.integers(min_value=0, max_value=3))


@FAST
@given(st.lists(put, max_size=6), st.lists(put, max_size=6))
def test_upsert_idempotent_and_order_free(spark, stored, updates):
    schema = "row_key string, family string, qualifier string, value string, version bigint"
    s = spark.createDataFrame([(k, "cf", q, v, n) for k, q, v, n in stored], schema)
    u = spark.createDataFrame([(k, "cf", q, v, n) for k, q, v, n in updates], schema)
    once = {tuple(r) for r in C.upsert_cells(s, u).collect()}
    twice = {tuple(r) for r in C.upsert_cells(s, u.unionByName(u)).collect()}
    reversed_order = {tuple(r) for r in C.upsert_cells(s, spark.createDataFrame(
        [(k, "cf", q, v, n) for k, q, v, n in reversed(updates)], schema)).collect()}
    assert once == twice == reversed_order
    keys = {(k, q) for k, q, _, _ in stored + updates}
    assert {(r[0], r[2]) for r in once} == keys

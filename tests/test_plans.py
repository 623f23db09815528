"""Physical-plan checks: pushdown, pruning and staying inside the JVM."""

from cdrkit.operators import cells
from cdrkit.plans import call_tables, cell_store, exports, towers
from cdrkit.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_filter_reaches_the_scan(spark, sf001):
    plan = _plan(cell_store.scan_key_range_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,139), LessThan(row_key,140)]" in plan


def test_tower_job_reads_only_needed_columns(spark, sf001):
    plan = _plan(towers.station_frequency(read_table(spark, sf001, "call_records"), read_table(spark, sf001, "towers")))
    assert "ReadSchema: struct<source_file:string,record_type_two:string,user_number:string,lai:string,ci:string>" in plan


def test_typed_tables_have_no_python(spark, sf001):
    for build in (call_tables.call_details, call_tables.call_translation):
        plan = _plan(build(read_table(spark, sf001, "call_cells"))[0])
        assert "Python" not in plan and "ArrowEval" not in plan


def test_page_finds_keys_before_resolving_versions(spark, sf001):
    plan = cells.page_rows(read_table(spark, sf001, "call_cells"))._jdf.queryExecution().optimizedPlan().toString()
    # the plan is printed from the last step to the first
    assert plan.index("max(struct(version") < plan.index("LeftSemi") < plan.index("GlobalLimit 10")
    assert plan.count("max(struct(version") == 1


def test_tower_read_has_one_scan(spark, sf001):
    df = exports.read_towers_partitioned_job(spark, sf001)
    assert _plan(df).count("FileScan") == 1 and df.rdd.getNumPartitions() == 20

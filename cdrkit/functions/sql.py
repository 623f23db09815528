"""SQL functions: the carrier and id rules callable from Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cdrkit.functions.carriers import CARRIER_CODES, CHINA_MOBILE, CHINA_TELECOM, CHINA_UNICOM, LEGACY_CODES


def _case(codes: dict[str, int]) -> str:
    def quoted(prefixes):
        return ", ".join(f"'{p}'" for p in prefixes)
    valid = "number RLIKE '^[0-9]{11}\\\\z'"
    head = "substr(number, 1, 3)"
    return (f"CASE WHEN {valid} AND {head} IN ({quoted(CHINA_MOBILE)}) THEN {codes['mobile']} "
            f"WHEN {valid} AND {head} IN ({quoted(CHINA_UNICOM)}) THEN {codes['unicom']} "
            f"WHEN {valid} AND {head} IN ({quoted(CHINA_TELECOM)}) THEN {codes['telecom']} "
            f"ELSE {codes['unknown']} END")


def register_functions(spark: SparkSession) -> None:
    """Define SQL functions ``carrier_code``, ``legacy_carrier_code`` and ``stable_id`` for this session.

    They are SQL-bodied temporary functions, so Catalyst inlines them and they
    run inside whole-stage code generation like any built-in expression.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION carrier_code(number STRING) RETURNS INT "
              f"RETURN {_case(CARRIER_CODES)}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION legacy_carrier_code(number STRING) RETURNS INT "
              f"RETURN {_case(LEGACY_CODES)}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION stable_id(key STRING) RETURNS STRING "
              "RETURN upper(md5(key))")

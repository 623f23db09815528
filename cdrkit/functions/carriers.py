"""Carrier classification of Chinese mobile numbers by their first three digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mobile number prefixes of each carrier (first three of eleven digits).
CHINA_MOBILE = ["134", "135", "136", "137", "138", "139", "147", "150", "151", "152", "157",
                "158", "159", "178", "182", "183", "184", "187", "188"]
CHINA_UNICOM = ["130", "131", "132", "145", "155", "156", "176", "185", "186"]
CHINA_TELECOM = ["133", "153", "173", "177", "180", "189"]

# Carrier codes: the current table matches the towers' MNC column; the legacy
# table is a separate numbering that must never be joined to towers.
CARRIER_CODES = {"mobile": 0, "unicom": 1, "telecom": 11, "unknown": 404}
LEGACY_CODES = {"mobile": 1, "unicom": 2, "telecom": 11, "unknown": 0}


def _classify(number: Column, codes: dict[str, int]) -> Column:
    valid = number.rlike(r"^[0-9]{11}\z")
    prefix = F.substring(number, 1, 3)
    return (F.when(valid & prefix.isin(CHINA_MOBILE), F.lit(codes["mobile"]))
            .when(valid & prefix.isin(CHINA_UNICOM), F.lit(codes["unicom"]))
            .when(valid & prefix.isin(CHINA_TELECOM), F.lit(codes["telecom"]))
            .otherwise(F.lit(codes["unknown"]))
            .cast("int"))


def carrier_code(number: Column | str) -> Column:
    """0 China Mobile, 1 China Unicom, 11 China Telecom, 404 anything else (null included)."""
    return _classify(F.col(number) if isinstance(number, str) else number, CARRIER_CODES)


def legacy_carrier_code(number: Column | str) -> Column:
    """1 China Mobile, 2 China Unicom, 11 China Telecom, 0 anything else."""
    return _classify(F.col(number) if isinstance(number, str) else number, LEGACY_CODES)


def carrier_sql_case(column: str, codes: dict[str, int] = CARRIER_CODES) -> str:
    """The same rule as a SQL CASE expression (for SQL functions and SQL tests)."""
    def quoted(prefixes):
        return ", ".join(f"'{p}'" for p in prefixes)
    valid = f"regexp_matches({column}, '^[0-9]{{11}}$')"
    head = f"substr({column}, 1, 3)"
    return (f"CASE WHEN {valid} AND {head} IN ({quoted(CHINA_MOBILE)}) THEN {codes['mobile']} "
            f"WHEN {valid} AND {head} IN ({quoted(CHINA_UNICOM)}) THEN {codes['unicom']} "
            f"WHEN {valid} AND {head} IN ({quoted(CHINA_TELECOM)}) THEN {codes['telecom']} "
            f"ELSE {codes['unknown']} END")

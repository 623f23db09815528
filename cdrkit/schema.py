"""Column vocabularies shared by the call-record jobs."""

from __future__ import annotations

# The eighteen raw call-record columns, in workbook order.
CALL_COLUMNS = [
    "record_type_one", "record_type_two", "call_date", "call_time", "call_duration",
    "event_type_one", "event_type_two", "user_number", "user_affiliation", "imsi", "imei",
    "other_number", "other_affiliation", "lai", "ci", "station_address_one",
    "station_address_two", "call_address",
]

# Header titles of the exported call files, in column order (three titles repeat).
CALL_HEADER_TITLES = [
    "记录类型", "记录类型", "呼叫日期", "呼叫时间", "呼叫时长", "事件类型", "事件类型", "用户号码",
    "用户归属地", "IMSI", "IMEI", "对方号码", "对方归属地", "LAI", "CI", "基站地址", "基站地址",
    "通话所在地区号",
]

# Bill-statement vocabulary for the same eighteen positions (spellings as used by
# the bill workbooks, including their typos).
BILL_COLUMNS = [
    "recode_code", "recode_type", "call_date", "call_time", "event_code", "event_type",
    "event_typeb", "subscriber_numbe", "affiliation", "IMSI", "IMEI", "tell_num",
    "Anothers_place", "LAI", "CI", "base_address", "base_addressb", "call_area_code",
]

CALL_FILE_MARK = "号码"          # a call statement's file name contains this
BILL_FILE_MARK = "账单交易明细"    # a transaction statement's file name contains this
OUTGOING = "主叫"                # event_type_one of an outgoing call
DATA_SESSION = "GPRS"            # record_type_two of a data session

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CALL_FAMILY = "cf"

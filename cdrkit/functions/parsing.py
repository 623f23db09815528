"""Strict parsing of the text fields of call records.

Raw call records hold every field as text with many shapes. These helpers only
accept the exact shapes a job asks for and return null (or a default) for the
rest, so they never raise under ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_digits(col: Column | str, min_len: int = 1, max_len: int | None = None) -> Column:
    """True when the text is only ASCII digits, of the given length range."""
    upper = "" if max_len is None else str(max_len)
    return F.coalesce(_c(col).rlike(rf"^[0-9]{{{min_len},{upper}}}\z"), F.lit(False))


def code_or_null(col: Column | str) -> Column:
    """A cell or area code: bigint when 1 to 18 ASCII digits (leading zeros allowed), else null."""
    c = _c(col)
    return F.when(is_digits(c, 1, 18), c.try_cast("bigint"))


def duration_or_null(col: Column | str) -> Column:
    """A duration in seconds: bigint when 1 to 18 ASCII digits with no spaces, else null."""
    return code_or_null(col)


def is_number_text(col: Column | str) -> Column:
    """Null, empty or all ASCII digits: the forms a numeric call field may take."""
    c = _c(col)
    return c.isNull() | (c == "") | is_digits(c, 1)


def long_or_zero(col: Column | str, max_len: int | None = None) -> Column:
    """Null or empty -> 0, digits -> their value; longer than ``max_len`` characters -> 0.

    Callers check :func:`is_number_text` first; other text gives null here.
    """
    c = _c(col)
    out = F.when(c.isNull() | (c == ""), F.lit(0).cast("bigint"))
    if max_len is not None:
        out = out.when(F.length(c) > max_len, F.lit(0).cast("bigint"))
    return out.when(is_digits(c, 1), c.try_cast("bigint"))


# Minutes and seconds are capped at 59 here: make_timestamp would roll a second
# of 60 into the next minute instead of rejecting it.
_LOOSE_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
_PADDED_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"


def _timestamp_from(text: Column, pattern: str, zone: str | None = None) -> Column:
    parts = [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, 7)]
    ok = F.coalesce(text.rlike(pattern), F.lit(False))
    if zone is None:
        ts = F.try_make_timestamp_ntz(*parts)
    else:
        ts = F.try_make_timestamp(*parts, timezone=F.lit(zone))
    return F.when(ok, ts)


def call_timestamp(date: Column | str, time: Column | str) -> Column:
    """Date and time text, each trimmed and joined by a space, read as 'yyyy-M-d H:mm:ss'.

    Month, day and hour may have one or two digits; minutes and seconds two. An
    impossible date or time, or any other shape, gives null.
    """
    text = F.concat_ws(" ", F.trim(_c(date)), F.trim(_c(time)))
    both = _c(date).isNotNull() & _c(time).isNotNull()
    return F.when(both, _timestamp_from(text, _LOOSE_TIME))


def padded_timestamp(date: Column | str, time: Column | str) -> Column:
    """'yyyy-MM-dd' and 'HH:mm:ss' exactly (no spaces, all fields padded) -> timestamp_ntz."""
    text = F.concat(_c(date), F.lit(" "), _c(time))
    return _timestamp_from(text, _PADDED_TIME)


def padded_date(col: Column | str) -> Column:
    """'yyyy-MM-dd' exactly, and a real date -> date; else null."""
    c = _c(col)
    return F.when(F.coalesce(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False)),
                  F.try_to_date(c, "yyyy-MM-dd"))


def is_padded_time(col: Column | str) -> Column:
    """'HH:mm:ss' exactly, with a valid hour, minute and second."""
    c = _c(col)
    return F.coalesce(c.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), F.lit(False))


def epoch_seconds(date: Column | str, time: Column | str, zone: str = "Asia/Shanghai") -> Column:
    """Epoch seconds of 'yyyy-MM-dd HH:mm:ss' read in ``zone`` as text; '' when unparsable."""
    ts = _timestamp_from(F.concat(_c(date), F.lit(" "), _c(time)), _PADDED_TIME, zone)
    return F.coalesce(F.unix_seconds(ts).cast("string"), F.lit(""))


def epoch_millis(date: Column | str, time: Column | str, zone: str = "Asia/Shanghai") -> Column:
    """As :func:`epoch_seconds`, in milliseconds."""
    ts = _timestamp_from(F.concat(_c(date), F.lit(" "), _c(time)), _PADDED_TIME, zone)
    return F.coalesce(F.unix_millis(ts).cast("string"), F.lit(""))


#: Shapes in which call statements write dates and times.
CALL_TIME_FORMATS = ("yyyy-M-d H:mm:ss", "yyyyMMdd H:mm:ss", "yyyy/M/d H:mm:ss")


def format_pattern(fmt: str) -> tuple[str, dict[str, int]]:
    """A date format as a strict regular expression, with the group of each field.

    ``yyyy`` stands for four ASCII digits, a doubled letter of M, d, H, m and s for two,
    and a single one for one or two. Everything else stands for itself.
    """
    pattern, groups = "", {}
    for part in re.findall(r"yyyy|(?:MM?|dd?|HH?|mm?|ss?)|.", fmt, re.DOTALL):
        field = part[0] if part == "yyyy" or part in ("M", "MM", "d", "dd", "H", "HH", "m", "mm", "s", "ss") else None
        if field is None:
            pattern += re.escape(part)
        elif field in groups:
            raise ValueError(f"{fmt!r} names {part!r} twice")
        else:
            groups[field] = len(groups) + 1
            pattern += {4: "([0-9]{4})", 2: "([0-9]{2})", 1: "([0-9]{1,2})"}[len(part)]
    if "y" not in groups:
        raise ValueError(f"{fmt!r} has no year")
    return rf"^{pattern}\z", groups


def timestamp_by_formats(text: Column | str, formats: Sequence[str] = CALL_TIME_FORMATS, zone: str | None = None) -> Column:
    """struct(format, time) of the first format that covers the whole text and gives a real date and time, else null.

    ``time`` is a moment if a ``zone`` is given, else a timestamp without one. Parts that a format lacks are the first possible.
    """
    text, found = _c(text), []
    for fmt in formats:
        pattern, groups = format_pattern(fmt)
        parts = [F.regexp_extract(text, pattern, groups[field]).try_cast("int") if field in groups else F.lit(least)
                 for field, least in zip("yMdHms", (1, 1, 1, 0, 0, 0))]
        # a second of 60 would otherwise be read as the next minute
        real = F.coalesce(text.rlike(pattern), F.lit(False)) & (parts[5] < 60)
        time = F.try_make_timestamp_ntz(*parts) if zone is None else F.try_make_timestamp(*parts, timezone=F.lit(zone))
        time = F.when(real, time)
        found.append(F.when(time.isNotNull(), F.struct(F.lit(fmt).alias("format"), time.alias("time"))))
    return F.coalesce(*found)


def digits_only(col: Column | str) -> Column:
    """Remove every character that is not an ASCII digit."""
    return F.regexp_replace(_c(col), "[^0-9]", "")

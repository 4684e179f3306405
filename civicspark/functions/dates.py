"""Date and time parsing expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicspark.functions.common import col_of
from civicspark.functions.text import strip_ws

_COMPACT = r"^[0-9]{8}$"
_ISO = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
        r"(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?$")


def parse_compact_date(c) -> Column:
    """Exactly eight digits read as yyyyMMdd forming a real date, else NULL."""
    s = strip_ws(col_of(c))
    return F.when(s.rlike(_COMPACT), F.try_to_date(s, "yyyyMMdd"))


def parse_iso_timestamp(c) -> Column:
    """'Y-M-D', 'Y-M-D h:m:s' or 'Y-M-DTh:m:s' as TIMESTAMP_NTZ.

    One or two digits for every field but the year; a date alone means
    midnight. Fractions, zones, missing seconds and other shapes give NULL.
    Second 60 is rejected rather than rolled into the next minute.
    """
    s = strip_ws(col_of(c))

    def part(i: int) -> Column:
        return F.regexp_extract(s, _ISO, i)

    def num(i: int) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")), F.lit("0")).cast("int")

    ok = s.rlike(_ISO)
    seconds_ok = (num(6) < 60) & (num(1) >= 1)
    return F.when(ok & seconds_ok,
                  F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), num(6)))

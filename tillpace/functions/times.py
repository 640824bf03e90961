"""Wall-clock time parsing and calendar buckets, all without time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted completion-time forms, all with two-digit fields at fixed positions:
#   2026-03-04 15:04:05, 2026-03-04T15:04:05, 03/04/2026 15:04, 03/04/2026 03:04:05 PM
_ISO_FIXED = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d\z"
_US_24H = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"
_US_12H = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d [AaPp][Mm]\z"


def parse_wallclock(t: Column) -> Column:
    """TIMESTAMP_NTZ from one of the accepted text forms; NULL for anything else.

    Month comes first in the slash forms. Impossible dates such as 0000-00-00 or
    February 30, a second 60 and text with white space around it give NULL rather than an
    error, and no time-zone shift is applied.
    """

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    # Every accepted form has its fields at fixed positions.
    iso = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    us24 = F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), part(12, 2), part(15, 2), F.lit(0))
    h12 = part(12, 2)
    pm = F.upper(F.substring(t, 21, 2)) == "PM"
    hour24 = F.when((h12 >= 1) & (h12 <= 12), F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0))
    us12 = F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour24, part(15, 2), part(18, 2))
    return (
        F.when(t.rlike(_ISO_FIXED), iso)
        .when(t.rlike(_US_24H), us24)
        .when(t.rlike(_US_12H), us12)
        .cast("timestamp_ntz")
    )


def hour_in(ts: Column, hours) -> Column:
    """True when the wall-clock hour of ``ts`` is one of ``hours``; NULL time is false."""
    return F.coalesce(F.hour(ts).isin(list(hours)), F.lit(False))


def week_start(ts: Column) -> Column:
    """Monday of the ISO week holding ``ts``."""
    return F.date_trunc("week", ts).cast("date")


def month_start(ts: Column) -> Column:
    """First day of the calendar month holding ``ts``."""
    return F.trunc(ts.cast("date"), "month")

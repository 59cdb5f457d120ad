"""Calendar expressions. Order times are ``timestamp_ntz``: going through
``to_date`` and ``trunc`` keeps every day and month where it was recorded,
whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def month_from_label(label: Column | str) -> Column:
    """First day of the month named by a ``yyyy-MM`` label."""
    col = F.col(label) if isinstance(label, str) else label
    return F.to_date(F.concat(col, F.lit("-01")))


def iso_weekday(day: Column | str) -> Column:
    """ISO weekday number: 1 is Monday, 7 is Sunday."""
    return (F.weekday(day) + 1).cast("int")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds from one time to a later one, fractions kept, whatever the session's time zone."""
    of_day = [F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t) for t in (earlier, later)]
    return F.date_diff(later, earlier).cast("long") * 86400 + of_day[1] - of_day[0]

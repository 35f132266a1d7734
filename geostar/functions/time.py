"""Time and duration expressions over epoch-second columns.

All parts are computed from the epoch value itself, so results do not depend on
the session time zone.  The default zone is UTC; any other zone goes through
``convert_timezone`` on a zone-free timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(epoch))


def _utc_days(epoch: Column) -> Column:
    return F.floor(epoch / F.lit(86400)).cast("int")


def _utc_ntz(epoch: Column) -> Column:
    day = F.date_from_unix_date(_utc_days(epoch))
    secs = F.pmod(epoch, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (secs / 3600).cast("int"),
        F.pmod((secs / 60).cast("int"), F.lit(60)),
        F.pmod(secs, F.lit(60)).cast("decimal(8,6)"),
    )


def time_parts(epoch, tz: str = "UTC") -> dict[str, Column]:
    """Hour (0-23), day of month and month of an epoch-second column in zone ``tz``."""
    e = _col(epoch)
    if tz.upper() == "UTC":
        day = F.date_from_unix_date(_utc_days(e))
        hour = F.pmod(F.floor(e / F.lit(3600)), F.lit(24)).cast("int")
        return {"hour": hour, "day": F.dayofmonth(day), "month": F.month(day)}
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_ntz(e))
    return {"hour": F.hour(local), "day": F.dayofmonth(local), "month": F.month(local)}


def duration_seconds(start, end) -> Column:
    """End minus start, in seconds."""
    return _col(end) - _col(start)


def duration_minutes(start, end) -> Column:
    """Fractional minutes between two epoch-second columns."""
    return (_col(end) - _col(start)) / F.lit(60.0)


def whole_minutes(seconds) -> Column:
    """Seconds / 60 rounded half away from zero (89 s -> 1, 90 s -> 2, -90 s -> -2).

    Half-minute ties are exact in binary floating point, and ``round`` rounds
    them away from zero.
    """
    return F.round(_col(seconds).cast("double") / F.lit(60.0), 0).cast("int")


def ratio(a, b) -> Column:
    """True division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))

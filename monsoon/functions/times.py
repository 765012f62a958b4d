"""Time conversions that do not depend on the session time zone.

Observation times are stored as zone-less UTC wall times (``timestamp_ntz``);
publish and request times are instants (``timestamp``).  Every conversion
here goes through epoch arithmetic so that the result is the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds -> zone-less UTC wall time (NULL stays NULL)."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


_DAY_MICROS = 86_400_000_000
_EPOCH_DATE = "DATE'1970-01-01'"


def ntz_micros(ts: Column) -> Column:
    """Zone-less wall time read as UTC -> epoch microseconds.

    Computed from the calendar date and the time of day, so no time zone is
    consulted (a difference of timestamps would shift wall times that fall
    in a daylight-saving gap of the session zone)."""
    days = F.datediff(F.to_date(ts), F.expr(_EPOCH_DATE)).cast("bigint")
    return (
        days * F.lit(_DAY_MICROS)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    )


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds -> zone-less UTC wall time (adding to a zone-less
    time consults no time zone)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def ntz_seconds(ts: Column) -> Column:
    """Zone-less wall time read as UTC -> fractional epoch seconds."""
    return ntz_micros(ts) / F.lit(1_000_000.0)


def instant_hour_utc(ts: Column) -> Column:
    """An instant truncated to the whole UTC hour, still an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def instant_to_utc_ntz(ts: Column) -> Column:
    """An instant as a zone-less UTC wall time."""
    return micros_to_ntz(F.unix_micros(ts))


def ntz_hour(ts: Column) -> Column:
    """Zone-less time truncated to the whole hour."""
    return micros_to_ntz(F.floor(ntz_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def ntz_date(ts: Column) -> Column:
    """Calendar date of a zone-less time."""
    return ts.cast("date")


def ntz_day_number(ts: Column) -> Column:
    """Whole UTC days since 1970-01-01 of a zone-less time."""
    return F.floor(ntz_micros(ts) / F.lit(86_400_000_000)).cast("bigint")

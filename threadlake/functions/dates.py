"""Date and time rules for post creation times.

``created_at`` is kept as the service's text (``2024-03-01T09:00:00.000Z``). Two rules
read it:

- the *creation date* is the literal date in the first ten characters, with no time-zone
  shift, when those characters are a real ``yyyy-MM-dd`` date followed by the end of the
  text or ``T``; anything else gives null, never an error;
- a *valid creation time* matches ``yyyy-MM-ddTHH:mm:ss.SSSZ`` exactly and names a real
  UTC instant.

Everything here is independent of the session time zone: instants are parsed with an
explicit offset and UTC calendar values are derived from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlake.sources.tables import as_column

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)"
_ISO_MILLIS_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
_SECONDS_PER_DAY = 86400


def created_date(created_at: Column | str = "created_at") -> Column:
    """The literal creation date of ``created_at``, or null when it has none."""
    text = as_column(created_at)
    return F.when(
        text.rlike(_DATE_PREFIX), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def valid_created_at(created_at: Column | str = "created_at") -> Column:
    """True when ``created_at`` is an exact ``yyyy-MM-ddTHH:mm:ss.SSSZ`` UTC instant."""
    return created_timestamp(created_at).isNotNull()


def created_timestamp(created_at: Column | str = "created_at") -> Column:
    """The instant named by a valid ``created_at``, else null."""
    text = as_column(created_at)
    return F.when(
        text.rlike(_ISO_MILLIS_UTC),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``, as a timestamp."""
    seconds = F.unix_seconds(as_column(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_seconds(as_column(ts)) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_iso_seconds(ts: Column | str) -> Column:
    """An instant written as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    seconds = F.unix_seconds(as_column(ts))
    of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
        F.lit("Z"),
    )


def weekday(date: Column | str) -> Column:
    """English three-letter day name (``Mon`` .. ``Sun``) of a date; null stays null."""
    return F.date_format(as_column(date), "E")


def iso_week_start(date: Column | str) -> Column:
    """The Monday of the ISO week holding ``date``."""
    d = as_column(date)
    # dayofweek: Sunday = 1 .. Saturday = 7, so (dow + 5) % 7 days back is Monday.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))

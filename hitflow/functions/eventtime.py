"""Event time of a hit and the report's time text.

The payload's ``timestamp`` is wall-clock text ``yyyy-MM-dd HH:mm:ss`` meant
at the fixed offset UTC+03:00. It is read the way a SMART date-time resolver
reads it: a day past the end of its month means the month's last day, and
``24:00:00`` means the next midnight. Anything else that is not exactly the
pattern (white space, a fraction, a ``T``, missing zero padding, year 0000,
an hour past 24, second 60) has no event time.

Everything is computed with integer arithmetic on dates and epoch
milliseconds, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of payload wall-clock times and report times: +03:00.
OFFSET_MS = 3 * 3600 * 1000
DAY_MS = 86_400_000

# Shape of a readable payload time, anchored at both ends.
PAYLOAD_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) "
    r"(([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)\z"
)


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def payload_day(text: Column) -> Column:
    """Calendar date the payload names, with days past month end clamped."""
    first = F.make_date(_part(text, 1, 4), _part(text, 6, 2), F.lit(1))
    return F.least(F.date_add(first, _part(text, 9, 2) - 1), F.last_day(first))


def event_ms(text: Column) -> Column:
    """Epoch milliseconds of a payload time read at UTC+03:00; null if unreadable."""
    readable = F.coalesce(text.rlike(PAYLOAD_TIME_PATTERN), F.lit(False))
    seconds = (
        F.unix_date(payload_day(text)).cast("bigint") * 86400
        + _part(text, 12, 2) * 3600
        + _part(text, 15, 2) * 60
        + _part(text, 18, 2)
        - OFFSET_MS // 1000
    )
    return F.when(readable, seconds * 1000)


def time_class(text: Column) -> Column:
    """Quality class of a payload time text, first match wins.

    ``missing`` (null or empty), ``unparseable``, ``clamped`` (day past month
    end), ``next_midnight`` (24:00:00), ``before_1970`` or ``ok``.
    """
    readable = F.coalesce(text.rlike(PAYLOAD_TIME_PATTERN), F.lit(False))
    clamped = F.dayofmonth(payload_day(text)) != _part(text, 9, 2)
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(~readable, F.lit("unparseable"))
        .when(clamped, F.lit("clamped"))
        .when(F.substring(text, 12, 8) == "24:00:00", F.lit("next_midnight"))
        .when(event_ms(text) < 0, F.lit("before_1970"))
        .otherwise(F.lit("ok"))
    )


def local_day(ms: Column) -> Column:
    """Calendar date at UTC+03:00 of an epoch-millisecond instant."""
    shifted = ms + OFFSET_MS
    return F.date_from_unix_date(((shifted - F.pmod(shifted, F.lit(DAY_MS))) / DAY_MS).cast("int"))


def utc_day_of_micros(micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond instant."""
    unit = DAY_MS * 1000
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(unit))) / unit).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return utc_day_of_micros(F.unix_micros(ts))


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Start of the ``unit_ms``-long UTC-aligned interval holding ``ms``."""
    return ms - F.pmod(ms, F.lit(unit_ms))


def format_time_text(ms: Column) -> Column:
    """Record time as ``dd-MM-yyyy'T'HH:mm:ss`` at UTC+03:00, milliseconds dropped."""
    shifted = ms + OFFSET_MS
    second_of_day = (F.pmod(shifted, F.lit(DAY_MS)) / 1000).cast("int")

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(local_day(ms), "dd-MM-yyyy"),
        F.lit("T"),
        two((second_of_day / 3600).cast("int")), F.lit(":"),
        two(((second_of_day % 3600) / 60).cast("int")), F.lit(":"),
        two(second_of_day % 60),
    )

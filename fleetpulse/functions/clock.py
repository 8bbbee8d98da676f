"""Clock times and time arithmetic.

Everything is computed on UTC microseconds, so no result depends on the session's time zone or on
the day a job runs.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_CLOCK_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"


def utc_datetime(day: date, clock: time = time()) -> datetime:
    """The moment at which a UTC clock shows ``clock`` on ``day``."""
    return datetime.combine(day, clock, timezone.utc)


def from_micros(micros: int) -> datetime:
    """The moment that ``unix_micros`` names."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal for a moment that carries its time zone."""
    return expr(f"timestamp_micros({_epoch_micros(moment)}L)")


def is_clock_time(text: str) -> Column:
    """Whether the text is exactly ``HH:mm:ss``, with up to six optional decimals."""
    return rlike(text, lit(_CLOCK_TIME_PATTERN))


def to_timestamp_on_day(clock: str, day: date) -> Column:
    """A valid clock time as a timestamp on the given UTC day."""
    return expr(
        f"timestamp_micros({_epoch_micros(utc_datetime(day))}L + {_micros_of_day(clock)})"
    )


def nearest_timestamp(clock: str, anchor: str) -> Column:
    """The instant closest to ``anchor`` at which a UTC clock shows the valid time ``clock``.

    Of two instants that are both twelve hours away, the earlier is taken.
    """
    earliest = f"(unix_micros({anchor}) - {DAY * MICROS_PER_SECOND // 2})"
    wait = f"pmod({_micros_of_day(clock)} - {earliest}, {DAY * MICROS_PER_SECOND})"
    return expr(f"timestamp_micros({earliest} + {wait})")


def floor_time(timestamp: str, seconds: int) -> Column:
    """The latest multiple of ``seconds`` that is not after the timestamp."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS_PER_SECOND}))"
    )


def shift_time(timestamp: str, seconds: int) -> Column:
    """The timestamp moved by a signed number of seconds."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + {seconds * MICROS_PER_SECOND})"
    )


def seconds_between(earlier: str, later: str) -> Column:
    """The signed distance of two timestamps in seconds, with its fraction."""
    return expr(
        f"(unix_micros({later}) - unix_micros({earlier})) / {MICROS_PER_SECOND}"
    )


def is_at_or_after_clock_time(timestamp: str, clock: time) -> Column:
    """Whether the timestamp's UTC clock time, whatever its date, is ``clock`` or later."""
    second = clock.hour * HOUR + clock.minute * MINUTE + clock.second
    return expr(f"{_second_of_day(timestamp)} >= {second}")


def format_clock_time(timestamp: str) -> Column:
    """The timestamp's UTC clock time as ``HH:mm:ss``."""
    zoneless = (
        f"timestampadd(SECOND, {_second_of_day(timestamp)}, TIMESTAMP_NTZ '1970-01-01')"
    )
    return expr(f"substr(string({zoneless}), 12)")


def utc_hour(timestamp: str) -> Column:
    """The timestamp's UTC hour, 0 to 23."""
    return expr(f"int({_second_of_day(timestamp)} div {HOUR})")


def utc_date(timestamp: str) -> Column:
    """The timestamp's UTC date."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))")


def _epoch_micros(moment: datetime) -> int:
    return (moment - _EPOCH) // timedelta(microseconds=1)


def _second_of_day(timestamp: str) -> str:
    return f"pmod(unix_seconds({timestamp}), {DAY})"


def _micros_of_day(clock: str) -> str:
    hours, minutes, seconds = (
        f"try_cast(substr({clock}, {at}, 2) AS bigint)" for at in (1, 4, 7)
    )
    fraction = f"try_cast(rpad(substr({clock}, 10), 6, '0') AS bigint)"
    # A valid time is never null. Saying so saves parsing it twice, for a null test before a join.
    return f"nvl((({hours} * 60 + {minutes}) * 60 + {seconds}) * {MICROS_PER_SECOND} + {fraction}, 0)"

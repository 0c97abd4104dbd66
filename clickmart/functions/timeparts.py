"""Time bucketing that does not depend on the session time zone.

Days, minutes and 10-second panes are cut on the UTC epoch by integer
arithmetic on microseconds, so results are the same whatever zone a
session is configured with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _floor_micros(ts: Column, step: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(step))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(
        (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_minute(ts: Column) -> Column:
    """The start of the minute holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_MINUTE))


def utc_pane(ts: Column, seconds: int = 10) -> Column:
    """The start of the ``seconds``-long pane on the epoch grid holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, seconds * MICROS_PER_SECOND))


def parse_action_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant."""
    return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in UTC, null for null."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86_400))
    text = F.format_string("%s %02d:%02d:%02d", utc_day(ts).cast("string"), F.floor(second / 3600),
                           F.floor(second / 60) % 60, second % 60)
    return F.when(ts.isNotNull(), text)

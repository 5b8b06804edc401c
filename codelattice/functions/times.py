"""UTC date and ISO-8601 helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_UTC = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"
_LENGTH_WITH_FRACTION = len("YYYY-MM-DDThh:mm:ss.ffffff")


def _to_utc_ntz(timestamp: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ss.ffffffZ``, omitting a zero fraction."""
    text = F.replace(_to_utc_ntz(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        text.contains("."), F.rpad(text, _LENGTH_WITH_FRACTION, "0")
    ).otherwise(text)
    return F.concat(padded, F.lit("Z"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 UTC string as a timestamp; null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_UTC), text.try_cast("timestamp"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )

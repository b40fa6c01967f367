"""Time columns.

Provider time text looks like ``2024-05-06T07:02:52.581Z``.  Only that exact
form (three fraction digits, a literal ``Z`` meaning UTC) is read; anything
else, such as text without milliseconds, gives null.  Parsed times are
truncated to whole epoch seconds, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of one snapshot step, in seconds (the producer polls every five minutes).
BUCKET_SECONDS = 300

# The one time-text form the pipeline reads: yyyy-MM-ddTHH:mm:ss.SSSZ.
MILLIS_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_millis(text: Column | str) -> Column:
    """True when the text has the strict millisecond UTC form (null for null text)."""
    return _col(text).rlike(MILLIS_TEXT_PATTERN)


def epoch_of_text(text: Column | str) -> Column:
    """Strict time text to whole epoch seconds (bigint); null for any other form."""
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(_PARSE_FORMAT))
    return F.when(has_millis(t), F.unix_seconds(parsed))


def bucket_of(ts: Column | str, step_s: int = BUCKET_SECONDS) -> Column:
    """Epoch-aligned step number of a timestamp: floor(epoch seconds / step)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(step_s * 1_000_000)).cast("bigint")


def bucket_start(bucket: Column | str, step_s: int = BUCKET_SECONDS) -> Column:
    """Start instant of a step number."""
    return F.timestamp_seconds(_col(bucket) * F.lit(step_s))


def format_label(ts: Column | str, tz: str = "UTC") -> Column:
    """Write an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in zone ``tz`` (whole seconds).

    The ``Z`` is literal text.  With the default ``tz="UTC"`` the label is a
    true UTC label whatever the session zone.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz), F.to_timestamp_ntz(_col(ts)))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")

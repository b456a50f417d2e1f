"""Time expressions: strict ISO-8601 parsing, month labels and window text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK = "7 days"

# ISO-8601 local date-time with a required offset: seconds and a fraction of
# up to nine digits are optional, the offset is 'Z' or +hh:mm / -hh:mm.
_ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"


def event_time(date_text: Column) -> Column:
    """The report date as a UTC instant, or null when it is not a valid
    ISO-8601 date-time with an offset.

    One regular expression checks the shape (the parser alone would accept
    other offset forms); the strict parser then rejects impossible days such
    as February 30 instead of rolling them over.  A fraction beyond
    microseconds is truncated.
    """
    return F.when(date_text.rlike(_ISO_OFFSET), F.try_to_timestamp(date_text, F.lit(_PATTERN)))


def month_label(date_text: Column, parsed: Column) -> Column:
    """``yyyy-MM`` in the report's own offset (the first seven characters of
    its date), or ``UNKNOWN`` when the date did not parse."""
    return F.when(parsed.isNotNull(), F.substring(date_text, 1, 7)).otherwise(F.lit("UNKNOWN"))


def window_of(ts: Column | str, duration: str = WEEK) -> Column:
    """Tumbling window ``[start, end)`` of the given length, aligned to the
    Unix epoch (seven-day windows start on Thursdays)."""
    return F.window(ts, duration)


def utc_text(ts: Column | str) -> Column:
    """An instant as UTC text such as ``2000-12-28T00:00:00Z``.

    Needs a UTC session (see :func:`blotter.session.use_utc`)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def epoch_millis_text(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant as decimal text."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts).cast("string")

"""Time parsing shared by the click-stream jobs.

Click events carry their time as ISO text.  Only two forms are accepted, both in
UTC: ``yyyy-MM-ddTHH:mm:ss.SSSZ`` and ``yyyy-MM-ddTHH:mm:ssZ``.  Anything else
(space-separated, other precisions, empty, NULL, impossible dates) is NULL.
The zone designator is parsed as an offset, so the result is the same instant
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted event-time forms, as a pattern over the whole text.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$"


def parse_event_time(text: Column | str) -> Column:
    """Parse accepted ISO event-time text to a timestamp instant; NULL otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


def utc_date_of_event_time(text: Column | str) -> Column:
    """The UTC calendar date of accepted event-time text (the text's own date)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(parse_event_time(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def format_seconds(ts: Column | str) -> Column:
    """Format an instant as UTC ``yyyy-MM-dd HH:mm:ss`` text, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")

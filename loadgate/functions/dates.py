"""Legacy day/month/year text to dates and timestamps.

Exports write dates as ``dd/MM/yyyy`` but also ``d/M/yyyy`` and with a trailing
time of day. A value is a date when, after trimming, it starts with a one- or
two-digit day, a one- or two-digit month and a four-digit year separated by
``/``, followed by the end or whitespace and anything. The day must exist in its
month. Everything else (ISO dates, two-digit years, ``31/02/2019``, ``n/a``)
is NULL. Each value costs one regex extraction and one ``try_to_date``, both
inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading blanks, then day/month/four-digit year, then the end or a blank and anything.
_DATE_PREFIX = r"(?s)^\s*(\d{1,2}/\d{1,2}/\d{4})(?:\s.*)?$"
# Leading blanks, day/month/year, blanks, hour:minute:second, trailing blanks.
# Any other text matches the second branch, which leaves all parts empty.
_DATE_TIME = r"(?s)^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})\s*$|^.*$"


def legacy_date(c: Column) -> Column:
    """Parse day/month/four-digit-year text into a DATE; unreadable text gives NULL."""
    return F.try_to_date(F.regexp_extract(c, _DATE_PREFIX, 1), "d/M/yyyy")


def legacy_timestamp(c: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` text into a TIMESTAMP_NTZ; anything else gives NULL.

    The session's time zone plays no part, so no time is moved by a clock change.
    """
    return F.regexp_replace(c, _DATE_TIME, "$3-$2-$1 $4:$5:$6").try_cast("timestamp_ntz")

"""Wall-clock arithmetic on zone-less timestamps.

Converting a ``TIMESTAMP_NTZ`` to an instant goes through the session time
zone, which shifts values around daylight-saving changes (and moves times
that fall in a skipped hour).  The store's times are wall-clock values, so
durations are computed from their date and clock fields, which no zone
touches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(col: Column | str) -> Column:
    """Seconds (with microseconds) from 1970-01-01 00:00 to the wall-clock time ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("decimal(20,6)")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("decimal(20,6)") \
        + F.extract(F.lit("SECOND"), c).cast("decimal(20,6)")
    return (days * 86400 + clock).cast("double")

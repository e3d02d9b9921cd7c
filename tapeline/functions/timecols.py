"""Time arithmetic on zone-free timestamps.

``timestamp_ntz`` values have no direct epoch conversion (``unix_micros`` and
casts to long reject them), and going through a zoned timestamp would make
results depend on the session time zone. Differences against the epoch do
neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def floor_to_seconds(micros: Column) -> Column:
    """Floor epoch microseconds to whole seconds, still in microseconds."""
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("long") * F.lit(MICROS_PER_SECOND)


def minute_start(c: str | Column) -> Column:
    """The timestamp truncated to its whole minute, keeping the zone-free type."""
    col = F.col(c) if isinstance(c, str) else c
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), col))
    return col - past

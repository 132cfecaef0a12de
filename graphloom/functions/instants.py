"""Parsing of source timestamps that carry an explicit UTC offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An instant is an ISO 8601 date-time with seconds and an offset: Z or +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def iso_instant(value: Column | str) -> Column:
    """Parse ``value`` to a timestamp when it is a valid instant, else null.

    Values without seconds or offset, impossible calendar dates, ``MM/DD/YYYY`` text,
    empty strings and nulls all give null, so they rank below every real instant.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.when(
        value.rlike(ISO_INSTANT_PATTERN),
        F.try_to_timestamp(value, F.lit(ISO_INSTANT_FORMAT)),
    )

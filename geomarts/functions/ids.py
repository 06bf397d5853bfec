"""User ids that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_PATTERN = r"^[0-9]+\z"


def digits_to_long(text) -> Column:
    """Text made only of decimal digits read as BIGINT; anything else (or an overflow) gives NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("long"))

"""Date parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(as_of: Column | str | dt.date | None) -> Column:
    """The reference date of a run as a date column.

    ``None`` means the current date, which Spark fixes once per query, so every
    row of a run sees the same day.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")

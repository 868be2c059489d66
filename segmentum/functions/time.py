"""Time literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def zoneless(moment: dt.datetime) -> Column:
    """A timestamp without time zone, the same in every session time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")

"""Date parsing and calendar helpers."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: str) -> Column:
    """Parse the column strictly as yyyy-MM-dd (year 1000 or later), returning null for anything else."""
    return F.when(F.col(text).rlike(_ISO_DATE), F.col(text).try_cast("date"))


def month_ends(year: int) -> list[date]:
    return [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]

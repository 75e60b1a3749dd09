"""Column expressions over feed file names.

Feed files are named ``dockfeed_YYYYMMDD_<collector>.txt``; a file delivered a
second time ends in ``_resend.txt`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed file name: date, collector and an optional resend marker.
FILE_NAME_PATTERN = r"^dockfeed_([0-9]{8})_(.+?)(_resend)?\.txt$"


def collector(file_name: Column | str = "file_name") -> Column:
    """Collector part of a feed file name, without a trailing ``_resend``; NULL if not a feed name."""
    c = _col(file_name)
    return F.when(c.rlike(FILE_NAME_PATTERN), F.regexp_extract(c, FILE_NAME_PATTERN, 2))


def file_date(file_name: Column | str = "file_name") -> Column:
    """Date in a feed file name as DATE; NULL if the name or the date is not valid."""
    c = _col(file_name)
    digits = F.regexp_extract(c, FILE_NAME_PATTERN, 1)
    made = F.try_make_timestamp_ntz(
        digits.substr(1, 4).cast("int"), digits.substr(5, 2).cast("int"), digits.substr(7, 2).cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(c.rlike(FILE_NAME_PATTERN), F.to_date(made))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

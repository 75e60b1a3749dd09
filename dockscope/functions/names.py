"""Column expressions over station names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPOGRAPHIC_APOSTROPHE = "’"


def normalized_name(name: Column | str = "station") -> Column:
    """Spelling-insensitive form of a station name.

    The typographic apostrophe becomes ``'``, surrounding spaces are trimmed,
    runs of spaces become one and the result is lower-cased.  Two spellings
    with the same normal form name the same station.
    """
    c = F.col(name) if isinstance(name, str) else name
    c = F.replace(c, F.lit(TYPOGRAPHIC_APOSTROPHE), F.lit("'"))
    c = F.regexp_replace(F.trim(c), " +", " ")
    return F.lower(c)


def initial(name: Column | str = "station") -> Column:
    """First character of a name, or the empty string for an empty name."""
    c = F.col(name) if isinstance(name, str) else name
    return F.substring(c, 1, 1)

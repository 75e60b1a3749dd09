"""Distinct counts in bounded memory.

They use Spark's theta sketch, which is exact while the number of distinct
values stays below the sketch's nominal size and has a standard error of about
0.8% beyond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

THETA_LG_NOM_ENTRIES = 14


def approx_distinct(col: str | Column, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct values of a string column, exact below 2**lg_nom_entries values.

    The theta sketch skips empty strings, so every value is prefixed with one
    character first: the empty string then counts like any other value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("#"), c), lg_nom_entries))

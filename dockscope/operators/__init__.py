"""Reusable DataFrame -> DataFrame steps shared by batch and streaming jobs."""

from dockscope.operators.aggregate import (
    count_by,
    dense_positions,
    order_by_count,
    sum_count_by,
    top,
    top_per_group,
    with_share,
)
from dockscope.operators.parse import (
    malformed_lines,
    parse_readings,
    stockouts,
    typed_readings,
    with_reading_ts,
)

__all__ = [
    "count_by", "dense_positions", "malformed_lines",
    "order_by_count", "parse_readings", "stockouts", "sum_count_by", "top",
    "top_per_group", "typed_readings", "with_reading_ts", "with_share",
]

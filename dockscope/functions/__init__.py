"""Column expressions used by every dockscope job."""

from dockscope.functions.fields import (
    FIELD_NAMES,
    N_FIELDS,
    WEEKDAY_NAMES,
    decimal_number,
    field,
    is_stockout,
    n_fields,
    parse_wall_clock,
    parse_wall_clock_strict,
    percentage,
    slot,
    split_fields,
    weekday_name,
    whole_number,
)
from dockscope.functions.files import collector, file_date
from dockscope.functions.names import initial, normalized_name

__all__ = [
    "FIELD_NAMES", "N_FIELDS", "WEEKDAY_NAMES", "collector", "decimal_number",
    "field", "file_date", "initial", "is_stockout", "n_fields", "normalized_name",
    "parse_wall_clock", "parse_wall_clock_strict", "percentage", "slot", "split_fields",
    "weekday_name", "whole_number",
]

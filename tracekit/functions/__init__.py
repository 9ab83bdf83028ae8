"""Column expressions and ordering helpers shared by the jobs."""

from .ordering import broadcast_if_small, number_rows, number_within
from .text import (
    DECIMAL_INTEGER,
    DECIMAL_NUMBER,
    before_first,
    between_first_and_second,
    decimal_or_null,
    field,
    is_long,
    join_fields,
    split_fields,
    strict_long,
    strip_space,
    with_split_fields,
)
from .timeaxis import floor_div, int_div, window_range

__all__ = [
    "DECIMAL_INTEGER",
    "DECIMAL_NUMBER",
    "before_first",
    "between_first_and_second",
    "broadcast_if_small",
    "decimal_or_null",
    "field",
    "floor_div",
    "int_div",
    "is_long",
    "join_fields",
    "number_rows",
    "number_within",
    "split_fields",
    "strict_long",
    "strip_space",
    "window_range",
    "with_split_fields",
]

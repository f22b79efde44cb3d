"""Column-expression builders shared by the operators (all JVM-side built-ins)."""

from orderflow.functions.decode import bytes_to_text, event_struct, named_event_columns, with_parsed_event
from orderflow.functions.money import cents, exact, exact_mean, exact_sum, round2
from orderflow.functions.timeparse import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_time,
    instant_or_now,
    parse_event_time,
    utc_literal,
)

__all__ = [
    "MICROS_PER_HOUR", "MICROS_PER_MINUTE", "MICROS_PER_SECOND", "bytes_to_text", "cents",
    "event_struct", "exact", "exact_mean", "exact_sum",
    "floor_time", "instant_or_now", "named_event_columns", "parse_event_time",
    "round2", "utc_literal",
]

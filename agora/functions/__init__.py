"""Column expressions shared by the operators: strict JSON and strict times."""

from agora.functions.json import (
    event_type,
    field_string,
    is_event,
    is_object,
    parse_strict,
    parse_object,
    string_value,
)
from agora.functions.times import format_ts, parse_event_time, report_days

__all__ = [
    "event_type",
    "field_string",
    "format_ts",
    "is_event",
    "is_object",
    "parse_object",
    "string_value",
    "parse_event_time",
    "parse_strict",
    "report_days",
]

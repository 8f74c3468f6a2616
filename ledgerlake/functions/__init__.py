"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from Spark's built-in functions, so the work stays
in the JVM and inside whole-stage code generation.
"""

from ledgerlake.functions.json_values import (
    element_field_ok,
    elements_well_typed,
    parse_elements,
)
from ledgerlake.functions.money import revenue, revenue_decimal
from ledgerlake.functions.status import cancelled, kept_status
from ledgerlake.functions.validity import event_time, valid_day, valid_time

__all__ = [
    "cancelled",
    "element_field_ok",
    "elements_well_typed",
    "kept_status",
    "parse_elements",
    "valid_day",
    "valid_time",
]

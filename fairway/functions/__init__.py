"""Column expressions shared by the operators (all built from Spark SQL functions)."""

from fairway.functions.values import (
    finish_position,
    is_missing,
    is_number,
    try_divide,
)

__all__ = ["finish_position", "is_missing", "is_number", "try_divide"]

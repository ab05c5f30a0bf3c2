"""Strict typing of CSV text fields.

A plain cast is too lenient for station files: it trims spaces and accepts a
leading '+'. These expressions accept exactly an optional minus and digits for
integers, and an optional minus, digits and an optional fraction for decimal
numbers; everything else, overflow included, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional minus, then ASCII digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal field: optional minus, digits, optional '.' and more digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def strict_int(text: Column) -> Column:
    """32-bit integer or NULL (no spaces, no sign but '-', no overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Finite decimal number or NULL."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)

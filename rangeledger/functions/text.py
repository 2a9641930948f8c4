"""String helpers that treat empty strings and nulls as equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({column}), '')")


def concat_fields(separator: str, *fields: Column | str) -> Column:
    """Concatenate fields with ``separator``, rendering nulls as empty strings instead of skipping them."""
    string_cols = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    return F.array_join(F.array(*string_cols), separator, "")


def full_name() -> Column:
    """Concatenate a visitor's surname, first name and patronymic, separated by spaces."""
    return concat_fields(" ", "surname", "first_name", "patronymic")

"""Compile ordered business rules into a single CASE expression."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rangeledger.codes import OK

Rule = tuple[int, str]
"""A result code and the SQL condition that triggers it."""


def _build_case_expr(rules: Iterable[Rule]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {int(code)}" for code, condition in rules
    )
    return f"CASE {branches} ELSE {OK} END"


def first_matching_code(rules: Iterable[Rule]) -> Column:
    """Return the code of the first matching rule, or 0 if none match. A null condition does not match."""
    return F.expr(_build_case_expr(rules))


def build_pass_condition(rules: Iterable[Rule]) -> str:
    """Build a SQL predicate that is true when the rules evaluate to ``OK`` (0)."""
    return f"{_build_case_expr(rules)} = {OK}"

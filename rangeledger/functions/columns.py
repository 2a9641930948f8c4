"""Helpers for building lists of computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**exprs: Column | str) -> list[Column]:
    """Return one aliased column per keyword, for ``select`` and ``agg``. Strings are parsed as SQL expressions."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def with_columns_evaluated_once(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """Add expensive columns that are evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it. The optimizer
    cannot inline through a generator, so the expressions are wrapped in one that yields a single row.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**exprs)))))

"""Evaluate expensive expressions once per row.

Catalyst pushes a filter through projections by copying the projected
expressions into the predicate, so a costly expression (a JSON parse, a
regular-expression time parse) that a later filter tests ends up evaluated
once in the filter and again in the projection, once per reference.  A
one-element ``inline`` generator is a boundary filters are never pushed
below, so expressions computed inside it run exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(frame: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``frame``'s ``keep`` columns plus each named expression, computed once."""
    return frame.select(*keep, F.inline(F.array(F.struct(
        *[e.alias(name) for name, e in exprs.items()]))))


def settle(frame: DataFrame) -> DataFrame:
    """Pass every column through a generator boundary.

    Expensive columns computed below (in a projection, where whole-stage
    code generation shares their common parts) are then read as plain
    values by any filter above, instead of being recomputed inside it.
    """
    return frame.select(F.inline(F.array(F.struct(*[F.col(c) for c in frame.columns]))))

"""Helpers for building large column expressions that are cheap to plan and evaluate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often it is referenced, even in a lambda or branch."""
    return F.transform(F.array(value), func)[0]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR. A balanced tree avoids a planner stack overflow with thousands of conditions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])

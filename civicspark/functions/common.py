"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """`body(v)` where `v` is `value` evaluated once per row.

    A column expression used inside a lambda (transform, zip_with) is
    re-evaluated for every array element; passing it through here makes it
    a lambda variable instead: the start value of an aggregate over an
    empty array, handed to the aggregate's finish function.
    """
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, body)

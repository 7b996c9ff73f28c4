"""Column helpers shared by the operators that run as SQL functions only."""
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often
    lambdas inside ``use`` refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def positions(first: Column, last: Column) -> Column:
    """first, first + 1, ... last; empty if last comes before first."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

"""Column expression helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(items: Column) -> Column:
    """Return the zero-based indices of a non-empty array."""
    return F.sequence(F.lit(0), F.size(items) - 1)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums of a non-empty integer array in log n doubling passes."""

    def add_shifted(totals: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals, lambda x, i: x + F.coalesce(F.get(totals, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def split_into_runs(items: Column, is_run_start: Callable[[Column], Column]) -> Column:
    """Split a non-empty array before each index above 0 for which `is_run_start` is true."""

    def split_at(starts: Column) -> Column:
        def slice_run(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(items))
            return F.slice(items, start + 1, end - start)

        return F.transform(starts, slice_run)

    return let(F.filter(indices(items), lambda i: (i == 0) | is_run_start(i)), split_at)

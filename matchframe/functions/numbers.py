"""Numeric column helpers. Those for wide column lists return SQL strings for faster planning."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

UNSIGNED_NUMBER = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
PLAIN_NUMBER = rf"[+-]?{UNSIGNED_NUMBER}"


def to_number(text: Column, pattern: str = PLAIN_NUMBER) -> Column:
    """Cast `text` to double if it fully matches `pattern`; a plain cast would also accept "nan"."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text.cast("double") + 0.0)


def to_indicator(condition: Column) -> Column:
    """Convert a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def gapless_sql(array: str) -> str:
    """Return a SQL predicate checking that a NaN-free array has no null elements.

    With no NaN to find, `array_contains` returns null if any element is null and false otherwise.
    """
    return f"array_contains({array}, double('nan')) IS NOT NULL"


def finite_sql(column_name: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"IF(abs({column_name}) < double('inf'), {column_name}, NULL)"


def all_present_sql(fields: Iterable[StructField]) -> str:
    """Return a SQL predicate checking that none of the columns is null, NaN or infinite."""
    return " AND ".join(
        f"{finite_sql(field.name) if _is_double(field) else field.name} IS NOT NULL"
        for field in fields
    )


def is_missing_sql(field: StructField) -> str:
    """Return a SQL predicate checking whether the column is null or NaN."""
    name = field.name
    return (
        f"({name} IS NULL OR isnan({name}))"
        if _is_double(field)
        else f"({name} IS NULL)"
    )


def pack_sql(expressions: Iterable[str]) -> str:
    """Return SQL that combines the expressions into an array of doubles."""
    return f"array({', '.join(f'double({expression})' for expression in expressions)})"


def unpack_sql(array: str, names: Iterable[str]) -> list[str]:
    """Return SQL expressions that select an array's leading elements as the named columns."""
    return [f"{array}[{index}] AS {name}" for index, name in enumerate(names)]


def repack_sql(array: str, names: Sequence[str], selected_names: Iterable[str]) -> str:
    """Return SQL that projects an array with elements labelled `names` onto `selected_names`.

    Avoid this for a computed array that is used nowhere else: Spark would recompute it per element.
    """
    index_by_name = {name: index for index, name in enumerate(names)}
    indices_sql = ", ".join(str(index_by_name[name]) for name in selected_names)
    return f"transform(array({indices_sql}), place -> {array}[place])"


def _is_double(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType)

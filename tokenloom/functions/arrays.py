"""Array validation and reshaping helpers. They avoid lambdas, which Spark codegen does not support."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    reverse,
    size,
    when,
)

# Arithmetic on short arrays is unrolled, which is about twice as fast as a lambda.
# Beyond this length the generated code would be too large to compile.
MAX_UNROLLED_ELEMENTS = 64


def is_finite(value: Column) -> Column:
    """Return whether a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def _excludes_value_and_null(values: Column, value: float) -> Column:
    """Return whether an array is non-null and contains neither ``value`` nor null.

    Relies on ``array_contains`` returning null, not false, when there is no match and the array
    contains a null.
    """
    return array_contains(values, value).eqNullSafe(False)


def all_finite(values: Column) -> Column:
    """Return whether an array is non-null and contains only finite numbers."""
    has_finite_bounds = is_finite(array_min(values)) & is_finite(array_max(values))
    return _excludes_value_and_null(values, math.inf) & (
        has_finite_bounds | (size(values) == 0)
    )


def all_token_ids(tokens: Column) -> Column:
    """Return whether an array is non-null and contains no null or negative ids."""
    return _excludes_value_and_null(tokens, -1) & (
        coalesce(array_min(tokens), lit(0)) >= 0
    )


def last_items(values: Column, count: int | Column) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(values), 1, count))


def format_ids(ids: Column | str) -> Column:
    """Format ids as a space-separated string of decimal numbers."""
    ids = col(ids) if isinstance(ids, str) else ids
    return array_join(ids.cast("array<string>"), " ")


def element_columns(name: str, count: int, prefix: str) -> list[Column]:
    """Expand array column ``name`` into the columns ``<prefix>0``, ``<prefix>1``, ..."""
    return [expr(f"{name}[{index}] AS {prefix}{index}") for index in range(count)]


def absolute_sum(name: str, count: int) -> Column:
    """Return the L1 norm of array column ``name``, which has ``count`` elements."""
    if count > MAX_UNROLLED_ELEMENTS:
        return aggregate(name, lit(0.0), lambda acc, x: acc + F.abs(x))
    return expr(" + ".join(f"abs({name}[{index}])" for index in range(count)))

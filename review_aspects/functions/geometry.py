"""Arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)


def element_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(
        element_sum(transform(vector, lambda value: value.cast("double") * value))
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(zip_with(left, right, lambda a, b: a - b))


def divide_elements(vector: Column, divisor: Column) -> Column:
    """Divide each element by ``divisor``, which is evaluated once rather than per element."""
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda a, b: a / b)

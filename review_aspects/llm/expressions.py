"""Array expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    try_divide,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Sum an integer array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in log n doubling steps."""
    last_step = floor(log2(greatest(size(numbers), lit(1)))).cast("int")

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    return aggregate(sequence(lit(0), last_step), numbers, add_shifted)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)

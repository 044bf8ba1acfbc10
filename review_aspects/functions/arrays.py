"""Generator expressions that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, explode, lit


def evaluate_once(value: Column) -> Column:
    """Return the value unchanged, evaluated once however many downstream filters use it.

    With a plain projection, predicate pushdown would copy the expression into the filter.
    """
    return explode(array(value))


def explode_once(values: Column) -> Column:
    """Explode an expensive array expression without re-evaluating it.

    When a bare column is exploded, Spark infers a non-empty filter and pushes it down.
    It does not do so for any other expression.
    """
    return explode(concat(values))


def explode_with_null_row(values: Column) -> Column:
    """Explode an array with an extra null row, so an aggregation can also count input rows."""
    return explode(concat(values, array(lit(None))))

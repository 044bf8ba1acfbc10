"""Per-aspect count vectors, stored as one array per row.

Summing the arrays element-wise yields all aspects of a group, zeros included, together with the
group-level totals in a single partially aggregated shuffle. Each task emits one row per group,
regardless of key skew.

Expressions are built as SQL strings, because a call per element would need many JVM round trips.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, posexplode

from review_aspects.functions.constants import typed_literal
from review_aspects.taxonomy import Taxonomy


def count_reviews_per_aspect(
    taxonomy: Taxonomy, aspect_ids: Sequence[int], weight: str = "1"
) -> Column:
    """Build an aggregate summing ``weight`` per aspect over rows with any of its ``leaves``."""

    def build_predicate(aspect_id: int) -> str:
        conditions = [
            f"array_contains(leaves, {leaf}L)" for leaf in taxonomy.members(aspect_id)
        ]
        return " OR ".join(conditions) or "false"

    return _bigint_array(
        (f"coalesce(sum(if({build_predicate(a)}, {weight}, 0)), 0)" for a in aspect_ids)
    )


def sum_vectors(column: str, size: int) -> Column:
    """Build an aggregate that sums an array column element-wise, keeping the column name."""
    return _bigint_array(f"coalesce(sum({column}[{i}]), 0)" for i in range(size)).alias(
        column
    )


def explode_by_aspect(
    groups: DataFrame, aspect_ids: Sequence[int], *vector_cols: str
) -> DataFrame:
    """Explode to one row per group and aspect, replacing each vector with that aspect's element."""
    ids = typed_literal(list(aspect_ids), "array<bigint>")
    exploded = groups.select("*", posexplode(ids).alias("_slot", "aspect_id"))
    return exploded.withColumns(
        {name: get(name, "_slot") for name in vector_cols}
    ).drop("_slot")


def _bigint_array(element_exprs: Iterable[str]) -> Column:
    return expr(f"cast(array({', '.join(element_exprs)}) AS array<bigint>)")

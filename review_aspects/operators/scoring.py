"""Per-review aspect scores. Every review is kept, with zeros where nothing matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from review_aspects.operators.lexicon import Lexicon
from review_aspects.taxonomy import Aspect


def with_leaf_scores(
    reviews: DataFrame, lexicon: Lexicon, aspect_names: Sequence[str] | None = None
) -> DataFrame:
    """Add a mention count column per leaf, or per given name; 0 for a name that is not a leaf."""
    return _with_score_columns(reviews, lexicon, lexicon.taxonomy.leaves, aspect_names)


def with_parent_scores(
    reviews: DataFrame, lexicon: Lexicon, aspect_names: Sequence[str] | None = None
) -> DataFrame:
    """Add a column per parent, or per given name, that sums the mentions of its leaves."""
    return _with_score_columns(reviews, lexicon, lexicon.taxonomy.parents, aspect_names)


def _with_score_columns(
    reviews: DataFrame,
    lexicon: Lexicon,
    aspects: Sequence[Aspect],
    aspect_names: Sequence[str] | None,
) -> DataFrame:
    aspect_ids = lexicon.taxonomy.ids
    score_exprs = {
        aspect.name: f"_scores[{aspect_ids.index(aspect.aspect_id)}]"
        for aspect in aspects
    }
    columns = {
        name: expr(score_exprs.get(name, "0")) for name in aspect_names or score_exprs
    }
    return (
        lexicon.with_scores(reviews, output="_scores")
        .withColumns(columns)
        .drop("_scores")
    )

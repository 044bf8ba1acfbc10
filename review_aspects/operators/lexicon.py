"""Term dictionaries for a taxonomy's leaves, with methods to match comments against them."""

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    explode,
    lit,
    sort_array,
    struct,
)

from review_aspects.functions.constants import typed_literal
from review_aspects.operators.matching import TermMatcher, build_term_matcher
from review_aspects.taxonomy import FILM_ASPECTS, Taxonomy


class Lexicon:
    """A multiset of ``aspect_id, term`` entries. Null terms and non-leaf entries are ignored.

    Matches are counted in two ways:

    * A text *mentions* a leaf once for every entry of that leaf that it contains. Duplicate
      entries count separately, repeated occurrences do not, and an empty entry always matches.
    * A text *discusses* a leaf if it contains any non-empty term of that leaf.

    Matchers are built lazily and cached, so a streaming query loads its dictionaries once.
    """

    def __init__(self, entries: DataFrame, taxonomy: Taxonomy = FILM_ASPECTS):
        self.taxonomy = taxonomy
        self.entries = entries.select(col("aspect_id").cast("bigint"), "term").filter(
            taxonomy.is_leaf() & col("term").isNotNull()
        )

    def distinct(self) -> "Lexicon":
        """Return a lexicon with the distinct non-empty terms of each leaf."""
        return Lexicon(self._non_empty.distinct(), self.taxonomy)

    def terms(self) -> DataFrame:
        """Return the non-empty terms, deduplicated across all leaves."""
        return self._non_empty.select("term").distinct()

    @cached_property
    def matcher(self) -> TermMatcher:
        """The matcher for all entries, each tagged with its leaf id."""
        return build_term_matcher(self.entries, col("aspect_id"))

    def mentions(self, df: DataFrame, text_col: str = "comment") -> DataFrame:
        """Return one row per mention, replacing the text column with the leaf's ``aspect_id``."""
        return self.matcher.explode(df, text_col, "aspect_id")

    def with_mentions(self, df: DataFrame, text_col: str = "comment") -> DataFrame:
        """Add ``mentioned``, an array with one leaf id per mention."""
        return self.matcher.tag(df, text_col, "mentioned")

    def with_scores(
        self, df: DataFrame, text_col: str = "comment", output: str = "scores"
    ) -> DataFrame:
        """Add a vector of mention counts per aspect in id order, rolling leaves up to parents."""
        return self._slot_matcher.count_tags(
            df, text_col, output, len(self.taxonomy.ids)
        )

    def with_leaves(self, df: DataFrame, text_col: str = "comment") -> DataFrame:
        """Add ``leaves``, the ids of the leaves that the text discusses, in ascending order."""
        tagged = self._leaf_matcher.tag(df, text_col, "leaves")
        return tagged.withColumn("leaves", sort_array(array_distinct("leaves")))

    def with_matches(self, df: DataFrame, text_col: str = "comment") -> DataFrame:
        """Add ``matches``, the distinct non-empty entries in the text as ``aspect_id, term``."""
        return self._entry_matcher.tag(df, text_col, "matches")

    @property
    def _non_empty(self) -> DataFrame:
        return self.entries.filter(col("term") != "")

    @cached_property
    def _leaf_matcher(self) -> TermMatcher:
        return build_term_matcher(self._non_empty, col("aspect_id"))

    @cached_property
    def _entry_matcher(self) -> TermMatcher:
        return build_term_matcher(
            self._non_empty.distinct(), struct("aspect_id", "term")
        )

    @cached_property
    def _slot_matcher(self) -> TermMatcher:
        rollup_id = explode(self.taxonomy.credited(col("aspect_id")))
        vector_index = (
            array_position(
                typed_literal(self.taxonomy.ids, "array<bigint>"), col("credited")
            )
            - 1
        )
        return build_term_matcher(
            self.entries.withColumn("credited", rollup_id), vector_index.cast("int")
        )


def build_edition_matcher(editions: Mapping[str, Lexicon]) -> TermMatcher:
    """Build one matcher for several dictionary editions. Tags are ``edition, aspect_id``."""
    entry_dfs = [
        lexicon.entries.withColumn("edition", lit(name))
        for name, lexicon in editions.items()
    ]
    return build_term_matcher(
        reduce(DataFrame.unionByName, entry_dfs), struct("edition", "aspect_id")
    )

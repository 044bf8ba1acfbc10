"""Tables that are updated incrementally, one delivery at a time, without rescoring older reviews."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit

from review_aspects.functions.bands import DEFAULT_BANDS, Bands
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.ranking import top_n_per_group
from review_aspects.operators.reviews import is_rated_review, parse_reviews
from review_aspects.operators.vectors import explode_by_aspect, sum_vectors
from review_aspects.sources.stored_table import Delivery, StoredTable


def make_additive_merge(
    keys: Sequence[str], count_cols: Sequence[str], **vector_sizes: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for an additive upsert, summing counts and count vectors by key."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in count_cols]
        sums += [sum_vectors(name, size) for name, size in vector_sizes.items()]
        return df.groupBy(*keys).agg(*sums)

    return sum_by_key


class FilmTotals:
    """Running totals of ``mentions`` per ``film_id``, ``band`` and ``aspect_id``, omitting zeros."""

    _KEYS = ("film_id", "band", "aspect_id")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lexicon: Lexicon,
        bands: Bands = DEFAULT_BANDS,
    ):
        self.table = StoredTable(spark, path, self._KEYS)
        self._lexicon = lexicon
        self._bands = bands

    def load(self, lines: DataFrame, delivery: Delivery) -> None:
        """Add the mentions in the raw lines to the totals, unless the delivery is already loaded."""
        aspect_ids = self._lexicon.taxonomy.ids
        scored = self._lexicon.with_scores(parse_reviews(lines, self._bands))
        film_scores = scored.groupBy("film_id", "band").agg(
            sum_vectors("scores", len(aspect_ids))
        )
        exploded = explode_by_aspect(film_scores, aspect_ids, "scores").filter(
            col("scores") > 0
        )
        totals = exploded.select(*self._KEYS, col("scores").alias("mentions"))
        self.table.merge(
            totals, delivery, make_additive_merge(self._KEYS, ["mentions"])
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentReviews:
    """The latest version of every review in the typed feed, with its band and total mentions.

    Versions are ranked by ``received_at``, then ``score``, then ``comment``, all descending. A
    review whose latest version is not a rated review is soft-deleted. The table keeps a tombstone
    for it, so that duplicate rows or out-of-order deliveries cannot restore an older version.
    """

    _VERSION = ("received_at", "score", "comment")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lexicon: Lexicon,
        bands: Bands = DEFAULT_BANDS,
    ):
        self.table = StoredTable(spark, path, ["review_id"], precedence=self._VERSION)
        self._lexicon = lexicon
        self._bands = bands

    def load(self, updates: DataFrame, delivery: Delivery) -> None:
        """Upsert and soft-delete reviews, unless the delivery is already loaded.

        Only the delivery's latest versions are scored and written; no stored row is read.
        """
        if self.table.holds(delivery):
            return
        order_by = [desc_nulls_last(name) for name in self._VERSION]
        latest = top_n_per_group(
            updates.select("review_id", *self._VERSION), ["review_id"], order_by, 1
        )
        scored = self._lexicon.with_mentions(latest).select(
            "review_id",
            *self._VERSION,
            F.size("mentioned").alias("mentions"),
            self._bands.of(col("score")).alias("band"),
            (~coalesce(is_rated_review(), lit(False))).alias("withdrawn"),
        )
        self.table.append(scored, delivery)

    def read(self) -> DataFrame:
        active = self.table.read().filter(~col("withdrawn"))
        return active.select(
            "review_id", "score", "comment", "received_at", "band", "mentions"
        )

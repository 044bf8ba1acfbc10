"""Jobs that compare rating bands on the typed feed."""

from pyspark.sql import DataFrame, SparkSession

from review_aspects.operators import aspect_sets, band_statistics, sentiment
from review_aspects.operators.reviews import rated_reviews
from review_aspects.plans.sql_terms import CLAUSES, OPINIONS, REVIEW_CTES
from review_aspects.sources.tables import Tables

_BAND_CELLS = """
sizes AS (SELECT band, count(*) AS size FROM reviews GROUP BY band),
cells AS (
  SELECT band, aspect_id, parent_id IS NOT NULL AS is_leaf, coalesce(size, 0) AS size,
         count(row_id) AS n
  FROM grid LEFT JOIN sizes USING (band) LEFT JOIN discusses_any_level USING (band, aspect_id)
  GROUP BY ALL),
margins AS (
  SELECT aspect_id, sum(n)::BIGINT AS all_n, sum(size)::BIGINT AS all_size
  FROM cells GROUP BY aspect_id)"""

BAND_ASPECT_RATES_SQL = f"""{REVIEW_CTES}, {_BAND_CELLS}
SELECT band, aspect_id, n AS reviews, n / nullif(size, 0) AS share,
       share / (nullif(all_n, 0) / all_size) AS lift,
       rank() OVER (PARTITION BY band, is_leaf ORDER BY n DESC)::INTEGER AS rank
FROM cells JOIN margins USING (aspect_id)"""


def band_aspect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bands of different sizes by the share of their reviews that discuss each aspect."""
    tables = Tables(spark, data_dir)
    return band_statistics.compute_discussion_rates(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


ASPECT_BAND_ASSOCIATION_SQL = f"""{REVIEW_CTES}, {_BAND_CELLS},
expected AS (
  SELECT *, nullif(size * all_n, 0) / all_size AS yes,
         nullif(size * (all_size - all_n), 0) / all_size AS "no",
         (n + 0.5::DOUBLE) / (size - n + 0.5::DOUBLE) AS odds
  FROM cells JOIN margins USING (aspect_id) WHERE is_leaf)
SELECT aspect_id, all_n AS reviews,
       sum((n - yes) ** 2 / yes + (size - n - "no") ** 2 / "no") AS chi_square,
       sqrt(chi_square / all_size) AS cramers_v,
       max(odds) FILTER (band = 'high') / max(odds) FILTER (band = 'low') AS odds_ratio
FROM expected GROUP BY aspect_id, all_n, all_size"""


def aspect_band_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength and direction of each leaf's association with the rating bands."""
    tables = Tables(spark, data_dir)
    return band_statistics.compute_band_association(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


ASPECT_COOCCURRENCE_SQL = f"""{REVIEW_CTES}, {_BAND_CELLS},
pairs AS (
  SELECT a.band, a.aspect_id AS aspect_a, b.aspect_id AS aspect_b, count(*) AS reviews
  FROM discusses a JOIN discusses b ON a.row_id = b.row_id AND a.aspect_id < b.aspect_id
  GROUP BY ALL),
singles AS (SELECT band, aspect_id, count(*) AS n FROM discusses GROUP BY ALL)
SELECT p.*, a.n AS reviews_a, b.n AS reviews_b, p.reviews * s.size / (a.n * b.n) AS lift
FROM pairs p JOIN sizes s ON s.band = p.band
JOIN singles a ON a.band = p.band AND a.aspect_id = aspect_a
JOIN singles b ON b.band = p.band AND b.aspect_id = aspect_b"""


def aspect_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring leaf pairs in each band."""
    tables = Tables(spark, data_dir)
    return aspect_sets.count_leaf_pairs(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


def frequent_aspect_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent leaf itemsets of any size in each band."""
    tables = Tables(spark, data_dir)
    return aspect_sets.mine_frequent_itemsets(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


ASPECT_EXAMPLE_REVIEWS_SQL = f"""{REVIEW_CTES}
SELECT band, aspect_id,
       row_number() OVER (PARTITION BY band, aspect_id
                          ORDER BY n DESC, length(comment), comment)::INTEGER AS rank,
       review_id, n AS terms, comment
FROM (SELECT band, aspect_id, comment, min(review_id) AS review_id,
             count(DISTINCT term)::INTEGER AS n
      FROM matches GROUP BY ALL)
QUALIFY rank <= 3"""


def aspect_example_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three example comments per band and leaf to quote alongside the totals."""
    tables = Tables(spark, data_dir)
    return band_statistics.select_example_comments(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


def _sentiment_counts_sql(polarity_sql: str) -> str:
    """Build SQL counting clauses per band, leaf and polarity, given SQL that scores ``texts``."""
    return f"""{REVIEW_CTES},
clauses AS (SELECT band, unnest({CLAUSES}) AS clause FROM reviews),
texts AS (SELECT DISTINCT clause FROM clauses),
signs AS (
  SELECT DISTINCT term, if(polarity = 'positive', 1, -1) AS sign
  FROM polarity_terms WHERE term <> '' AND polarity IN ('positive', 'negative')),
topics AS (SELECT DISTINCT clause, aspect_id FROM texts JOIN terms ON contains(clause, term)),
opinions AS (
  SELECT band, aspect_id, coalesce(tone, 0) AS tone
  FROM clauses JOIN topics USING (clause) LEFT JOIN ({polarity_sql}) USING (clause))
SELECT band, aspect_id, count(*) FILTER (tone > 0) AS positive_clauses,
       count(*) FILTER (tone < 0) AS negative_clauses, count(*) FILTER (tone = 0) AS neutral_clauses
FROM leaf_grid LEFT JOIN opinions USING (band, aspect_id) GROUP BY ALL"""


ASPECT_SENTIMENT_SQL = _sentiment_counts_sql(
    "SELECT clause, sum(sign) AS tone FROM texts JOIN signs ON contains(clause, term) GROUP BY ALL"
)


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and neutral clauses per band and leaf."""
    tables = Tables(spark, data_dir)
    reviews = rated_reviews(tables["film_reviews"])
    return sentiment.clause_sentiment(reviews, tables.lexicon, tables["polarity_terms"])


ASPECT_SENTIMENT_WITH_NEGATION_SQL = _sentiment_counts_sql(f"""WITH {OPINIONS}
SELECT clause, sum(if(negated, -sign, sign)) AS tone
FROM (SELECT DISTINCT clause, opinion AS term, negated FROM voiced) JOIN signs USING (term)
GROUP BY clause""")


def aspect_sentiment_with_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clauses per band, leaf and polarity, handling negation ("not boring" is positive)."""
    tables = Tables(spark, data_dir)
    reviews = rated_reviews(tables["film_reviews"])
    return sentiment.clause_sentiment_with_negation(
        reviews, tables.lexicon, tables["polarity_terms"], tables["negation_terms"]
    )


def approx_aspect_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors and films for each aspect."""
    tables = Tables(spark, data_dir)
    return band_statistics.estimate_reach(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comment length quantiles per leaf to show where long comments drive the totals."""
    tables = Tables(spark, data_dir)
    return band_statistics.compute_length_quantiles(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )

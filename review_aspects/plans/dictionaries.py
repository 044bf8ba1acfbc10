"""Jobs for auditing and extending the aspect dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from review_aspects.operators import term_audit, term_discovery, term_graph
from review_aspects.operators.reviews import parse_reviews, rated_reviews
from review_aspects.plans.sql_terms import (
    CLAUSES,
    FILE_ENTRIES,
    LEXICON,
    LINE_CTES,
    REVIEW_CTES,
    han_phrases_sql,
)
from review_aspects.session import new_work_folder
from review_aspects.sources.result_tables import replace_table
from review_aspects.sources.tables import Tables

TERM_USAGE_SQL = f"""{LINE_CTES},
listings AS (
  SELECT aspect_id, term, count(*) AS copies, count(*) OVER (PARTITION BY term) AS leaves
  FROM entries GROUP BY aspect_id, term)
SELECT l.*, count(*) FILTER (band = 'low') AS low_reviews,
       count(*) FILTER (band = 'middle') AS middle_reviews,
       count(*) FILTER (band = 'high') AS high_reviews
FROM listings l LEFT JOIN reviews ON contains(comment, term) GROUP BY ALL"""


def term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching reviews per term and band, and identify unused, duplicate or shared terms."""
    tables = Tables(spark, data_dir)
    return term_audit.compute_term_usage(
        parse_reviews(tables["review_lines"]), tables.lexicon
    )


BAND_TOP_TERMS_SQL = f"""{REVIEW_CTES}
SELECT band, aspect_id,
       row_number() OVER (PARTITION BY band, aspect_id ORDER BY count(*) DESC, term)::INTEGER
         AS rank,
       term, count(*) AS reviews
FROM matches GROUP BY band, aspect_id, term QUALIFY rank <= 5"""


def band_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms per rating band and leaf aspect."""
    tables = Tables(spark, data_dir)
    return term_audit.get_top_terms(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


REDUNDANT_TERMS_SQL = f"""{REVIEW_CTES},
singles AS (SELECT aspect_id, term, count(*) AS n FROM matches GROUP BY ALL),
pairs AS (
  SELECT aspect_id, a.term, b.term AS covered_by, count(*) AS shared_reviews
  FROM matches a JOIN matches b USING (row_id, aspect_id) WHERE a.term <> b.term GROUP BY ALL)
SELECT aspect_id, term, covered_by, n AS reviews, shared_reviews, shared_reviews / n AS share
FROM pairs JOIN singles USING (aspect_id, term) WHERE n >= 5 AND shared_reviews * 10 >= n * 9"""


def redundant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that nearly always co-occur with another term of the same leaf aspect.

    These terms double-count mentions in the aspect's score.
    """
    tables = Tables(spark, data_dir)
    return term_audit.find_redundant_terms(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


TERM_SNIPPETS_SQL = f"""{REVIEW_CTES}
SELECT review_id, band, aspect_id, term, start::INTEGER AS position,
       comment[greatest(start - 10, 1):start + length(term) + 9] AS snippet
FROM (SELECT *, instr(comment, term) AS start FROM matches)"""


def term_snippets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each term match with its context, so totals can be traced to the source text."""
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"]).select(
        "review_id", "band", "comment"
    )
    snippets_df = term_audit.extract_snippets(reviews_df, tables.lexicon)
    return replace_table(snippets_df, output or new_work_folder(spark, "snippets"))


LEXICON_COVERAGE_SQL = f"""{REVIEW_CTES}
SELECT band, n AS leaves, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY band) AS share,
       avg(length(comment)) AS mean_length
FROM (SELECT *, (SELECT count(*) FROM discusses d WHERE d.row_id = r.row_id)::INTEGER AS n
      FROM reviews r)
GROUP BY band, n"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lexicon coverage by counting reviews per band and number of matched leaf aspects."""
    tables = Tables(spark, data_dir)
    return term_audit.compute_coverage(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


LEXICON_ACCURACY_SQL = f"""WITH {LEXICON},
examples AS (SELECT clause_id, clause, aspect_id AS truth FROM tagged_clauses WHERE clause <> ''),
hits AS (
  SELECT DISTINCT clause_id, truth, aspect_id FROM examples JOIN terms ON contains(clause, term)),
counts AS (
  SELECT aspect_id, (SELECT count(*) FROM examples WHERE truth = l.aspect_id) AS tagged,
         count(clause_id) AS matched, count(*) FILTER (truth = aspect_id) AS correct
  FROM leaves l LEFT JOIN hits USING (aspect_id) GROUP BY aspect_id)
SELECT *, correct / nullif(matched, 0) AS precision, correct / nullif(tagged, 0) AS recall
FROM counts"""


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dictionary's precision and recall on the manually tagged clauses."""
    tables = Tables(spark, data_dir)
    return term_audit.compute_precision_recall(tables["tagged_clauses"], tables.lexicon)


TERM_PRECISION_SQL = f"""WITH {LEXICON},
votes AS (
  SELECT t.aspect_id, term, c.aspect_id AS truth, count(*) AS n
  FROM tagged_clauses c JOIN terms t ON contains(clause, term) GROUP BY ALL)
SELECT aspect_id, term, sum(n)::BIGINT AS matched,
       coalesce(sum(n) FILTER (truth = aspect_id), 0)::BIGINT AS correct,
       correct / matched AS precision,
       first(truth ORDER BY n DESC, truth IS DISTINCT FROM aspect_id, truth NULLS FIRST)
         AS usual_aspect_id
FROM votes GROUP BY aspect_id, term"""


def term_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's precision and the most common manual tag of the clauses it matches."""
    tables = Tables(spark, data_dir)
    return term_audit.compute_precision_by_term(
        tables["tagged_clauses"], tables.lexicon
    )


LEXICON_CHANGE_IMPACT_SQL = f"""{REVIEW_CTES}, {FILE_ENTRIES},
editions AS (SELECT *, true AS is_old FROM entries UNION ALL SELECT *, false FROM file_entries),
scored AS (
  SELECT row_id, band, aspect_id, count(*) FILTER (is_old) AS was,
         count(*) FILTER (NOT is_old) AS now
  FROM reviews JOIN editions ON contains(comment, term) GROUP BY ALL)
SELECT band, aspect_id, coalesce(sum(was), 0)::BIGINT AS old_mentions,
       coalesce(sum(now), 0)::BIGINT AS new_mentions,
       count(*) FILTER (was <> now) AS changed_reviews
FROM leaf_grid LEFT JOIN scored USING (band, aspect_id) GROUP BY ALL"""


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mention counts between the current and next lexicon versions."""
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"])
    return term_audit.compute_change_impact(
        reviews_df, tables.lexicon, tables.next_lexicon
    )


TERM_CANDIDATES_SQL = f"""{REVIEW_CTES},
unmatched AS (
  FROM (SELECT row_id, unnest({CLAUSES}) AS clause FROM reviews)
  ANTI JOIN terms ON contains(clause, term)),
phrases AS (SELECT DISTINCT row_id, phrase FROM {han_phrases_sql("unmatched", "clause", [2, 3, 4])}),
scored AS (
  SELECT aspect_id, phrase, n, count(*) AS shared_reviews, shared_reviews / (n + 20) AS strength
  FROM (SELECT *, count(*) OVER (PARTITION BY phrase) AS n FROM phrases)
  JOIN discusses USING (row_id) GROUP BY aspect_id, phrase, n HAVING shared_reviews >= 3)
SELECT aspect_id,
       row_number() OVER (PARTITION BY aspect_id ORDER BY strength DESC, phrase)::INTEGER AS rank,
       phrase, n AS reviews, shared_reviews, strength
FROM scored QUALIFY rank <= 20"""


def term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new terms from unmatched phrases that frequently co-occur with a leaf aspect."""
    tables = Tables(spark, data_dir)
    return term_discovery.find_candidate_phrases(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


APPROX_UNMATCHED_PHRASES_SQL = f"""{REVIEW_CTES},
unmatched AS (SELECT row_id, comment FROM reviews ANTI JOIN discusses USING (row_id))
SELECT phrase, count(DISTINCT row_id) AS reviews,
       (SELECT count(*) FROM unmatched) AS unmatched_reviews
FROM {han_phrases_sql("unmatched", "comment", [2])}
GROUP BY phrase HAVING count(DISTINCT row_id) * 100 >= (SELECT count(*) FROM unmatched)"""


def approx_unmatched_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent phrases in reviews that match no dictionary term."""
    tables = Tables(spark, data_dir)
    return term_discovery.find_unmatched_phrases(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )


def lexicon_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively propagate leaf aspect labels from dictionary-matched to unmatched clauses."""
    tables = Tables(spark, data_dir)
    return term_discovery.propagate_labels(tables["film_reviews"], tables.lexicon)


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by graph centrality within each rating band."""
    tables = Tables(spark, data_dir)
    return term_graph.compute_term_centrality(
        rated_reviews(tables["film_reviews"]), tables.lexicon
    )

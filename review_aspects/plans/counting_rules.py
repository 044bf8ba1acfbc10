"""Jobs that compute band totals using alternatives to the report's counting rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from review_aspects.operators import counting_rules
from review_aspects.operators.reviews import parse_reviews
from review_aspects.plans.sql_terms import BAND, LEXICON, MATCHING, LINE_CTES
from review_aspects.sources.tables import Tables

BAND_THRESHOLD_SWEEP_SQL = f"""{LINE_CTES},
cells AS (
  SELECT *, unnest(range(low_max + 2, 11))::INTEGER AS high_min
  FROM (SELECT band, aspect_id, unnest(range(9))::INTEGER AS low_max FROM grid))
SELECT low_max, high_min, c.band, c.aspect_id, coalesce(sum(n), 0)::BIGINT AS mentions
FROM cells c LEFT JOIN (SELECT aspect_id, score, count(*) AS n FROM mentions GROUP BY ALL) m
  ON m.aspect_id = c.aspect_id
  AND c.band = if(score <= low_max, 'low', if(score >= high_min, 'high', 'middle'))
GROUP BY ALL"""


def band_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of the two band thresholds."""
    tables = Tables(spark, data_dir)
    return counting_rules.sweep_thresholds(
        parse_reviews(tables["review_lines"]), tables.lexicon
    )


DISTINCT_REVIEW_TOTALS_SQL = f"""{LINE_CTES},
records AS (SELECT min(row_id) FROM reviews GROUP BY review_id, score_text, review_time, comment),
comments AS (SELECT min(row_id) FROM reviews GROUP BY band, comment)
SELECT band, aspect_id, count(row_id) AS mentions,
       count(row_id) FILTER (row_id IN (FROM records)) AS distinct_mentions,
       count(row_id) FILTER (row_id IN (FROM comments)) AS distinct_comment_mentions
FROM grid LEFT JOIN mentions USING (band, aspect_id) GROUP BY band, aspect_id"""


def distinct_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals before and after deduplicating redelivered lines and copied comments."""
    tables = Tables(spark, data_dir)
    reviews = parse_reviews(tables["review_lines"])
    return counting_rules.compute_deduplicated_totals(reviews, tables.lexicon)


COMMA_TOLERANT_TOTALS_SQL = f"""WITH {LEXICON},
reviews AS (
  SELECT TRY_CAST(f[2] AS INTEGER) AS score, array_to_string(f[4:], ',') AS comment, {BAND} AS band
  FROM (SELECT string_split(rtrim(value, ','), ',') AS f FROM review_lines)
  WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{{1,2}}')), {MATCHING}
SELECT band, aspect_id, count(*) FILTER (NOT contains(comment, ',')) AS strict_mentions,
       count(*) FILTER (contains(comment, ',')) AS recovered_mentions, count(comment) AS mentions
FROM grid LEFT JOIN mentions USING (band, aspect_id) GROUP BY ALL"""


def comma_tolerant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals with and without the reviews normally dropped for a comma in the comment."""
    tables = Tables(spark, data_dir)
    return counting_rules.compute_totals_with_commas(
        tables["review_lines"], tables.lexicon
    )


TERM_FREQUENCY_TOTALS_SQL = f"""{LINE_CTES},
counted AS (
  SELECT band, c.aspect_id, len(string_split(comment, term)) - 1 AS n
  FROM reviews JOIN entries e ON term <> '' AND contains(comment, term)
  JOIN credits c ON c.leaf_id = e.aspect_id)
SELECT band, aspect_id, coalesce(sum(n), 0)::BIGINT AS occurrences
FROM grid LEFT JOIN counted USING (band, aspect_id) GROUP BY ALL"""


def term_frequency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by term frequency, counting every occurrence of a term."""
    tables = Tables(spark, data_dir)
    return counting_rules.compute_occurrence_totals(
        parse_reviews(tables["review_lines"]), tables.lexicon
    )


LONGEST_MATCH_TOTALS_SQL = rf"""{LINE_CTES},
pattern AS (
  SELECT row_id, string_agg(regexp_escape(term), '|' ORDER BY length(term) DESC) AS longest_first
  FROM matches GROUP BY row_id),
taken AS (
  SELECT band, unnest(regexp_extract_all(comment, longest_first)) AS term
  FROM reviews JOIN pattern USING (row_id)),
counted AS (
  SELECT band, term, c.aspect_id
  FROM taken JOIN terms t USING (term) JOIN credits c ON c.leaf_id = t.aspect_id)
SELECT band, aspect_id, count(term) AS matches
FROM grid LEFT JOIN counted USING (band, aspect_id) GROUP BY ALL"""


def longest_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute longest-match totals, ignoring occurrences of a term inside a longer match."""
    tables = Tables(spark, data_dir)
    return counting_rules.compute_longest_match_totals(
        parse_reviews(tables["review_lines"]), tables.lexicon
    )


def _normalize_text_sql(text: str) -> str:
    return f"""array_to_string(list_transform(
  list_transform(string_split({text}, ''),
                 lambda c: if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)),
  lambda c: if(c BETWEEN 'A' AND 'Z', lower(c), c)), '')"""


FOLDED_MATCH_TOTALS_SQL = f"""{LINE_CTES},
folded_terms AS MATERIALIZED (
  SELECT DISTINCT aspect_id AS leaf_id, trim({_normalize_text_sql("term")}, ' ') AS folded FROM entries),
folded_reviews AS MATERIALIZED (SELECT band, {_normalize_text_sql("comment")} AS text FROM reviews),
counted AS (
  SELECT band, aspect_id, folded
  FROM folded_reviews JOIN folded_terms ON folded <> '' AND contains(text, folded)
  JOIN credits USING (leaf_id))
SELECT band, aspect_id, count(folded) AS mentions
FROM grid LEFT JOIN counted USING (band, aspect_id) GROUP BY ALL"""


def folded_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals with trimmed, deduplicated terms, ignoring Latin case and character width."""
    tables = Tables(spark, data_dir)
    return counting_rules.compute_normalised_totals(
        parse_reviews(tables["review_lines"]), tables.lexicon
    )


def sampled_aspect_report(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Preview the totals from a reproducible 10% random sample of the lines."""
    tables = Tables(spark, data_dir)
    row_key = struct("_metadata.file_name", "_metadata.row_index", "value")
    return counting_rules.compute_sampled_totals(
        tables["review_lines"], tables.lexicon, row_key, seed=seed
    )

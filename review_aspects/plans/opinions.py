"""Jobs for extracting opinions and building sentiment dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from review_aspects.learning.polarity import NEGATIVE, POSITIVE, learn_polarity
from review_aspects.operators.opinions import extract_opinion_tags
from review_aspects.operators.reviews import rated_reviews
from review_aspects.plans.sql_terms import CLAUSES, LEXICON, OPINIONS
from review_aspects.session import checkpoint, new_work_folder
from review_aspects.sources.result_tables import replace_table
from review_aspects.sources.tables import Tables

FILM_OPINION_TAGS_SQL = f"""WITH {LEXICON},
clauses AS (
  SELECT film_id, review_id, unnest({CLAUSES}) AS clause
  FROM film_reviews WHERE film_id IS NOT NULL),
texts AS (SELECT DISTINCT clause FROM clauses),
{OPINIONS},
targets AS (
  SELECT clause, opinion, negated, aspect_id FROM voiced JOIN terms ON contains(before, term)
  QUALIFY rank() OVER (
    PARTITION BY clause, before, opinion
    ORDER BY length(regexp_extract(before, '(?s)^.*' || regexp_escape(term))) DESC,
             length(term) DESC) = 1)
SELECT film_id, aspect_id, opinion, negated, count(DISTINCT review_id) AS reviews,
       first(clause ORDER BY length(clause), clause) AS quote
FROM clauses JOIN targets USING (clause) GROUP BY ALL"""


def film_opinion_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write opinion tags and sample quotes per film and leaf aspect. Reruns overwrite the table."""
    tables = Tables(spark, data_dir)
    tags_df = extract_opinion_tags(
        tables["film_reviews"],
        tables.lexicon,
        tables["polarity_terms"],
        tables["negation_terms"],
    )
    return replace_table(tags_df, output or new_work_folder(spark, "opinion-tags"))


def polarity_lexicon_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn sentiment dictionaries from the ratings and flag terms already in ``polarity_terms``.

    Writes text files, one term per line, to the new directories ``positive`` and ``negative``.
    """
    tables = Tables(spark, data_dir)
    learned_df = checkpoint(learn_polarity(rated_reviews(tables["film_reviews"])))
    output_dir = output or new_work_folder(spark, "polarity-dictionaries")
    for polarity in (POSITIVE, NEGATIVE):
        terms_df = learned_df.filter(col("polarity") == polarity).select("term")
        terms_df.orderBy("term").write.text(f"{output_dir}/{polarity}")
    existing_df = tables["polarity_terms"].distinct().withColumn("listed", lit(True))
    return learned_df.join(existing_df, ["term", "polarity"], "left").fillna(
        False, "listed"
    )

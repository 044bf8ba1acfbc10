"""Propose new lexicon terms based on distributional similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    levenshtein,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from review_aspects.functions.text import normalise_width_and_case
from review_aspects.learning.neighbours import find_nearest_neighbours
from review_aspects.learning.vocabulary import discover_words, extract_distinct_clauses
from review_aspects.learning.word_vectors import word_vectors
from review_aspects.operators.lexicon import Lexicon
from review_aspects.session import checkpoint


def propose_synonyms(
    comments: DataFrame,
    lexicon: Lexicon,
    top_n: int = 5,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Propose the ``top_n`` synonyms per leaf and term from words the lexicon does not match yet.

    Returns ``aspect_id, term, rank, synonym, kind, similarity``. The ``kind`` is

    * ``variant`` for the same word in another case or character width, with similarity 1;
    * ``near_spelling`` for a word used in similar contexts at edit distance 1 from the term,
      often a traditional Chinese form or a typo;
    * ``synonym`` for any other word used in similar contexts.

    The last two use the cosine similarity of the word vectors. A few words tend to rank highest for
    all terms of a leaf, so every other candidate is also proposed once, for its most similar term.
    """
    clauses = extract_distinct_clauses(comments)
    lexicon_terms = lexicon.terms().toDF("word")
    discovered = checkpoint(lexicon.with_leaves(discover_words(clauses), "word"))
    candidates = discovered.filter(size("leaves") == 0).select("word")
    vectors = word_vectors(clauses, lexicon_terms.union(candidates), sided=True)
    vectors = checkpoint(vectors.withColumn("id", xxhash64("word")))

    term_vectors = vectors.join(lexicon_terms, "word", "semi")
    candidate_vectors = vectors.join(lexicon_terms, "word", "anti")
    nearest_candidates = find_nearest_neighbours(
        candidate_vectors, top_n, term_vectors
    ).select("id", "neighbour", "similarity")
    nearest_terms = find_nearest_neighbours(term_vectors, 1, candidate_vectors).select(
        "neighbour", "id", "similarity"
    )
    pairs = nearest_candidates.union(nearest_terms).groupBy("id", "neighbour")
    pairs = pairs.agg(F.max("similarity").alias("similarity"))
    is_near_spelling = levenshtein("term", "synonym", 1) == 1
    similar_pairs = (
        pairs.filter(col("similarity") >= min_similarity)
        .join(vectors.selectExpr("id", "word AS term"), "id")
        .join(vectors.selectExpr("id AS neighbour", "word AS synonym"), "neighbour")
        .filter(
            normalise_width_and_case(col("term"))
            != normalise_width_and_case(col("synonym"))
        )
        .withColumn(
            "kind", when(is_near_spelling, "near_spelling").otherwise("synonym")
        )
    )
    variants = (
        lexicon_terms.toDF("term")
        .join(
            candidates.toDF("synonym"),
            normalise_width_and_case(col("term"))
            == normalise_width_and_case(col("synonym")),
        )
        .withColumns({"kind": lit("variant"), "similarity": lit(1.0)})
    )
    proposals = variants.unionByName(similar_pairs.select(*variants.columns))
    similarity_desc = desc("similarity")
    term_rank = row_number().over(
        Window.partitionBy("synonym").orderBy(similarity_desc, "term")
    )
    synonym_rank = row_number().over(
        Window.partitionBy("term").orderBy(similarity_desc, "synonym")
    )
    top_proposals = (
        proposals.withColumns({"fit": term_rank, "rank": synonym_rank})
        .filter((col("rank") <= top_n) | (col("fit") == 1))
        .withColumn("rank", synonym_rank)
    )
    columns = ["aspect_id", "term", "rank", "synonym", "kind", "similarity"]
    return lexicon.distinct().entries.join(top_proposals, "term").select(*columns)

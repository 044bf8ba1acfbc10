"""Schemas and readers for the review warehouse's Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from review_aspects.operators.lexicon import Lexicon
from review_aspects.sources.dictionary_files import (
    ENTRIES_SCHEMA,
    FILES_SCHEMA,
    parse_dictionary_entries,
    dictionary_paths,
)
from review_aspects.taxonomy import ASPECTS_SCHEMA, Taxonomy

SCHEMAS = {
    "review_lines": "film_id bigint, received_at timestamp, value string",
    "film_reviews": (
        "review_id bigint, film_id bigint, reviewer_id bigint, score int, "
        "review_time timestamp, comment string, received_at timestamp"
    ),
    "films": "film_id bigint, title string, genres array<string>, release_date date",
    "tagged_clauses": "clause_id bigint, clause string, aspect_id bigint",
    "aspects": ASPECTS_SCHEMA,
    "aspect_terms": ENTRIES_SCHEMA,
    "dictionary_files": FILES_SCHEMA,
    "polarity_terms": "term string, polarity string",
    "negation_terms": "term string",
}


class Tables:
    """Reader for the tables in ``SCHEMAS``, each stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy.from_frame(self["aspects"])

    @cached_property
    def lexicon(self) -> Lexicon:
        """The lexicon for the current dictionary version."""
        return Lexicon(self["aspect_terms"], self.taxonomy)

    @cached_property
    def next_lexicon(self) -> Lexicon:
        """The lexicon for the next dictionary version. Raises if a leaf's file is missing."""
        entries = parse_dictionary_entries(
            self["dictionary_files"], dictionary_paths(self.taxonomy)
        )
        return Lexicon(entries, self.taxonomy)

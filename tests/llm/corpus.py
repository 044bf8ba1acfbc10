"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from review_aspects.functions.constants import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One two",
    "!!! 123",
    "a\x0bb\x0cc\rd e\x00f 😂",
    "İß ÉÉ é",
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    row score words tokens ids length count rank salt key at region shingles digest candidates gaps
    scores features gram lines kept quality n_words component_id item_id start end doc rejected_id
    calls json link message problems
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ken sul ba ve lin do pra"
) -> str:
    """Generate sentences of variable-length words. Different seeds share almost no 5-grams."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs from 0 and extra columns with conflicting names."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))

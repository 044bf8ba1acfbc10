"""End-to-end batch job that builds the aspect report from review and dictionary files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from review_aspects.functions.bands import HIGH_MIN, LOW_MAX, Bands
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.report import DEFAULT_LAYOUT, format_report
from review_aspects.operators.totals import report_totals
from review_aspects.sources.dictionary_files import (
    UTF_8,
    dictionary_paths,
    read_dictionaries,
)
from review_aspects.sources.report_files import append_report
from review_aspects.sources.review_files import read_review_lines
from review_aspects.taxonomy import FILM_ASPECTS, Taxonomy


def build_report(
    spark: SparkSession,
    reviews: str | list[str],
    dictionaries: str,
    low_max: int = LOW_MAX,
    high_min: int = HIGH_MIN,
    *,
    layout: str = DEFAULT_LAYOUT,
    taxonomy: Taxonomy = FILM_ASPECTS,
    path_overrides: Mapping[int, str] | None = None,
    encoding: str = UTF_8,
) -> DataFrame:
    """Build the report lines from the ``reviews`` files and the ``dictionaries`` directory.

    ``path_overrides`` maps leaf IDs to non-default dictionary paths within that directory, and
    ``encoding`` applies to the dictionary files. Reviews are scanned once, and only partial
    aggregates are shuffled.
    """
    bands = Bands(low_max, high_min)
    paths = dictionary_paths(taxonomy) | dict(path_overrides or {})
    lexicon = Lexicon(read_dictionaries(spark, dictionaries, paths, encoding), taxonomy)
    return format_report(
        report_totals(read_review_lines(spark, reviews), lexicon, bands), layout
    )


def run_report(
    spark: SparkSession,
    reviews: str | list[str],
    dictionaries: str,
    output: str,
    low_max: int = LOW_MAX,
    high_min: int = HIGH_MIN,
    **options,
) -> None:
    """Append a report to the ``output`` directory, forwarding ``options`` to ``build_report``."""
    append_report(
        build_report(spark, reviews, dictionaries, low_max, high_min, **options), output
    )

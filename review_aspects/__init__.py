"""Analyse which film aspects are mentioned in high-, middle- and low-scoring reviews."""

from review_aspects.functions.bands import Bands
from review_aspects.operators.labels import with_aspect_ids, with_labels
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.report import format_report
from review_aspects.operators.reviews import (
    in_band,
    parse_reviews,
    rated_reviews,
    rejected_lines,
)
from review_aspects.operators.scoring import with_leaf_scores, with_parent_scores
from review_aspects.operators.totals import band_totals, report_totals
from review_aspects.report_job import build_report, run_report
from review_aspects.sources.dictionary_files import dictionary_paths, read_dictionaries
from review_aspects.sources.report_files import append_report, read_reports
from review_aspects.sources.review_files import read_review_lines
from review_aspects.sources.stored_table import Arrivals, StoredTable
from review_aspects.taxonomy import FILM_ASPECTS, Aspect, Taxonomy

__all__ = [
    "FILM_ASPECTS",
    "Arrivals",
    "Aspect",
    "Bands",
    "Lexicon",
    "StoredTable",
    "Taxonomy",
    "append_report",
    "band_totals",
    "build_report",
    "dictionary_paths",
    "format_report",
    "in_band",
    "parse_reviews",
    "rated_reviews",
    "read_dictionaries",
    "read_reports",
    "read_review_lines",
    "rejected_lines",
    "report_totals",
    "run_report",
    "with_aspect_ids",
    "with_labels",
    "with_leaf_scores",
    "with_parent_scores",
]

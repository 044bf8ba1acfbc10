"""Jobs for the band-by-aspect report and its underlying scores and dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from review_aspects.functions.bands import HIGH_MIN, LOW_MAX, Bands
from review_aspects.operators import scoring
from review_aspects.operators.labels import with_labels
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.report import LAYOUTS, format_report
from review_aspects.operators.reviews import (
    parse_reviews,
    rated_reviews,
    parse_valid_records,
)
from review_aspects.operators.totals import band_totals, report_totals
from review_aspects.plans.sql_terms import (
    FILE_ENTRIES,
    FILE_LINES,
    MATCHING,
    LINE_CTES,
    REVIEW_CTES,
    TAXONOMY,
    valid_reviews_sql,
)
from review_aspects.report_job import run_report
from review_aspects.session import checkpoint, new_work_folder
from review_aspects.sources import dictionary_files
from review_aspects.sources.filesystem import scratch_folder
from review_aspects.sources.report_files import append_report, read_reports
from review_aspects.sources.result_tables import replace_table
from review_aspects.sources.review_files import write_review_lines
from review_aspects.sources.tables import Tables
from review_aspects.taxonomy import FILM_ASPECTS

# The score tables use a fixed schema, regardless of the taxonomy stored in the warehouse.
_LEAF_COLUMNS = [leaf.name for leaf in FILM_ASPECTS.leaves]
_PARENT_COLUMNS = [parent.name for parent in FILM_ASPECTS.parents]

_REPORT_TEXT = """
sections(layout, band, place, header, separator) AS (VALUES
  ('file', 'high', 0, 'high score movie', '    '),
  ('file', 'middle', 1, 'middle score movie', '   '),
  ('file', 'low', 2, '-low score movie', ''),
  ('console', 'high', 0, 'highScore movies'' focus: ' || repeat('-', 35), '  :   '),
  ('console', 'middle', 1, 'middle Score movies'' focus: ' || repeat('-', 35), '  :   '),
  ('console', 'low', 2, 'low Score movies'' focus: ' || repeat('-', 35), '  :   ')),
report AS (
  SELECT layout, line,
         row_number() OVER (PARTITION BY layout ORDER BY place, aspect_id NULLS FIRST)::INTEGER
           AS line_no
  FROM (SELECT layout, place, NULL AS aspect_id, header AS line FROM sections
        UNION ALL
        SELECT layout, place, aspect_id, label || separator || mentions
        FROM sections JOIN totals USING (band)))"""


def _score_columns_sql(names: list[str], level_filter: str) -> str:
    """Build SQL that pivots each review's mention counts into one column per aspect name.

    ``level_filter`` is a SQL predicate that selects the taxonomy level.
    """
    columns = ", ".join(
        f"count(*) FILTER (aspect = '{name}' AND {level_filter})::INTEGER AS \"{name}\""
        for name in names
    )
    return f"""(
  SELECT row_id, {columns}
  FROM reviews LEFT JOIN mentions USING (row_id) LEFT JOIN aspects USING (aspect_id)
  GROUP BY row_id)"""


ASPECT_REPORT_SQL = f"{LINE_CTES} SELECT * FROM totals"


def aspect_report(
    spark: SparkSession, data_dir: str, low_max: int = LOW_MAX, high_min: int = HIGH_MIN
) -> DataFrame:
    """Count mentions per rating band and aspect in the raw feed."""
    tables = Tables(spark, data_dir)
    return report_totals(
        tables["review_lines"], tables.lexicon, Bands(low_max, high_min)
    )


ASPECT_REPORT_FROM_FILES_SQL = f"""
WITH {TAXONOMY}, {FILE_ENTRIES}, entries AS (FROM file_entries),
{FILE_LINES}, {valid_reviews_sql("file_lines")}, {MATCHING}, {_REPORT_TEXT}
SELECT line_no, line FROM report WHERE layout = 'file'"""


def aspect_report_from_files(
    spark: SparkSession, data_dir: str, low_max: int = LOW_MAX, high_min: int = HIGH_MIN
) -> DataFrame:
    """Export the feed and the next lexicon version as files, then run the report job on them."""
    tables = Tables(spark, data_dir)
    output = new_work_folder(spark, "reports")
    with scratch_folder(spark, "export") as export_dir:
        feed_dir = f"{export_dir}/reviews"
        dictionary_dir = f"{export_dir}/dictionaries"
        write_review_lines(tables["review_lines"], feed_dir)
        dictionary_files.write_dictionary_files(
            tables["dictionary_files"], dictionary_dir
        )
        run_report(
            spark,
            feed_dir,
            dictionary_dir,
            output,
            low_max,
            high_min,
            taxonomy=tables.taxonomy,
        )
    return read_reports(spark, output).select("line_no", "line")


LEGACY_CHARSET_REPORT_SQL = f"""
WITH {TAXONOMY}, {FILE_ENTRIES}, entries AS (FROM file_entries),
{valid_reviews_sql("review_lines")}, {MATCHING}
SELECT band, aspect_id, label, mentions FROM totals"""


def legacy_charset_report(
    spark: SparkSession, data_dir: str, encoding: str = "gb18030"
) -> DataFrame:
    """Export the next lexicon version in a legacy Chinese encoding and build the report from it."""
    tables = Tables(spark, data_dir)
    paths = dictionary_files.dictionary_paths(tables.taxonomy)
    with scratch_folder(spark, "dictionaries") as dictionary_dir:
        dictionary_files.write_dictionary_files(
            tables["dictionary_files"], dictionary_dir, encoding
        )
        entries_df = checkpoint(
            dictionary_files.read_dictionaries(spark, dictionary_dir, paths, encoding)
        )
    return report_totals(
        tables["review_lines"], Lexicon(entries_df, tables.taxonomy)
    ).drop("aspect")


REPORT_APPEND_SQL = f"""{LINE_CTES}, {_REPORT_TEXT}
SELECT line_no, unnest([line, line]) AS line FROM report WHERE layout = 'file'"""


def report_append(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Append the report to the output directory ``runs`` times and read back all lines in it."""
    tables = Tables(spark, data_dir)
    output = output or new_work_folder(spark, "reports")
    for _ in range(runs):
        append_report(
            format_report(report_totals(tables["review_lines"], tables.lexicon)), output
        )
    return read_reports(spark, output).select("line_no", "line")


REPORT_LINES_SQL = (
    f"{REVIEW_CTES}, {_REPORT_TEXT} SELECT layout, line_no, line FROM report"
)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report for the typed feed as numbered text lines in every layout."""
    tables = Tables(spark, data_dir)
    totals_df = band_totals(rated_reviews(tables["film_reviews"]), tables.lexicon)
    return format_report(totals_df, *LAYOUTS)


BAND_ASPECT_TOTALS_SQL = f"""{REVIEW_CTES}
SELECT band, aspect_id, mentions, (SELECT count(*) FROM reviews r WHERE r.band = t.band) AS reviews
FROM totals t"""


def band_aspect_totals(
    spark: SparkSession, data_dir: str, low_max: int = LOW_MAX, high_min: int = HIGH_MIN
) -> DataFrame:
    """Count mentions per band and aspect in the typed feed, along with each band's review count."""
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"], Bands(low_max, high_min))
    return band_totals(reviews_df, tables.lexicon).drop("aspect", "label")


LEXICON_SCAN_SQL = (
    f"WITH {TAXONOMY}, {FILE_ENTRIES} SELECT aspect_id, term FROM file_entries"
)


def lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dictionary files to a directory and read back each leaf aspect's terms."""
    tables = Tables(spark, data_dir)
    dictionary_dir = new_work_folder(spark, "dictionaries")
    dictionary_files.write_dictionary_files(tables["dictionary_files"], dictionary_dir)
    paths = dictionary_files.dictionary_paths(tables.taxonomy)
    return dictionary_files.read_dictionaries(spark, dictionary_dir, paths)


ASPECT_LABELS_SQL = """
SELECT t.aspect_id, t.term, a.aspect, a.label, a.parent_id, p.label AS parent_label
FROM aspect_terms t LEFT JOIN aspects a USING (aspect_id)
LEFT JOIN aspects p ON p.aspect_id = a.parent_id"""


def aspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each dictionary entry with its aspect's name, label, parent ID and parent label."""
    tables = Tables(spark, data_dir)
    return with_labels(tables["aspect_terms"], tables.taxonomy)


ASPECT_LEAF_SCORES_SQL = f"""{LINE_CTES}
SELECT review_id, s.* EXCLUDE (row_id)
FROM reviews JOIN {_score_columns_sql(_LEAF_COLUMNS, "parent_id IS NOT NULL")} s USING (row_id)"""


def aspect_leaf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid line against each leaf aspect's dictionary."""
    tables = Tables(spark, data_dir)
    valid_df = parse_valid_records(tables["review_lines"]).select(
        "review_id", "comment"
    )
    return scoring.with_leaf_scores(valid_df, tables.lexicon, _LEAF_COLUMNS).drop(
        "comment"
    )


ASPECT_PARENT_SCORES_SQL = f"""{REVIEW_CTES}
SELECT review_id, film_id, score, band, s.* EXCLUDE (row_id)
FROM reviews JOIN {_score_columns_sql(_PARENT_COLUMNS, "parent_id IS NULL")} s USING (row_id)"""


def aspect_parent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five parent aspect scores to each rated review in the typed feed."""
    tables = Tables(spark, data_dir)
    reviews_df = rated_reviews(tables["film_reviews"])
    scored_df = scoring.with_parent_scores(reviews_df, tables.lexicon, _PARENT_COLUMNS)
    return scored_df.select("review_id", "film_id", "score", "band", *_PARENT_COLUMNS)


ASPECT_VECTOR_SQL = f"""{LINE_CTES}
SELECT review_id, score, review_time, comment, band, scores
FROM reviews JOIN vectors USING (row_id)"""


def aspect_vector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each valid line with its band and score vector. Reruns overwrite the table."""
    tables = Tables(spark, data_dir)
    reviews_df = parse_reviews(tables["review_lines"]).select(
        "review_id", "score", "review_time", "comment", "band"
    )
    scored_df = tables.lexicon.with_scores(reviews_df)
    return replace_table(scored_df, output or new_work_folder(spark, "score-vectors"))

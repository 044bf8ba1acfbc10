"""Common table expressions (CTEs) and fragments shared by the jobs' SQL specifications."""

BAND = "CASE WHEN score >= 8 THEN 'high' WHEN score > 3 THEN 'middle' ELSE 'low' END"

# `credits` maps each aspect to the leaf aspects that roll up to it.
TAXONOMY = """
leaves AS (SELECT * FROM aspects WHERE parent_id IS NOT NULL),
credits AS (
  SELECT a.aspect_id, l.aspect_id AS leaf_id
  FROM aspects a JOIN leaves l ON a.aspect_id = if(a.parent_id IS NULL, l.parent_id, l.aspect_id)),
grid AS (SELECT unnest(['high', 'middle', 'low']) AS band, * FROM aspects),
leaf_grid AS (SELECT * FROM grid WHERE parent_id IS NOT NULL)"""

LEXICON = f"""{TAXONOMY},
entries AS (
  SELECT aspect_id, term FROM aspect_terms JOIN leaves USING (aspect_id) WHERE term IS NOT NULL),
terms AS (SELECT DISTINCT aspect_id, term FROM entries WHERE term <> '')"""

FILE_ENTRIES = r"""
file_pieces AS (
  SELECT l.aspect_id,
         string_split_regex(regexp_replace(f.content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS pieces
  FROM leaves l JOIN aspects p ON p.aspect_id = l.parent_id
  JOIN dictionary_files f ON f.path = p.label || '/' || l.label || '.txt'),
file_entries AS (
  SELECT aspect_id, unnest(if(pieces[-1] = '', array_pop_back(pieces), pieces)) AS term
  FROM file_pieces)"""

FILE_LINES = r"""
file_lines AS (
  SELECT unnest(array_pop_back(string_split_regex(value || chr(10), '\r\n|\r|\n'))) AS value
  FROM review_lines)"""

REVIEW_DATE = """CASE WHEN regexp_full_match(review_time, 'T[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}')
  THEN TRY_CAST('20' || review_time[2:] AS DATE) END"""

CLAUSES = (
    "list_filter(string_split_regex(comment, '[，。！？；,!?;]'), lambda c: c <> '')"
)

# `voiced` has one row per occurrence of a polarity term in `texts`, with the preceding text.
OPINIONS = """
voiced AS (
  SELECT clause, opinion, before,
         EXISTS (FROM negation_terms WHERE term <> '' AND ends_with(before, term)) AS negated
  FROM (SELECT *, left(clause, place) AS before
        FROM (SELECT clause, term AS opinion, unnest(range(length(clause))) AS place
              FROM texts JOIN (SELECT DISTINCT term FROM polarity_terms WHERE term <> '')
              ON contains(clause, term)))
  WHERE starts_with(clause, before || opinion))"""

# `mentions` has one row per review, matching entry and aspect it rolls up to. `matches` has one row
# per review, leaf aspect and distinct term. `discusses` has one row per review and leaf aspect.
MATCHING = """
mentions AS (
  SELECT r.*, c.aspect_id
  FROM reviews r JOIN entries e ON contains(r.comment, e.term)
  JOIN credits c ON c.leaf_id = e.aspect_id),
matches AS (
  SELECT r.*, t.aspect_id, t.term FROM reviews r JOIN terms t ON contains(r.comment, t.term)),
discusses AS (SELECT DISTINCT * EXCLUDE (term) FROM matches),
discusses_any_level AS (
  SELECT DISTINCT d.* EXCLUDE (aspect_id), c.aspect_id
  FROM discusses d JOIN credits c ON c.leaf_id = d.aspect_id),
totals AS (
  SELECT band, aspect_id, g.aspect, g.label, count(row_id) AS mentions
  FROM grid g LEFT JOIN mentions USING (band, aspect_id) GROUP BY ALL),
vectors AS (
  SELECT row_id, list(mentions ORDER BY aspect_id) AS scores
  FROM (SELECT row_id, aspect_id, count(m.comment)::INTEGER AS mentions
        FROM (SELECT row_id, unnest((SELECT list(aspect_id) FROM aspects)) AS aspect_id
              FROM reviews)
        LEFT JOIN mentions m USING (row_id, aspect_id) GROUP BY ALL)
  GROUP BY row_id)"""


def valid_reviews_sql(source: str) -> str:
    """Build the ``reviews`` CTE from the valid lines of the ``source`` table."""
    return f"""
reviews AS MATERIALIZED (
  SELECT *, {BAND} AS band, row_number() OVER () AS row_id
  FROM (SELECT * EXCLUDE (f), f[1] AS review_id, f[2] AS score_text, f[3] AS review_time,
               f[4] AS comment, TRY_CAST(f[2] AS INTEGER) AS score
        FROM (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM {source})
        WHERE len(f) = 4 AND regexp_full_match(f[2], '[0-9]{{1,2}}')))"""


def rated_reviews_sql(max_score: int) -> str:
    """Build the ``reviews`` CTE from the rated rows of the typed feed."""
    return f"""
reviews AS MATERIALIZED (
  SELECT *, {BAND} AS band, row_number() OVER () AS row_id
  FROM film_reviews WHERE score BETWEEN 0 AND {max_score} AND comment <> '')"""


def utc_date_sql(timestamp_col: str) -> str:
    """Build SQL for the UTC date of a timestamp, independent of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


def han_phrases_sql(source: str, text_col: str, ngram_sizes: list[int]) -> str:
    """Build a subquery that explodes ``text_col`` into one ``phrase`` per Han character n-gram."""
    return rf"""(
  SELECT * EXCLUDE (start, size)
  FROM (SELECT *, substr({text_col}, start, size) AS phrase
        FROM (SELECT *, unnest({ngram_sizes}) AS size
              FROM (SELECT *, unnest(range(1, length({text_col}) + 1)) AS start FROM {source})))
  WHERE length(phrase) = size AND regexp_full_match(phrase, '[\x{{4E00}}-\x{{9FFF}}]+'))"""


LINE_CTES = f"WITH {LEXICON}, {valid_reviews_sql('review_lines')}, {MATCHING}"
REVIEW_CTES = f"WITH {LEXICON}, {rated_reviews_sql(99)}, {MATCHING}"
TEN_POINT_REVIEW_CTES = f"WITH {LEXICON}, {rated_reviews_sql(10)}, {MATCHING}"

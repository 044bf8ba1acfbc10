"""The raw line format ``id,score,time,comment``.

The format looks like CSV but is not: quotes and backslashes are ordinary text, nothing is
trimmed, and commas at the end of a line are padding rather than empty fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    get,
    lit,
    rtrim,
    size,
    split,
    substr,
    when,
)

FIELD_NAMES = ("review_id", "score_text", "review_time", "comment")

# The patterns end in \z because $ would also accept a trailing line separator.
_SCORE_PATTERN = r"\A[0-9][0-9]?\z"
_REVIEW_DATE_PATTERN = r"\AT[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"


def split_fields(line: Column, comment_takes_rest: bool = False) -> Column:
    """Split a line into fields. An empty line has one empty field; a line of only commas has none.

    With ``comment_takes_rest``, commas after the third are not treated as delimiters.
    """
    limit = len(FIELD_NAMES) if comment_takes_rest else -1
    unpadded = rtrim(line, lit(","))
    return (
        when(~line.endswith(","), split(line, ",", limit))
        .when(unpadded != "", split(unpadded, ",", limit))
        .otherwise(array())
    )


def get_field(fields: Column, name: str) -> Column:
    """Return a field by its name in ``FIELD_NAMES``, or null if the line has too few fields."""
    return get(fields, FIELD_NAMES.index(name))


def is_valid_review(fields: Column) -> Column:
    """Check that there are exactly four fields and the score is one or two ASCII digits."""
    return (size(fields) == len(FIELD_NAMES)) & get_field(fields, "score_text").rlike(
        _SCORE_PATTERN
    )


def get_reject_reason(fields: Column) -> Column:
    """Return the rejection reason for a line that failed validation."""
    return (
        when(concat_ws("", fields) == "", "blank")
        .when(size(fields) < len(FIELD_NAMES), "too_few_fields")
        .when(size(fields) > len(FIELD_NAMES), "too_many_fields")
        .otherwise("bad_score")
    )


def parse_review_date(time_field: Column) -> Column:
    """Parse a date such as ``T16-7-4``, returning null for other formats and invalid dates."""
    iso_date = concat(lit("20"), substr(time_field, lit(2)))
    return when(time_field.rlike(_REVIEW_DATE_PATTERN), iso_date.try_cast("date"))

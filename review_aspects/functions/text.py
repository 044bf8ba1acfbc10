"""Clause splitting, n-gram extraction and normalisation for text without spaces between words."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    split,
    translate,
    unhex,
)

_CLAUSE_DELIMITER_PATTERN = "[，。！？；,!?;]"
HAN_PATTERN = r"[\x{4E00}-\x{9FFF}]"

_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F)))


def split_clauses(text: Column) -> Column:
    """Split on full-width or ASCII clause punctuation into non-empty, untrimmed clauses."""
    return array_remove(split(text, _CLAUSE_DELIMITER_PATTERN), "")


def extract_han_ngrams(text: Column, lengths: Iterable[int]) -> Column:
    """Return distinct Han character n-grams of the given lengths, including overlapping ones."""
    return _extract_distinct_ngrams(text, HAN_PATTERN, lengths)


def extract_substrings(text: Column, lengths: Iterable[int]) -> Column:
    """Return the distinct substrings of the given lengths, measured in code points."""
    return _extract_distinct_ngrams(text, r"[^\x{D800}-\x{DFFF}]", lengths)


def normalise_width_and_case(text: Column) -> Column:
    """Convert full-width forms to ASCII and lowercase A-Z, leaving other characters unchanged."""
    return translate(
        text,
        _FULL_WIDTH + string.ascii_uppercase,
        _HALF_WIDTH.lower() + string.ascii_lowercase,
    )


def count_occurrences(text: Column, term: Column) -> Column:
    """Count non-overlapping occurrences of a non-empty term, scanning left to right."""
    removed_bytes = octet_length(text) - octet_length(replace(text, term))
    return (removed_bytes / octet_length(term)).cast("int")


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a fixed-size key."""
    return unhex(sha2(text, 256))


def _extract_distinct_ngrams(
    text: Column, char_class: str, lengths: Iterable[int]
) -> Column:
    # A zero-width lookahead is tried at every offset, so overlapping n-grams are captured.
    patterns = [f"(?=({char_class}{{{n}}}))" if n else r"\A()" for n in lengths]
    return array_distinct(concat(*[regexp_extract_all(text, lit(p)) for p in patterns]))

"""Features that separate leaked credentials from long words, identifiers, checksums and placeholders."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    col,
    concat,
    crc32,
    explode,
    get,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from review_aspects.functions.constants import typed_literal
from review_aspects.llm.expressions import let, extract_matches, share
from review_aspects.session import persisted

# Provider-specific key prefixes.
_KEY_PREFIX_PATTERN = (
    r"^(?:AKIA|ASIA|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|hf_|[sr]k[-_]|xox[abprs]-)"
)
# Keywords in a candidate's surrounding context and in its document's path.
_CREDENTIAL_PATTERN = r"(?i)(?:auth|bearer|credential|key|pass|pwd|secret|token)\w*\W*$"
_DIGEST_PATTERN = r"(?i)\b(?:base64|blob|checksum|commit|digest|etag|hash|id|md5|revision|sha\d*|uuid)\W*$"
_PLACEHOLDER_PATTERN = r"(?i)changeme|dummy|example|fake|placeholder|sample|your|xxxx"
_TEST_PATH_PATTERN = (
    r"(?i)(?:\b|_)(?:docs?|examples?|fixtures?|mocks?|samples?|specs?|tests?)(?:\b|_)"
)
_SETTINGS_PATH_PATTERN = (
    r"(?i)config|credential|secret|settings|\.(?:env|ini|pem|properties|toml|ya?ml)$"
)

_SHORTEST_WORD, _LONGEST_WORD = 3, 8


def find_common_words(docs: DataFrame, one_in: int = 20_000) -> list[str]:
    """Return the words with a frequency of at least ``1 / one_in`` among the corpus's short words.

    Counts cover the full corpus, and the result has at most ``one_in`` words.
    """
    pattern = rf"\b[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+\b"
    words_df = docs.select(explode(extract_matches(col("text"), pattern)).alias("word"))
    with persisted(words_df.groupBy("word").count()) as counts_df:
        total = counts_df.agg(F.sum("count")).first()[0] or 0
        return sorted(
            row.word
            for row in counts_df.filter(col("count") * one_in >= total).collect()
        )


def extract_candidate_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Map a struct of ``candidate``, ``before``, ``after`` and ``path`` to a numeric feature struct."""
    candidate = finding["candidate"]
    before = finding["before"]
    path = finding["path"]
    length = F.length(candidate)
    lowercased = lower(candidate)
    dictionary_bigrams = sorted(
        {word[i : i + 2] for word in dictionary for i in range(len(word) - 1)}
    )
    bigrams = regexp_extract_all(lowercased, lit("(?=(..))"))
    matched_bigrams = F.filter(
        bigrams, lambda bigram: _is_in_set(bigram, dictionary_bigrams)
    )

    def match_rate(pattern: str) -> Column:
        return share(regexp_count(candidate, lit(pattern)), length)

    features = {
        "length": length,
        "digits": match_rate("[0-9]"),
        "hex_digits": match_rate("[0-9a-fA-F]"),
        "separators": match_rate("[-_/.]"),
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "wordlike_pairs": share(size(matched_bigrams), length),
        "distinct_pairs": share(size(array_distinct(bigrams)), length),
        "dictionary_coverage": share(
            _count_dictionary_chars(lowercased, dictionary), length
        ),
        "key_prefix": candidate.rlike(_KEY_PREFIX_PATTERN),
        "test_path": path.rlike(_TEST_PATH_PATTERN),
        "settings_path": path.rlike(_SETTINGS_PATH_PATTERN),
        "after_credential_word": before.rlike(_CREDENTIAL_PATTERN),
        "after_digest_word": before.rlike(_DIGEST_PATTERN),
        "quoted": before.rlike("[\"']$"),
        "pretence": concat(before, candidate, finding["after"]).rlike(
            _PLACEHOLDER_PATTERN
        ),
    }
    return struct(
        *[value.cast("double").alias(name) for name, value in features.items()]
    )


def _is_in_set(value: Column, entries: Sequence[str]) -> Column:
    """Test membership using a single hash table literal. ``isin`` would add a plan node per entry."""
    buckets = [[] for _ in range(len(entries) // 2 + 1)]
    for entry in entries:
        buckets[zlib.crc32(entry.encode()) % len(buckets)].append(entry)
    bucket = typed_literal(buckets, "array<array<string>>")[crc32(value) % len(buckets)]
    return array_contains(bucket, value)


def _count_dictionary_chars(lowercased: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters covered by at least one dictionary word."""
    word_lengths = lit(list(range(_SHORTEST_WORD, _LONGEST_WORD + 1)))

    def get_longest_match_length(lookahead: Column) -> Column:
        def is_word(length: Column) -> Column:
            return (length <= F.length(lookahead)) & _is_in_set(
                left(lookahead, length), dictionary
            )

        return array_max(F.filter(word_lengths, is_word))

    def count_covered_chars(match_lengths: Column) -> Column:
        def is_covered(_: Column, index: Column) -> Column:
            remaining_lengths = [
                get(match_lengths, index - offset) - offset
                for offset in range(_LONGEST_WORD)
            ]
            return greatest(*remaining_lengths) > 0

        return size(F.filter(match_lengths, is_covered))

    lookaheads = regexp_extract_all(
        lowercased, lit(f"(?=([a-z]{{0,{_LONGEST_WORD}}})).")
    )
    return let(transform(lookaheads, get_longest_match_length), count_covered_chars)

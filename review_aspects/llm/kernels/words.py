"""Tokenize texts into dictionary-encoded words, so later steps run once per distinct word."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from review_aspects.functions.batches.characters import concat_code_points
from review_aspects.llm.kernels.ragged import (
    to_binary_array,
    mark_run_starts,
    lengths_to_offsets,
)

GAP, LETTER, DIGIT, ALONE = 0, 1, 2, 255
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Kana and Han, which are written without spaces between words.
_UNSPACED_SCRIPT_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts, in their original order."""

    distinct: pa.StringArray
    ids: np.ndarray  # index of each word in ``distinct``
    offsets: np.ndarray  # index of each text's first word
    starts: np.ndarray  # code point offset of each word within its text
    lengths: np.ndarray


@cache
def general_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point."""
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


def build_category_mask(*prefixes: str) -> np.ndarray:
    """Return a boolean mask of the code points whose category starts with any of the prefixes."""
    masks = [
        np.char.startswith(general_categories(), prefix.encode()) for prefix in prefixes
    ]
    return np.logical_or.reduce(masks)


def build_word_classes() -> np.ndarray:
    """Build the character class lookup table used for tokenization.

    Runs of letters and runs of digits form words. Each ideograph, currency sign and % is its own word.
    """
    char_classes = np.where(build_category_mask("L", "M"), LETTER, GAP).astype(np.uint8)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        char_classes[first : last + 1] *= ALONE
    char_classes[build_category_mask("Nd")] = DIGIT
    char_classes[build_category_mask("Sc")] = ALONE
    char_classes[ord("%")] = ALONE
    return char_classes


def split_words(texts: pa.Array, char_classes: np.ndarray) -> WordBatch:
    """Split texts into words: runs of one non-``GAP`` class, or single ``ALONE`` code points."""
    code_points, text_ends = concat_code_points(texts)
    # The end-of-text sentinel is out of range, so it clips to the last entry, a noncharacter.
    class_ids = char_classes.take(code_points, mode="clip")
    boundaries = np.flatnonzero(mark_run_starts(class_ids) | (class_ids == ALONE))
    word_runs = np.flatnonzero(class_ids[boundaries] != GAP)
    starts = boundaries[word_runs]
    lengths = boundaries[word_runs + 1] - starts
    encoded = to_binary_array(
        code_points[class_ids != GAP], lengths_to_offsets(lengths)
    ).dictionary_encode()
    text_starts = np.concatenate([[0], text_ends + 1])
    offsets = np.searchsorted(starts, text_starts)
    starts -= np.repeat(text_starts[:-1], np.diff(offsets))
    return WordBatch(
        _from_utf32(encoded.dictionary),
        encoded.indices.to_numpy(),
        offsets,
        starts,
        lengths,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    extended = hashes * _HASH_MULTIPLIER
    extended ^= extended >> np.uint64(29)
    extended += next_hashes
    return extended


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows]
    for shift in range(1, width):
        window_hashes = extend_hashes(
            window_hashes, hashes[shift : shift + num_windows]
        )
    return window_hashes


def _from_utf32(words: pa.BinaryArray) -> pa.StringArray:
    if not len(words):
        return pa.array([], pa.string())
    batch = pa.ListArray.from_arrays([0, len(words)], words)
    joined = (
        pc.binary_join(batch, " ".encode("utf-32-le"))[0].as_py().decode("utf-32-le")
    )
    return pc.split_pattern(pa.array([joined]), " ").flatten()

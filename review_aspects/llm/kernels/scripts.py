"""Unicode script classification and character n-gram features for words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from review_aspects.functions.batches.characters import concat_code_points
from review_aspects.llm.kernels.ragged import offsets_to_row_indices
from review_aspects.llm.kernels.words import extend_hashes, build_category_mask

# The Unicode blocks of each script. Letters outside these ranges share one fallback class.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NUM_SCRIPT_CLASSES = len(SCRIPT_RANGES) + 2
NGRAM_HASH_BITS = 18
NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
MAX_NGRAM_LENGTH = 4


def build_script_classes() -> np.ndarray:
    """Map code points to script ids: 1-based for letters and combining marks, otherwise 0."""
    is_word_char = build_category_mask("L", "M")
    script_classes = np.full(len(is_word_char), NUM_SCRIPT_CLASSES - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_classes[first : last + 1] = script_id
    return script_classes * is_word_char


def extract_word_features(
    words: pa.Array, script_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's script id, and the word index and hash bucket of each character n-gram.

    Words are lower-cased and wrapped in boundary markers, which count as characters.
    """
    code_points, ends = concat_code_points(
        pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    )
    offsets = np.append(0, ends + 1)
    word_indices = offsets_to_row_indices(offsets)
    remaining_chars = ends[word_indices] - np.arange(len(code_points))
    characters = code_points.astype(np.uint64)
    hashes = np.zeros(len(code_points), np.uint64)
    ngram_word_indices = []
    buckets = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = extend_hashes(hashes + np.roll(characters, -shift), np.uint64(0))
        in_bounds = remaining_chars > shift
        ngram_word_indices.append(word_indices[in_bounds])
        buckets.append(
            (hashes[in_bounds] >> np.uint64(64 - NGRAM_HASH_BITS)).view(np.int64)
        )
    return (
        script_classes[code_points[offsets[:-1] + 1]],
        np.concatenate(ngram_word_indices),
        np.concatenate(buckets),
    )

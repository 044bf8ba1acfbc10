"""Template tokenization: replace numbers, names and units with typed placeholders."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from review_aspects.llm.kernels.ragged import to_list_array, mark_run_starts
from review_aspects.llm.kernels.words import hash_strings, split_words

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of money, length, mass, volume and time. Plurals ending in "s" are also matched.
UNIT_WORDS = """
    % percent dollar cent euro pound yen rupee
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mph
    mg g kg gram kilogram ton tonne oz ounce lb
    ml liter litre gallon pint cup
    second minute hour day week month year degree
""".split()
# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Common sentence-initial words, whose capitalisation does not indicate a name.
SENTENCE_OPENERS = """
    a after an and at before but calculate each every find for given how i if in it of on suppose
    that the then there they this to we what when where which who why with you
""".split()

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)


class TokenizedBatch(NamedTuple):
    """Hashed tokens for a batch of texts. ``fillers`` holds slot value hashes, or 0 for words."""

    tokens: np.ndarray
    fillers: np.ndarray
    offsets: np.ndarray

    def windows(self, starts: np.ndarray, keys: np.ndarray, width: int) -> dict:
        """Return the windows at ``starts`` that fit within one text and are at most 50% slots."""
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        fillers = self.fillers[starts[:, None] + np.arange(width)].view(np.int64)
        is_valid = starts + width <= self.offsets[rows + 1]
        is_valid &= 2 * np.count_nonzero(fillers, axis=1) <= width
        starts, rows = starts[is_valid], rows[is_valid]
        return {
            "row": rows,
            "key": keys[starts].view(np.int64),
            "at": starts - self.offsets[rows],
            "size": np.diff(self.offsets)[rows],
            "fillers": to_list_array(
                fillers[is_valid].ravel(), np.arange(len(starts) + 1) * width
            ),
        }


def tokenize_with_templates(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[TokenizedBatch, TokenizedBatch]:
    """Return the lower-cased literal tokens and the template tokens for a batch of texts.

    Adjacent slots of the same type are merged, so ``1,250.5`` and ``Mary Ann`` are one slot each.
    """
    words = split_words(texts, char_classes)
    lowercase_words = pc.utf8_lower(words.distinct)
    hashes = hash_strings(lowercase_words)[words.ids]
    literal = TokenizedBatch(hashes, np.zeros(len(hashes), np.uint64), words.offsets)

    token_types = _classify_tokens(words.distinct, lowercase_words)[words.ids]
    is_token_start = (token_types == WORD) | mark_run_starts(token_types)
    is_token_start[words.offsets[words.offsets < len(token_types)]] = True
    token_starts = np.flatnonzero(is_token_start)
    token_hashes = np.add.reduceat(hashes, token_starts)
    token_types = token_types[token_starts]
    placeholders = hash_strings(
        pa.array(["", "<number>", "<name>", "<unit>", "<pronoun>"])
    )
    template = TokenizedBatch(
        np.where(token_types == WORD, token_hashes, placeholders[token_types]),
        token_hashes * ((token_types != WORD) & (token_types != PRONOUN)),
        np.searchsorted(token_starts, words.offsets),
    )
    return literal, template


def _classify_tokens(words: pa.Array, lowercase_words: pa.Array) -> np.ndarray:
    def is_in(vocabulary: list[str]) -> pa.BooleanArray:
        return pc.is_in(lowercase_words, value_set=pa.array(vocabulary))

    plurals = [f"{unit}s" for unit in UNIT_WORDS]
    type_masks = {
        NUMBER: pc.or_(pc.utf8_is_digit(words), is_in(NUMBER_WORDS)),
        UNIT: pc.or_(
            is_in(UNIT_WORDS + plurals), pc.match_substring_regex(words, r"^\p{Sc}")
        ),
        PRONOUN: is_in(PRONOUNS),
        NAME: pc.and_not(pc.utf8_is_title(words), is_in(SENTENCE_OPENERS)),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()]
    return np.select(conditions, list(type_masks), WORD).astype(np.uint8)

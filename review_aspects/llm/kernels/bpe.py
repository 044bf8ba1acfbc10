"""Tokenizes batches of texts, giving the tokenizer each distinct word only once."""

import json
import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from review_aspects.llm.kernels.ragged import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from review_aspects.llm.kernels.words import hash_strings

_MAX_REMEMBERED_BYTES = 24 << 20
_CHUNKS_PER_CALL = 256
_SPACE = "Ġ"  # how a byte-level vocabulary spells a space
_SPACED_WORD = r"^ [\pL\pN[:punct:]][^ ]*$"
# First UTF-8 bytes of the white space characters beyond ASCII.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


class ChunkEncoder:
    """Gives the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

    A byte-level BPE never merges across a space that opens a word, nor from a letter into
    punctuation. Texts are cut at such places and the ids of each chunk are remembered. Any other
    kind of tokenizer gets whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id
        self._punctuation = _find_safe_punctuation(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each text's closed by the end id, and the offsets of the texts."""
        chunks, first_chunks = self._cut(texts.cast(pa.binary()))
        encoded = chunks.dictionary_encode()
        entries = self._entries(encoded.dictionary)[encoded.indices.to_numpy()]
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        offsets = lengths_to_offsets(lengths)[first_chunks]
        ids = np.insert(
            self._ids[concat_ranges(starts, lengths)], offsets[1:], self._end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def narrow_id_type(self) -> str:
        """The numpy type of 16 bits if that holds every id, and else that of 32."""
        ids = Tokenizer.from_str(self._definition).get_vocab().values()
        return "<u2" if max([self._end_id, *ids]) < 1 << 16 else "<u4"

    def _cut(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), b"")[
            0
        ]
        data = np.frombuffer(joined.as_buffer(), np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        if self._punctuation is not None and len(data):
            visible = data > ord(" ")
            for lead in _WIDE_SPACE_LEADS:
                visible &= data != lead
            cut[:-2] = (data[:-1] == ord(" ")) & visible[1:]
            letter = (data | 0x20) - np.uint8(ord("a")) < 26
            after_letter = np.flatnonzero(letter[:-1] & ~letter[1:] & visible[1:]) + 1
            cut[after_letter[self._punctuation[data[after_letter]]]] = True
        cut[text_offsets] = True
        chunk_offsets = np.flatnonzero(cut)
        return to_binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def _entries(self, chunks: pa.BinaryArray) -> np.ndarray:
        """The place of each distinct chunk in the memory, which learns those it lacks."""
        if self._chunks.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        hashes = hash_strings(chunks)
        order = np.argsort(hashes)
        chunks, hashes = chunks.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        entries = self._places.take(slots, mode="clip")
        # The hash only proposes an entry. After a collision a chunk is merely learned again.
        new = np.flatnonzero(pc.not_equal(self._chunks.take(entries), chunks))
        entries[new] = self._learn(chunks.take(new).cast(pa.string()))
        self._hashes = np.insert(self._hashes, slots[new], hashes[new])
        self._places = np.insert(self._places, slots[new], entries[new])
        return entries[np.argsort(order)]

    def _learn(self, chunks: pa.StringArray) -> np.ndarray:
        """Tokenizes and remembers the chunks, and gives their places."""
        is_word = pc.match_substring_regex(chunks, _SPACED_WORD).to_numpy(
            zero_copy_only=False
        )
        is_word &= self._punctuation is not None
        words = np.flatnonzero(is_word)
        others = np.flatnonzero(~is_word)
        ids = [self._ids]
        lengths = [np.empty(0, np.int64)]
        for group, tokenize in ((words, self._together), (others, self._one_by_one)):
            for first in range(0, len(group), _CHUNKS_PER_CALL):
                found = tokenize(
                    chunks.take(group[first : first + _CHUNKS_PER_CALL]).to_pylist()
                )
                ids.append(found[0])
                lengths.append(found[1])
        order = np.concatenate([words, others])
        known = len(self._chunks)
        ends = len(self._ids) + np.cumsum(np.concatenate(lengths))
        self._chunks = pa.concat_arrays(
            [self._chunks, chunks.take(order).cast(pa.binary())]
        )
        self._ids, self._offsets = np.concatenate(ids), np.append(self._offsets, ends)
        return known + np.argsort(order)

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenizes words as one text, which takes half the time. A space opens each one's ids."""
        ids = self._one_by_one(["".join(words)])[0]
        return ids, np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(lists), "<u4"), np.array(
            [*map(len, lists)]
        )

    def _forget(self) -> None:
        """Leaves only the empty chunk, so that every lookup finds something to compare."""
        self._chunks = pa.array([b""], pa.binary())
        self._ids = np.empty(0, "<u4")
        self._offsets = np.zeros(2, np.int64)
        self._hashes = np.zeros(1, np.uint64)  # ascending, each with its chunk's place
        self._places = np.zeros(1, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task owns one core
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """By id, whether the token begins with a space."""
        vocabulary = self._tokenizer.get_vocab()
        spaced = [
            token_id
            for token, token_id in vocabulary.items()
            if token.startswith(_SPACE)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), spaced)


def _find_safe_punctuation(definition: dict) -> np.ndarray | None:
    """By byte, the marks at which a word may be cut off; None if texts must stay whole."""
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens") or []
    reserved = "".join(token["content"] for token in added)
    if (
        definition.get("normalizer")
        or splitter.get("type") != "ByteLevel"
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or _SPACE not in definition["model"]["vocab"]
        or {" ", _SPACE} & set(reserved)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    ):
        return None
    free = [ord(mark) for mark in string.punctuation if mark not in reserved]
    return np.isin(np.arange(256), free)

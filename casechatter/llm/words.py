"""Word tokenization for batches of texts, dictionary-encoded so that string operations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from casechatter.llm.batches import offsets_to_parent_indices

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_HAN_KANA_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word occurrence."""
        return offsets_to_parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.codes]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per word occurrence, within each text."""
        return np.bincount(self.text_numbers, values, len(self.offsets) - 1).astype(
            np.float64
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one word within each text, using ``fill_value`` for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = fill_value
        return shifted


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words with each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return words.filter(is_non_empty), offsets - np.searchsorted(
        np.flatnonzero(~is_non_empty), offsets
    )


def tokenize_raw(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on whitespace, preserving case and punctuation."""
    words, offsets = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
    raw_words = tokenize_raw(texts)
    normalized_vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.vocabulary), _NON_WORD_PATTERN, " "
    )
    parts = tokenize_raw(
        pc.replace_substring_regex(normalized_vocabulary, _HAN_KANA_PATTERN, r" \0 ")
    )
    codes_by_word = pa.LargeListArray.from_arrays(parts.offsets, parts.codes).take(
        raw_words.codes
    )
    return TokenizedTexts(
        parts.vocabulary,
        codes_by_word.flatten().to_numpy(),
        codes_by_word.offsets.to_numpy()[raw_words.offsets],
    )

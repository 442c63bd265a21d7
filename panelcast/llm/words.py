"""Vectorized word splitting and hashing for text batches, avoiding a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Maximum word size for vectorized hashing in 8-byte blocks; longer words are hashed individually.
_SHORT_BYTES = 64


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts into words matching ``WORD_PATTERN``."""
        data, text_offsets = utf8_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Extract alphanumeric words after NFKC normalization, case folding and punctuation removal.

        Each Chinese or Japanese character is treated as a separate word.
        """
        casefolded = [
            unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
        ]
        ascii_cleaned = [
            text.encode().translate(_ASCII_NON_ALNUM_TO_SPACE) for text in casefolded
        ]
        cleaned = pc.replace_substring_regex(
            pa.array(ascii_cleaned, pa.large_string()), _NON_ASCII_SYMBOL_PATTERN, " "
        )
        return cls.of(
            pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )

    def lower_cased(self) -> Words:
        """Return a copy with ASCII letters lowercased."""
        return replace(self, data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_block(
            word_indices: np.ndarray | slice, byte_offset: int
        ) -> np.ndarray:
            masks = _BYTE_PREFIX_MASKS[
                np.minimum(lengths[word_indices] - byte_offset, 8)
            ]
            return uint64_windows[self.starts[word_indices] + byte_offset] & masks

        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_GAMMA ^ read_block(slice(None), 0)
        )
        remaining = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_BYTES, 8):
            hashes[remaining] = mix64(
                hashes[remaining] ^ read_block(remaining, byte_offset)
            )
            remaining = remaining[lengths[remaining] > byte_offset + 8]
        for index in remaining:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        raw = self.data.tobytes()
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [raw[start:end].decode() for start, end in spans]


def normalized_word_lists(texts: pa.Array) -> pa.Array:
    """Return the signed hashes of each text's words, as split by ``Words.normalized``."""
    words = Words.normalized(texts)
    return to_list_array(words.hashes().view(np.int64), words.offsets)

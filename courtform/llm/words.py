"""Array representation of the words in a batch of texts, for vectorized n-gram operations."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from courtform.llm.batches import python_values


@dataclass(frozen=True)
class WordOffsets:
    """Word and text boundaries for a batch of texts.

    ``begins`` and ``ends`` are each word's byte offsets in ``utf8``. ``borders`` holds the text
    boundaries as word indices.
    """

    utf8: np.ndarray
    in_word: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, utf8: np.ndarray, text_offsets: np.ndarray, separators: bytes) -> Self:
        """Split the output of `get_utf8_buffers` into words on runs of ASCII ``separators``."""
        in_word = ~make_byte_mask(separators)[utf8]
        continues_word = np.zeros(len(utf8) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(utf8, in_word, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.begins)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))

    @cached_property
    def spaced(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each with a trailing space, and its Arrow-style offsets."""
        offsets = np.r_[0, np.cumsum(self.ends - self.begins + 1)]
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        content = np.full(offsets[-1], ord(" "), np.uint8)
        content[is_word_byte] = self.utf8[self.in_word]
        return content.tobytes(), offsets

    @cached_property
    def vocabulary(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The distinct words, with trailing spaces, and each word's dictionary index."""
        content, offsets = self.spaced
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        dictionary, indices = self.vocabulary
        return np.fromiter(
            map(xxh3_64_intdigest, python_values(dictionary)), np.uint64
        )[indices]

    def run_starts(self, n: int) -> np.ndarray:
        """Return the start index of every word n-gram that fits within a single text."""
        return np.flatnonzero(self.borders[1:][self.texts] - np.arange(len(self)) >= n)


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))

"""Encode text as lowercase code point arrays for vectorised word and n-gram hashing."""

import sys
import unicodedata

import numpy as np

_UNSEEN = np.uint32(0xFFFFFFFF)


class Alphabet:
    """A character set defined by Unicode major ``categories``, such as "LM" for letters."""

    def __init__(self, categories: str):
        self._categories = categories
        self._codes = np.full(sys.maxunicode + 1, _UNSEEN)

    def codes(self, text: str) -> np.ndarray:
        """Return lowercase code points, with a single 0 before, between and after the words."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        codes = self._codes.take(code_points)
        if codes.max() == _UNSEEN:
            for code_point in np.unique(code_points[codes == _UNSEEN]).tolist():
                in_alphabet = (
                    unicodedata.category(chr(code_point))[0] in self._categories
                )
                self._codes[code_point] = code_point if in_alphabet else 0
            codes = self._codes.take(code_points)
        keep_mask = codes != 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        return codes[keep_mask]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

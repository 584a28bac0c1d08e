"""Word shingling, MinHash signatures and Bayesian pruning of LSH candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np

from courtform.llm.characters import Alphabet, splitmix64

# Each LSH band packs four 16-bit MinHash values into one 64-bit integer.
VALUES_PER_BAND = 4
_VALUES_PER_STEP = 16


@dataclass(frozen=True)
class Similarity:
    """Match criteria: Jaccard similarity >= ``threshold`` over shingles of ``words`` words.

    ``tolerance`` is both the probability that a pair at the threshold shares no band and the
    posterior probability below which a candidate pair is pruned. Keep it well below 1 / (number
    of matching pairs); a single large cluster of near-duplicates has millions of pairs.
    """

    threshold: float = 0.8
    words: int = 5
    tolerance: float = 1e-9

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.words > 0):
            raise ValueError(
                "threshold and tolerance lie between 0 and 1, and words is positive"
            )

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.tolerance, 1 - self.threshold**VALUES_PER_BAND))

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) given ``num_matches`` of ``num_compared`` values.

        With a uniform prior, the posterior is a beta distribution whose tail is a binomial sum.
        """
        trials = num_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log(1 - self.threshold)
        return sum(
            math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
            for k in range(num_matches + 1)
        )

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return signature slices, each with the cumulative matches needed to avoid pruning."""
        steps = []
        min_matches = 0
        num_hashes = self.bands * VALUES_PER_BAND
        for start in range(0, num_hashes, _VALUES_PER_STEP):
            stop = min(start + _VALUES_PER_STEP, num_hashes)
            while (
                min_matches < stop
                and self.posterior(min_matches, stop) < self.tolerance
            ):
                min_matches += 1
            steps.append((slice(start, stop), min_matches))
        return steps


class Sketcher:
    """Computes shingle sets and MinHash signatures. Each task creates its own instance."""

    def __init__(self, similarity: Similarity):
        self._width = similarity.words
        self._alphabet = Alphabet("LMN")
        seeds = np.arange(1, similarity.bands * VALUES_PER_BAND + 1, dtype=np.uint64)
        self._multipliers = (splitmix64(seeds).astype(np.uint32) | 1)[:, None]

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of all distinct shingles in the text.

        Words are lowercased runs of letters, marks and digits. A text shorter than the shingle size
        yields one shingle. So does a text with no words, which only matches exact duplicates.
        """
        codes = self._alphabet.codes(text)
        if len(codes) == 1:
            codes = np.r_[
                0, np.frombuffer(f"{text} ".encode(), np.uint8).astype(np.int64) + 1, 0
            ]
        boundaries = np.flatnonzero(codes == 0)
        positions = np.arange(len(codes) - 1) - np.repeat(
            boundaries[:-1], np.diff(boundaries)
        )
        word_hashes = np.add.reduceat(
            splitmix64((positions << 32 | codes[:-1]).view(np.uint64)), boundaries[:-1]
        )

        count = max(len(word_hashes) - self._width + 1, 1)
        shingles = word_hashes[:count]
        for offset in range(1, min(self._width, len(word_hashes))):
            shingles = (
                shingles * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[offset : offset + count]
            )
        shingles = np.sort(splitmix64(shingles))
        return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set as one integer per band."""
        keys, chunk_size = shingles.astype(np.uint32), 512
        chunk_minima = [
            (self._multipliers * keys[start : start + chunk_size]).min(axis=1)
            for start in range(0, len(keys), chunk_size)
        ]
        min_hashes = np.minimum.reduce(chunk_minima)
        return (min_hashes ^ min_hashes >> 16).astype(np.uint16).view(np.int64)

"""Compare texts within a tile: one block of a MinHash bucket paired with itself or another block.

Input rows must be sorted by ``tile`` and ``side``. Pairs are only materialized as bounded batches
of row indices within a task, and each task emits at most one row per input row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from courtform.llm.batches import (
    python_values,
    split_ranges_by_weight,
    rebatch_by_group,
)
from courtform.llm.minhash import Similarity

BOTH_SIDES, LEFT_SIDE, RIGHT_SIDE = range(3)

_PAIRS_PER_BATCH = 100_000


def promising_rows(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair in their tile, dropping their signatures."""
    pruning_steps = similarity.pruning_steps()
    for batch in rebatch_by_group(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _filter_candidate_pairs(batch, pruning_steps):
            is_candidate[left] = is_candidate[right] = True
        yield batch.drop_columns("bands").filter(is_candidate)


def verified_links(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, count_links: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each linked row's linked-document count and the minimum node in its component.

    If ``count_links`` is false, pairs that are already connected are skipped and not counted.
    """
    pruning_steps = similarity.pruning_steps()
    for batch in rebatch_by_group(batches, "tile"):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        shingle_sets = _ShingleSets(python_values(batch["shingles"]))
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for left, right in _filter_candidate_pairs(batch, pruning_steps):
            if not count_links:
                is_disconnected = roots[left] != roots[right]
                left = left[is_disconnected]
                right = right[is_disconnected]
            is_link = shingle_sets.jaccard(left, right) >= similarity.threshold
            left, right = left[is_link], right[is_link]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_pairs(roots, left, right)
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        result = pa.record_batch(
            {"node": nodes, "links": link_counts, "root": min_nodes[roots]}
        )
        yield result.filter(link_counts > 0)


def _filter_candidate_pairs(
    batch: pa.RecordBatch, pruning_steps: list[tuple[slice, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs that share no earlier band and pass every posterior-based pruning step."""
    bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    bucket_band = batch["band"].to_numpy()
    signatures = bands.view(np.uint16)
    for left, right in _iter_pair_batches(batch):
        for band in range(bucket_band[left].max(initial=0)):
            is_new = (bucket_band[left] <= band) | (
                bands[left, band] != bands[right, band]
            )
            left, right = left[is_new], right[is_new]
        matches = np.zeros(len(left), np.int64)
        for hash_slice, min_matches in pruning_steps:
            matches += (
                signatures[left, hash_slice] == signatures[right, hash_slice]
            ).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        yield left, right


def _iter_pair_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    side = batch["side"].to_numpy()
    tile = 3 * batch["tile"].dictionary_encode().indices.to_numpy()
    tile_end = np.searchsorted(tile, tile, "right")
    side_end = np.searchsorted(tile + side, tile + side, "right")
    right_start = np.where(side == BOTH_SIDES, np.arange(len(batch)) + 1, side_end)
    for start, end in split_ranges_by_weight(tile_end - right_start, _PAIRS_PER_BATCH):
        pair_counts = (tile_end - right_start)[start:end]
        left = np.repeat(np.arange(start, end), pair_counts)
        yield left, np.arange(len(left)) + np.repeat(
            tile_end[start:end] - pair_counts.cumsum(), pair_counts
        )


def _union_pairs(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge all pairs in the union-find forest and return each row's root."""
    while (parents[left] != parents[right]).any():
        pair_roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


class _ShingleSets:
    """Dictionary-encoded shingle sets that use a membership mask for one-to-many intersections."""

    def __init__(self, packed: list[bytes]):
        encoded = pa.array(
            np.frombuffer(b"".join(packed), np.uint64)
        ).dictionary_encode()
        self._sizes = np.array([len(shingles) // 8 for shingles in packed])
        self._sets = np.split(encoded.indices.to_numpy(), self._sizes.cumsum()[:-1])
        self._flags = np.zeros(len(encoded.dictionary), np.int32)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each pair. Pairs must be sorted by ``left``."""
        intersection_sizes = np.zeros(len(left), np.int64)
        for row, start, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            candidates = right[start : start + count]
            sizes = self._sizes[candidates]
            self._flags[self._sets[row]] = 1
            hits = self._flags.take(
                np.concatenate([self._sets[i] for i in candidates.tolist()])
            )
            self._flags[self._sets[row]] = 0
            intersection_sizes[start : start + count] = np.add.reduceat(
                hits, sizes.cumsum() - sizes
            )
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )

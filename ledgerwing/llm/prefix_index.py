"""Find similar pairs within a tile of shingle sets by prefix filtering and exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerwing.llm.prefixes import SimilarityConfig

LINKS_SCHEMA = "left_id bigint, right_id bigint, n_shared bigint, jaccard double"


def links_in(
    tile: pa.RecordBatch, similarity: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield ``LINKS_SCHEMA`` rows for similar sets with different ``component_id`` values.

    If ``spanning`` is true, emit only a spanning forest: same connectivity, fewer links than sets.
    """
    tile = tile.sort_by("n_shingles")
    index, links = PrefixIndex(tile, similarity), []
    doc_ids = tile["doc_id"].to_pylist()
    components = tile["component_id"].to_numpy().copy()
    for row in range(1, len(tile)):
        candidates = index.candidates(row)
        unconnected = candidates[components[candidates] != components[row]]
        for other_row, n_shared, n_union in index.verified(row, unconnected):
            if components[other_row] != components[row]:
                links.append(
                    (
                        *sorted((doc_ids[other_row], doc_ids[row])),
                        n_shared,
                        n_shared / n_union,
                    )
                )
                if spanning:
                    components[components == components[row]] = components[other_row]
    if links:
        yield pa.record_batch(
            list(zip(*links)), ["left_id", "right_id", "n_shared", "jaccard"]
        )


class PrefixIndex:
    """An inverted index over the prefixes of sets sorted by size.

    Each set probes only earlier sets, which are no larger. An indexed set therefore needs more
    overlap than it would with its smallest possible match, so the index prefix can be shorter than
    the probe prefix.
    """

    def __init__(self, tile: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        self.sizes, self.private, self.matches = (
            tile[name].to_numpy() for name in ("n_shingles", "n_private", "matches")
        )
        self.shingles = (
            tile["shingles"].flatten().dictionary_encode().indices.to_numpy()
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held = np.zeros(len(self.shingles), bool)
        prefix_lengths = (
            self.sizes - similarity.least_overlap(self.sizes, self.sizes) + self.matches
        )
        row_idx, positions = _expand_ranges(self.private, prefix_lengths)
        keys = (
            self.shingles[self.starts[row_idx] + positions].astype(np.int64) << 32
            | row_idx
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = row_idx[order]
        self.positions = positions[order]

    def candidates(self, row: int) -> np.ndarray:
        """Return the earlier rows that pass the prefix, positional and size filters."""
        size = self.sizes[row]
        sizes = self.sizes[:row]
        n_private = self.private[row]
        min_overlap = self.similarity.least_overlap(size, sizes)
        min_matches = np.minimum(self.matches[row], self.matches[:row])
        prefix_length = self.similarity.shortest_prefix(size) + self.matches[row] - 1
        probes = self._set(row)[n_private:prefix_length].astype(np.int64) << 32
        probe_idx, posting_idx = _expand_ranges(
            *(np.searchsorted(self.keys, probes | bound) for bound in (0, row))
        )
        hit_rows = self.owners[posting_idx]
        n_remaining = np.minimum(
            size - n_private - probe_idx, sizes[hit_rows] - self.positions[posting_idx]
        )
        n_shared = np.bincount(
            hit_rows[n_remaining > (min_overlap - min_matches)[hit_rows]], minlength=row
        )
        return np.flatnonzero((n_shared >= min_matches) & (sizes >= min_overlap))

    def verified(
        self, row: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(candidate, intersection size, union size)`` for candidates meeting the threshold."""
        self.held[self._set(row)] = True
        candidate_idx, positions = _expand_ranges(
            self.starts[candidates], self.starts[candidates] + self.sizes[candidates]
        )
        n_shared = np.bincount(
            candidate_idx[self.held[self.shingles[positions]]],
            minlength=len(candidates),
        )
        self.held[self._set(row)] = False
        n_union = self.sizes[row] + self.sizes[candidates] - n_shared
        is_similar = n_shared >= self.similarity.least_overlap(
            self.sizes[row], self.sizes[candidates]
        )
        return zip(
            *(values[is_similar].tolist() for values in (candidates, n_shared, n_union))
        )

    def _set(self, row: int) -> np.ndarray:
        return self.shingles[self.starts[row] : self.starts[row] + self.sizes[row]]


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range indices and values."""
    lengths = np.maximum(stops - starts, 0)
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )

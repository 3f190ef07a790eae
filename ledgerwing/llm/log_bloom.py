"""A log-frequency Bloom filter for approximate counts (Talbot and Osborne, 2007).

A count from ``2 ** (q - 1)`` to ``2 ** q - 1`` is quantised to level ``q`` and stored as the entries
``(key, 1)`` to ``(key, q)``. A lookup probes these in order until the first miss, so it may
overestimate a level but never underestimates it. All bits of an entry share one 64-bit cell, so a
probe costs one memory access. Shards are built independently and sized by their entry counts.
"""

import numpy as np

from ledgerwing.llm.arrays import mix_hashes

# These settings give a false positive rate of about 1 in 200 probes.
BITS_PER_ENTRY = 16
NUM_HASHES = 5
MAX_LEVEL = 63
# Process keys in blocks so that intermediate arrays fit in the CPU cache.
KEYS_PER_BLOCK = 1 << 15

_HALF_HASH_BITS = np.uint64(32)


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Return the level (bit length) of each count."""
    return np.frexp(counts)[1]


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.append(0, 0.75 * 2.0 ** np.arange(1, MAX_LEVEL + 1) - 0.5)[levels]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's cell array from 32-bit keys and their counts."""
    levels = quantise_counts(counts)
    cells = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        active_idx = np.flatnonzero(levels >= level)
        keys = keys[active_idx]
        levels = levels[active_idx]
        np.bitwise_or.at(
            cells, *_compute_cell_masks(keys, level, np.uint64(len(cells)))
        )
    return cells


def lookup_levels(
    cells: np.ndarray, offsets: np.ndarray, shard_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its shard. Shard ``s`` is ``cells[offsets[s] : offsets[s + 1]]``."""
    shard_sizes = np.diff(offsets).astype(np.uint64)
    levels = np.zeros(len(keys), np.int8)
    active_idx = np.flatnonzero(shard_sizes[shard_ids])
    for level in range(1, MAX_LEVEL + 1):
        if not len(active_idx):
            break
        active_shards = shard_ids[active_idx]
        cell_idx, masks = _compute_cell_masks(
            keys[active_idx], level, shard_sizes[active_shards]
        )
        active_idx = active_idx[
            cells[offsets[active_shards] + cell_idx] & masks == masks
        ]
        levels[active_idx] = level
    return levels


def lookup_shard_levels(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in a single shard's ``cells``. See :func:`lookup_levels`."""
    levels = np.zeros(len(keys), np.int8)
    active_idx = np.arange(len(keys) if len(cells) else 0)
    for level in range(1, MAX_LEVEL + 1):
        if not len(active_idx):
            break
        cell_idx, masks = _compute_cell_masks(keys, level, np.uint64(len(cells)))
        hits = np.flatnonzero(cells[cell_idx] & masks == masks)
        active_idx, keys = active_idx[hits], keys[hits]
        levels[active_idx] = level
    return levels


def _compute_cell_masks(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each key at the given level."""
    cell_idx = np.empty(len(keys), np.uint64)
    masks = np.zeros(len(keys), np.uint64)
    for start in range(0, len(keys), KEYS_PER_BLOCK):
        block = slice(start, start + KEYS_PER_BLOCK)
        hashes = mix_hashes(
            keys[block].view(np.uint32).astype(np.uint64) | np.uint64(level << 32)
        )
        cell_idx[block] = hashes >> _HALF_HASH_BITS
        for _ in range(NUM_HASHES):
            masks[block] |= np.uint64(1) << (hashes & np.uint64(63))
            hashes >>= np.uint64(6)
    cell_idx *= shard_sizes
    cell_idx >>= _HALF_HASH_BITS
    return cell_idx.view(np.int64), masks

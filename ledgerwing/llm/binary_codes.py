"""Binary codes for vectors using iterative quantisation (Gong and Lazebnik, 2011).

Unit vectors are centred, projected onto their principal axes and rotated to lie close to the
vertices of a hypercube, which balances the bits. Their signs form the code. Each code is split into
one key per hash table (multi-index hashing), so codes within a small Hamming distance share a key.
If the tables need more bits than there are axes, additional rotations are learned from different
random initialisations.
"""

from dataclasses import dataclass

import numpy as np

MAX_AXES = 128
MAX_TABLES = 64
MAX_KEY_BITS = 48
ROTATION_STEPS = 15
NUM_PROBES = 10_000
PAIRED_ROWS = 256


@dataclass(frozen=True)
class Quantiser:
    """Maps unit vectors to ``tables`` keys. Neighbours are within Hamming distance ``radius``."""

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    radius: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one row of hash table keys per vector."""
        key_bits = self.projection.shape[1] // self.tables
        bits = (unit_vectors - self.mean) @ self.projection > 0
        return bits.reshape(len(unit_vectors), self.tables, key_bits) @ (
            1 << np.arange(key_bits)
        )


def fit_quantiser(
    sample: np.ndarray, key_bits: int, min_cosine: float, recall: float, seed: int = 0
) -> Quantiser:
    """Fit a quantiser with the fewest tables that achieve ``recall`` on worst-case probe pairs.

    The probes are held-out vectors with synthetic neighbours at ``min_cosine``, plus similar pairs
    from the sample, which centring separates when they cluster around the mean. If ``MAX_TABLES``
    is not enough, the keys are shortened to preserve recall at the cost of more comparisons.
    """
    rng = np.random.default_rng(seed)
    mean, half = sample.mean(axis=0), len(sample) // 2
    centred = sample[:half] - mean
    held_out = sample[half:]
    axes = np.linalg.eigh((sample - mean).T @ (sample - mean))[1][:, -MAX_AXES:]
    probes = _generate_synthetic_pairs(
        held_out, min_cosine, rng
    ), _sample_similar_pairs(sample, min_cosine, rng)
    left, right = (np.vstack(side) - mean for side in zip(*probes))
    projections = []
    bit_flips = np.zeros((0, len(left)), bool)
    key_bits = min(key_bits, MAX_KEY_BITS)
    n_tables = 0
    missed = np.ones(len(left), bool)
    while missed.mean() > 1 - recall:
        if n_tables == MAX_TABLES:
            key_bits = key_bits - 1
            n_tables = 0
            missed = np.ones(len(left), bool)
        n_tables += 1
        while len(bit_flips) <= n_tables * key_bits:
            projection = axes @ fit_rotation(centred @ axes, rng)
            bit_flips = np.vstack(
                [bit_flips, ((left @ projection > 0) != (right @ projection > 0)).T]
            )
            projections.append(projection)
        missed &= bit_flips[(n_tables - 1) * key_bits : n_tables * key_bits].any(axis=0)
    distances = bit_flips[: n_tables * key_bits].sum(axis=0)
    radius = int(np.ceil(distances.max() + distances.std()))
    return Quantiser(
        mean, np.hstack(projections)[:, : n_tables * key_bits], n_tables, radius
    )


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(ROTATION_STEPS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # The regularisation term keeps zero-variance directions at their random initialisation.
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def _sample_similar_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pairs at or above ``cosine`` involving the first ``PAIRED_ROWS`` vectors, if any."""
    pairs = np.argwhere(np.triu(sample[:PAIRED_ROWS] @ sample.T >= cosine, 1))
    left, right = rng.choice(pairs, NUM_PROBES if len(pairs) else 0).T
    return sample[left], sample[right]


def _generate_synthetic_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at ``cosine``, half perturbed randomly and half along sample differences."""
    anchors, heads, tails = (
        sample[rng.integers(len(sample), size=NUM_PROBES)] for _ in range(3)
    )
    directions = 1e-6 * rng.standard_normal(anchors.shape)
    directions[::2] += (heads - tails)[::2]
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * directions

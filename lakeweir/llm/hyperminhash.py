"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with each minimum stored in a compact floating-point format.

Hashes are partitioned into 256 buckets. For each bucket's minimum hash, a 16-bit register stores the number of
leading zeros and the nine bits after the first set bit. This takes a quarter of the space of 64-bit minima.
"""

import numpy as np

from lakeweir.llm.arrays import mix64

_BUCKET_BITS, _MANTISSA_BITS = 8, 9
# The number of hash bits that a double can represent exactly.
_VALUE_BITS = 53
_DENSIFIED_FLAG = 1 << 15

NUM_REGISTERS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

# Each bucket (column) has a fixed random probe order over the source buckets (rows) for densification.
_DENSIFICATION_HASHES = mix64(np.arange(NUM_REGISTERS**2, dtype=np.uint64)).reshape(
    NUM_REGISTERS, NUM_REGISTERS
)
_DENSIFICATION_RANKS = _DENSIFICATION_HASHES.argsort(axis=0).astype(np.uint8)


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a non-empty, sorted set of 64-bit hashes.

    Empty buckets copy another bucket's register and are flagged as densified, so LSH banding works for small sets.
    """
    buckets = (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    min_hashes = (hashes[bucket_starts] << _BUCKET_BITS >> (64 - _VALUE_BITS)) | 1
    fractions, bit_lengths = np.frexp(min_hashes.astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**_MANTISSA_BITS).astype(np.int64)
    encoded_minima = (_VALUE_BITS - bit_lengths) << _MANTISSA_BITS | mantissas
    occupied_buckets = buckets[bucket_starts]

    registers = (
        encoded_minima[_DENSIFICATION_RANKS[occupied_buckets].argmin(axis=0)]
        | _DENSIFIED_FLAG
    )
    registers[occupied_buckets] = encoded_minima
    return registers.astype(REGISTER_DTYPE)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as (matching registers - expected collisions) / occupied buckets, row by row."""
    num_matching = np.count_nonzero((a == b) & (a < _DENSIFIED_FLAG), axis=-1)
    num_occupied = np.count_nonzero(np.minimum(a, b) < _DENSIFIED_FLAG, axis=-1)
    return (num_matching - expected_collisions(size_a, size_b)) / num_occupied


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets, caused by truncating minima.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers the range between
    two consecutive powers of two, and the mantissa divides that range into equal bins.
    """
    load_a, load_b = (
        np.asarray(size, np.float64)[..., None] / NUM_REGISTERS
        for size in (size_a, size_b)
    )
    lower_bound = 0.5 ** np.arange(1, 33)
    tail_prob = np.exp(-(load_a + load_b) * lower_bound)
    collision_prob = (
        load_a
        * load_b
        / (load_a + load_b)
        * (tail_prob - tail_prob**2)
        * lower_bound
        / 2**_MANTISSA_BITS
    )
    return NUM_REGISTERS * collision_prob.sum(axis=-1)

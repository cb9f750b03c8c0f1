"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Buckets hold about two keys on average. Each stores one *displacement*: a seed that hashes its keys to free
slots or, for a single-key bucket, the slot encoded as a negative number. This maps n keys to exactly n slots.
"""

from itertools import count

import numpy as np

from scoreatlas.kernels.arrays import sizes_to_offsets
from scoreatlas.llm.hashing import mix64

DISPLACEMENT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore displacements, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def get_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket index in the displacement table."""
    return (mix64(keys) % bucket_count(n_keys)).astype(np.int64)


def get_slots(keys: np.ndarray, displacements: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's displacement. Unknown keys map to arbitrary slots."""
    hashed = mix64(keys.astype(np.uint64) ^ mix64(displacements)) % n_keys
    return np.where(displacements < 0, ~displacements, hashed.astype(np.int64))


def build_displacements(keys: np.ndarray) -> np.ndarray:
    """Build the displacement table for distinct 64-bit keys, trying each seed on equal-sized buckets in bulk."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("A perfect hash function needs distinct keys")
    buckets = get_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = sizes_to_offsets(sizes)
    displacements = np.zeros(len(sizes), DISPLACEMENT_DTYPE)
    occupied = np.zeros(len(keys), bool)
    slot_owners = np.empty(len(keys), np.int64)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seeds = count(1)
        while len(pending):
            seed = np.array([next(seeds)])
            slots = get_slots(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                seed,
                len(keys),
            )
            candidate_ids = np.arange(slots.size).reshape(slots.shape)
            slot_owners[slots] = candidate_ids
            placed = ((slot_owners[slots] == candidate_ids) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[placed]], displacements[pending[placed]] = True, seed
            pending = pending[~placed]
    displacements[sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements

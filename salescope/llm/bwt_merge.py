"""Merging of Burrows-Wheeler transforms by iterative interleave refinement.

Byte strings are read in blocks: a suffix is the sequence of blocks that starts at a byte, so a few
steps cover hundreds of bytes. Each shard of strings has its own transform: the blocks that precede
its sorted suffixes. The merged order of all shards starts as their concatenation and is refined
step by step. A step reads the transforms in the current order and places every suffix by its
preceding block, which sorts the suffixes by one more block. No suffix is compared with another.
The step in which two neighbours part gives the length of their common prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def block_digests(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit digest of the ``width`` bytes from every place of ``data`` that has so many."""
    while len(_powers[0]) <= len(data):
        for k, base in enumerate((_BASE, _INVERSE)):
            _powers[k] = np.concatenate([_powers[k], _powers[k] * np.uint64(pow(base, len(_powers[k]), 1 << 64))])
    if len(data) < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers[0][: len(data)], out=sums[1:])
    found = (sums[width:] - sums[:-width]) * _powers[1][: len(data) - width + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


@dataclass(frozen=True)
class Shard:
    """Sorted suffixes of some strings and the block before each; -1 where none precedes."""

    suffixes: np.ndarray
    preceding: np.ndarray
    n_ended: int


def sorted_order(keys: np.ndarray) -> np.ndarray:
    """The stable order that sorts integers from 0 to 2**32 - 1.

    NumPy sorts 16-bit integers by counting, which takes far less time than comparing, so the lower
    16 bits are sorted first and then the upper ones.
    """
    order = np.argsort(keys.astype(np.uint16), kind="stable").astype(np.int32)
    return order[np.argsort((keys >> 16).astype(np.uint16)[order], kind="stable")]


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct ones, from 0."""
    ranks = np.zeros(len(values), np.int32)
    order = np.argsort(values)
    ordered = values[order]
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1], dtype=np.int32)
    return ranks


def build_shard(blocks: np.ndarray, first: np.ndarray, start: int, width: int, steps: int) -> Shard:
    """The transform of the places from ``start`` on, sorted by their first ``steps`` blocks.

    ``blocks`` has the block that begins at each place, or -1 where a string has no further block;
    ``first`` tells the places with no block before them.
    """
    sequence = [blocks]
    for _ in range(1, steps):
        later = np.full_like(blocks, -1)
        later[:-width] = sequence[-1][width:]
        later[blocks < 0] = -1
        sequence.append(later)
    order = np.arange(len(blocks), dtype=np.int32)
    for block in reversed(sequence):
        order = order[sorted_order(block[order] + 1)]
    preceding = np.where(first[order], -1, blocks[np.maximum(order - width, 0)])
    return Shard(order + start, preceding, int((blocks < 0).sum()))


def merge(shards: list[Shard], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in merged order, and how many blocks, up to ``steps``, each shares with the one before."""
    sizes = [len(s.suffixes) for s in shards]
    interleave = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    ended = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.n_ended for s in shards])
    shared = np.full(len(interleave), steps, np.int32)
    shared[0] = 0
    group = np.zeros(len(interleave), np.int32)
    for step in range(steps):
        read = np.empty(len(interleave), np.int32)
        for number, shard in enumerate(shards):
            read[interleave == number] = shard.preceding
        kept = np.flatnonzero(read >= 0).astype(np.int32)
        kept = kept[sorted_order(read[kept])]
        parted = np.zeros(len(interleave), bool)
        parted[0] = True
        if len(kept):
            blocks, groups = read[kept], group[kept]
            parted[len(ended)] = True
            parted[len(ended) + 1 :] = (blocks[1:] != blocks[:-1]) | (groups[1:] != groups[:-1])
        interleave = np.concatenate([ended, interleave[kept]])
        shared[parted & (shared == steps)] = step
        group = parted.cumsum(dtype=np.int32)
    suffixes = np.empty(len(interleave), np.int32)
    for number, shard in enumerate(shards):
        suffixes[interleave == number] = shard.suffixes
    return suffixes, shared


def repeated_starts(
    strings: list[bytes], length: int, *, copies: list[int] | None = None, steps: int = 4, shard_bytes: int = 500_000
) -> list[np.ndarray]:
    """For each string, the starts of its substrings of ``length`` bytes that also start anywhere else in ``strings``.

    A string that occurs several times may be given once with its number of ``copies``. Its suffixes
    then weigh as much in the merged order, and an interval repeats if it weighs more than 1.
    """
    if length % steps:
        raise ValueError("length must be a multiple of steps")
    width = length // steps
    sizes = np.array([len(s) + 1 for s in strings])
    starts = np.concatenate([[0], sizes.cumsum()])
    has_block, first = np.zeros(starts[-1], bool), np.zeros(starts[-1], bool)
    digests = np.zeros(np.maximum(sizes - width, 0).sum(), np.uint64)
    filled = 0
    for string, start in zip(strings, starts):
        found = block_digests(np.frombuffer(string, np.uint8), width)
        digests[filled : filled + len(found)] = found
        filled += len(found)
        has_block[start : start + len(found)] = True
        first[start : start + width] = True
    blocks = np.full(starts[-1], -1, np.int32)
    blocks[has_block] = dense_ranks(digests)
    del digests, has_block
    cuts = np.unique(np.concatenate([starts[np.searchsorted(starts, np.arange(0, starts[-1], shard_bytes))], starts[-1:]]))
    shards = [build_shard(blocks[a:b], first[a:b], int(a), width, steps) for a, b in zip(cuts[:-1], cuts[1:])]
    del blocks, first
    suffixes, shared = merge(shards, steps)
    del shards
    intervals = np.cumsum(shared < steps, dtype=np.int32) - 1
    weights = np.repeat(np.ones(len(strings)) if copies is None else np.array(copies, float), sizes)
    repeats = np.bincount(intervals, weights[suffixes])[intervals] > 1
    del weights, intervals
    whole = np.ones(starts[-1], bool)
    for start, end in zip(starts, starts[1:]):
        whole[max(start, end - length) : end] = False
    repeated = np.sort(suffixes[repeats & whole[suffixes]])
    ends = np.searchsorted(repeated, starts)
    return [repeated[a:b] - start for a, b, start in zip(ends[:-1], ends[1:], starts)]

"""Sets of five-word shingles, and SuperMinHash signatures of them.

A batch of documents is hashed as one byte array.  Words are runs of anything but ASCII
white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

WORDS = 5

# Documents hashed together; their numbers share 64 bits with the shingles' hashes.
# Hashing takes some 50 bytes for each of their characters.
BATCH_DOCS, BATCH_CHARACTERS = 1024, 1_000_000
_HASH_BITS = np.uint64(54)
_HASH_MASK = np.uint64((1 << 54) - 1)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(count: int, start: int = 1) -> np.ndarray:
    """``count`` random-looking odd numbers, always the same."""
    return mixed(np.arange(start, start + count, dtype="uint64") * _ODD) | np.uint64(1)


# A value for each byte, with A-Z as a-z.
_BYTE = numbered(256)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, and the number of each word's text."""
    parts = [t.encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), "uint8")
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "uint64"), np.zeros(0, "int64")
    lengths = ends - starts
    letters = data[~space]
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # Places count with powers of one number, so that a word's hash depends on its letters' order.
    powers = np.cumprod(np.full(lengths.max(), 0xD6E8FEB86659FD93, "uint64"))
    hashes = np.add.reduceat(_BYTE[letters] * powers[place], np.cumsum(lengths) - lengths)
    owner = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, side="right")
    return mixed(hashes), owner


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of at most ``BATCH_DOCS`` texts: owners and hashes, in order.

    A text of fewer than five words has its whole sequence as its one shingle; one
    without words has none.
    """
    words, owner = word_hashes(texts)
    places = numbered(WORDS, 1000)
    whole = owner[WORDS - 1:] == owner[: max(0, len(owner) - WORDS + 1)]
    first = np.flatnonzero(whole)
    values = [sum(words[first + i] * places[i] for i in range(WORDS))] if len(first) else [np.zeros(0, "uint64")]
    owners = [owner[first]]
    count = np.bincount(owner, minlength=len(texts))
    start = np.cumsum(count) - count
    for few in range(1, WORDS):
        docs = np.flatnonzero(count == few)
        if len(docs):
            values.append(sum(words[start[docs] + i] * places[i] for i in range(few)) + np.uint64(few))
            owners.append(docs)
    keys = np.concatenate(owners).astype("uint64") << _HASH_BITS | mixed(np.concatenate(values)) >> np.uint64(10)
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return (keys >> _HASH_BITS).astype("int64"), keys & _HASH_MASK


def super_minhash(owner: np.ndarray, hashes: np.ndarray, docs: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values for each of ``docs`` sets.

    Each element visits the slots in a random order of its own, and at its j-th visit
    offers j plus a random fraction; a slot keeps the least offer.  So one element's ranks
    never fall on the same slot, which lowers the variance against independent minima.
    A set is finished as soon as no slot can still get a lower offer, mostly after a few visits.
    """
    signature = np.full((docs, slots), np.inf)
    flat = signature.reshape(-1)
    swaps: list[np.ndarray] = []
    for visit, salt in enumerate(numbered(slots, 2000)):
        random = mixed(hashes + salt)
        swap = visit + ((random >> np.uint64(32)) * np.uint64(slots - visit) >> np.uint64(32)).astype("int64")
        # The slot at place `swap` of the shuffled order, found by undoing the earlier swaps.
        slot = swap.copy()
        for before in range(visit - 1, -1, -1):
            slot[slot == swaps[before]] = before
        offer = visit + (random & np.uint64(0xFFFFFFFF)) / 2.0**32
        np.minimum.at(flat, owner * slots + slot, offer)
        unfinished = (signature.max(axis=1, initial=0) > visit + 1)[owner]
        if not unfinished.any():
            break
        owner, hashes = owner[unfinished], hashes[unfinished]
        swaps = [s[unfinished] for s in [*swaps, swap]]
    return signature

"""Deep-shallow sorting of text suffixes, vectorised over many groups at once.

Suffixes are first told apart by a multikey quicksort whose characters are eight bytes
wide. It stops at a shallow depth. Those still equal there usually share much more, as
repeated passages do; a blind trie orders them: each is compared with one leader and
filed under the depth at which it leaves it and the byte it has there.
"""

from __future__ import annotations

import numpy as np

WORD = 8
#: Bytes after which the multikey quicksort hands over to blind tries.
SHALLOW = 24


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers that compare like them."""
    return np.ndarray((len(data) - WORD + 1,), ">u8", np.ascontiguousarray(data), strides=(1,))


def _renumber(order: np.ndarray, changes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Class numbers that rise along ``order`` wherever ``changes`` is true. A class is
    numbered by how many suffixes precede it, so classes within one stay in its range."""
    heads = np.flatnonzero(changes)
    sizes = np.diff(np.append(heads, len(order)))
    first = groups[order][heads]
    same = np.concatenate(([False], first[1:] == first[:-1]))
    before = np.cumsum(sizes) - sizes
    base = before[np.maximum.accumulate(np.where(same, 0, np.arange(len(heads))))]
    classes = np.empty(len(order), np.int64)
    classes[order] = np.repeat(first + before - base, sizes)
    return classes


def _shared(classes: np.ndarray) -> np.ndarray:
    """Positions of the suffixes that are not alone in their class."""
    order = np.argsort(classes, kind="stable")
    same = classes[order][1:] == classes[order][:-1]
    shared = np.zeros(len(order), bool)
    shared[:-1] |= same
    shared[1:] |= same
    return np.sort(order[shared])


def sort_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of ``data`` at ``starts`` by group and by their first ``depth``
    bytes, which must all lie in ``data``.

    Returns each suffix's rank: how many come before it. Suffixes of one group that are
    equal to that depth share a rank.
    """
    data = np.append(data, np.zeros(2 * WORD, np.uint8))
    words = _words(data)
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    if not len(order):
        return order
    rank = _renumber(order, np.insert(ordered[1:] != ordered[:-1], 0, True), np.zeros(len(order), np.int64))
    for at in range(0, min(SHALLOW, depth), WORD):
        active = _shared(rank)
        if not len(active):
            return rank
        word = words[starts[active] + at].astype(np.uint64)
        if at + WORD > depth:
            word >>= np.uint64(8 * (at + WORD - depth))
        order = np.lexsort((word, rank[active]))
        changes = (np.diff(rank[active][order]) != 0) | (word[order][1:] != word[order][:-1])
        rank[active] = _renumber(order, np.insert(changes, 0, True), rank[active])
    return _blind_tries(data, words, starts, rank, depth) if depth > SHALLOW else rank


def _blind_tries(data: np.ndarray, words: np.ndarray, starts: np.ndarray, rank: np.ndarray, depth: int) -> np.ndarray:
    active = _shared(rank)
    while len(active):
        own = rank[active]
        order = np.argsort(own, kind="stable")
        heads = np.insert(own[order][1:] != own[order][:-1], 0, True)
        leader = np.empty(len(active), np.int64)
        leader[order] = order[np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))]
        leader = starts[active][leader]
        common = np.full(len(active), depth)
        alike = np.arange(len(active))
        for at in range(SHALLOW, depth, WORD):
            differ = words[starts[active[alike]] + at] != words[leader[alike] + at]
            common[alike[differ]] = at
            alike = alike[~differ]
        left = common < depth
        at, other = starts[active] + common, leader + common
        for _ in range(WORD - 1):
            ahead = left & (data[at] == data[other])
            at, other, common = at + ahead, other + ahead, common + ahead
        common = np.minimum(common, depth)
        left = common < depth
        byte = np.where(left, data[at], 0).astype(np.int64)
        # Smaller suffixes leave the leader early first, larger ones late first.
        side = np.where(left, np.where(byte < data[other], -1, 1), 0)
        branch = np.where(side < 0, common, -common) * (side != 0)
        order = np.lexsort((byte, branch, side, own))
        changes = np.zeros(len(order) - 1, bool)
        for key in (own, side, branch, byte):
            changes |= np.diff(key[order]) != 0
        rank[active] = _renumber(order, np.insert(changes, 0, True), own)
        active = active[left]
        active = active[_shared(rank[active])]
    return rank

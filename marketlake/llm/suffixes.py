"""Suffix arrays by grouping: linear construction from Lyndon prefixes.

The Lyndon prefix of a suffix ends where the next smaller suffix starts. A suffix is its first
symbol followed by the Lyndon prefixes of its children, the later suffixes whose previous
smaller suffix it is, in falling order. Groups of suffixes are therefore taken from the largest
down: each tells the parents of its members how many children they have in it, which splits the
parents' groups. In the end all suffixes of a group share their Lyndon prefix, and a pass from
the smallest suffix on puts each group in order. Nothing is renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Start of each suffix of `symbols` (whole numbers) in lexicographic order."""
    n = len(symbols)
    array = np.argsort(symbols, kind="stable")
    place = np.empty(n, np.int64)
    place[array] = np.arange(n)
    ranked = symbols[array]
    first = np.searchsorted(ranked, symbols).tolist()  # where the group of each suffix begins
    order, place = array.tolist(), place.tolist()
    end = np.searchsorted(ranked, ranked, "right").tolist()  # by where a group begins: its end
    smaller = list(range(-1, n - 1))  # towards the previous smaller suffix; exact once processed
    taken = [False] * (n + 1)  # the last entry stands for the position before the text

    top = n
    while top:
        low = first[order[top - 1]]
        members = order[low:top]
        for i in members:
            taken[i] = True
        children: dict[int, int] = {}
        for i in sorted(members):
            j = smaller[i]
            while taken[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                children[j] = children.get(j, 0) + 1
        # parents leave their group for one behind it, those with more children further behind
        for parent, _ in sorted(children.items(), key=lambda c: -c[1]) if len(children) > 1 else children.items():
            begin = first[parent]
            last = end[begin] - 1
            other, at = order[last], place[parent]
            order[at], order[last] = other, parent
            place[other], place[parent] = at, last
            end[begin] = last
        _number(children, first, end, place)
        top = low

    # the suffixes of a group follow the order of what comes after their common prefix
    free, out = list(range(n)), [0] * n

    def follow(i: int, stop: int) -> None:
        j = i - 1
        while j != stop:
            at = free[first[j]]
            out[at] = j
            free[first[j]] = at + 1
            j = smaller[j]

    follow(n, -1)
    for at in range(n):
        follow(out[at], smaller[out[at]])
    return out


def _number(children: dict[int, int], first: list[int], end: list[int], place: list[int]) -> None:
    """Give the parents that left their groups the first place of their new group."""
    moved = sorted((place[p], p) for p in children)
    start, before = -1, None
    for at, parent in moved:
        old = first[parent]
        key = (old, children[parent])
        if key != before:
            start, before = at, key
        first[parent] = start
        end[start] = at + 1

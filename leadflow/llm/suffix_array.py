"""Suffix arrays in linear time by grouping suffixes.

The first pass sorts suffixes into groups that share a Lyndon prefix. Groups
are taken in descending order; each suffix points to the last one before it
that lies in a lower group, and the suffixes pointed to move up within their
own group, further the more pointers they get. The second pass walks the array
from its start and puts each suffix at the next free place of its group. No
level of the work renames or sorts the text again.
"""

from __future__ import annotations

from itertools import accumulate


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order.

    ``text`` holds numbers from 0 to below its length; its last one must be
    smaller than all others.
    """
    n = len(text)
    counts = [0] * n
    for symbol in text:
        counts[symbol] += 1
    first = [0, *accumulate(counts)]
    group = [first[symbol] for symbol in text]  # a group is known by its first place in the array
    members: list[list[int] | None] = [None] * n
    for i, g in enumerate(group):
        if members[g] is None:
            members[g] = [i]
        else:
            members[g].append(i)
    size = [len(m) if m else 0 for m in members]
    previous = [-1] * n

    for g in range(n - 1, -1, -1):
        if members[g] is None:
            continue
        pointers: dict[int, int] = {}
        for i in members[g]:
            if group[i] != g:
                continue  # it has moved up
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        if len(pointers) == 1:
            (j,) = pointers
            old = group[j]
            if size[old] > 1:
                size[old] -= 1
                new = old + size[old]
                group[j], members[new], size[new] = new, [j], 1
            continue
        moving: dict[tuple[int, int], list[int]] = {}
        for j, times in pointers.items():
            moving.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moving, reverse=True) if len(moving) > 1 else moving:
            moved = moving[times, old]
            size[old] -= len(moved)
            new = old + size[old]
            for j in moved:
                group[j] = new
            members[new], size[new] = moved, len(moved)

    array, free = [-1] * n, list(range(n))
    placed = bytearray(n)
    array[0] = n - 1
    placed[n - 1] = 1
    for i in range(n):
        j = array[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            array[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = previous[j]
    return array

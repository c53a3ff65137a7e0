"""Suffix arrays by linear grouping, and the longest earlier match of every suffix."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby


def group_by_lyndon_prefix(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """For each suffix, where its group starts in the suffix array, and its previous smaller suffix.

    A suffix's group is given by its longest Lyndon prefix. Groups begin with one
    symbol and are processed from the largest to the smallest. The previous
    smaller suffix of a group's members takes their prefix as often as it is followed
    by it, which moves it to a larger group next to its old one.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, start, size, previous = [0] * n, [0] * n, [0] * n, [-1] * n
    first = 0
    for at, i in enumerate(order):
        if at and text[i] != text[order[at - 1]]:
            first = at
        place[i], start[i] = at, first
        size[first] += 1
    high = n
    while high:
        low = start[order[high - 1]]
        followed: dict[int, int] = {}
        for i in sorted(order[low:high]):
            j = i - 1
            while j >= 0 and start[j] > low:
                j = previous[j]
            if j >= 0 and start[j] == low:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                followed[j] = followed.get(j, 0) + 1
        moves = sorted(((start[p], times, p) for p, times in followed.items()), reverse=True)
        for group, members in groupby(moves, key=lambda m: m[0]):
            end = group + size[group]
            for _, same in groupby(members, key=lambda m: m[1]):
                last = end
                for _, _, p in same:
                    end -= 1
                    other, at = order[end], place[p]
                    order[at], order[end], place[other], place[p] = other, p, at, end
                for at in range(end, last):
                    start[order[at]] = end
                size[end] = last - end
            if end > group:
                size[group] = end - group
        high = low
    return start, previous


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order.

    Within a group the order is that of what follows the common prefix. So going
    through the array from the smallest suffix, each suffix settles the places of
    those that end their prefix where it begins.
    """
    start, previous = group_by_lyndon_prefix(text)
    n = len(text)
    array, free, settled = [0] * n, list(range(n)), [False] * n
    for at in range(-1, n):
        i = (array[at] if at >= 0 else n) - 1
        while i >= 0 and not settled[i]:
            slot = free[start[i]]
            array[slot], settled[i] = i, True
            free[start[i]] += 1
            i = previous[i]
    return array


def longest_earlier_match(text: Sequence[int], weight: Sequence[int], age: Sequence[int], end: int) -> list[int]:
    """For each suffix, the weight of its longest common beginning with a suffix of smaller age.

    ``weight`` sums up the symbols' weights, with one more entry than ``text``. Matches
    stop at the symbol ``end``.
    """
    n, array = len(text), suffix_array(text)
    rank = [0] * n
    for at, i in enumerate(array):
        rank[i] = at
    common, h = [0] * (n + 1), 0  # of each place of the array with the place before
    for i in range(n):
        if rank[i]:
            j = array[rank[i] - 1]
            while i + h < n and j + h < n and text[i + h] == text[j + h] != end:
                h += 1
            common[rank[i]] = weight[i + h] - weight[i]
            h = max(0, h - 1)
        else:
            h = 0
    best = [0] * n
    for places, step in ((range(n), 0), (range(n - 1, -1, -1), 1)):
        older: list[tuple[int, int]] = []  # ages, rising, each with its match to the one before it
        for at in places:
            i, match = array[at], common[at + step]
            while older and older[-1][0] >= age[i]:
                match = min(match, older.pop()[1])
            if older:
                best[i] = max(best[i], match)
            older.append((age[i], match))
    return best

"""Suffix arrays by grouping on Lyndon prefixes.

Suffixes start out grouped by their first symbol. Groups are taken from the greatest
down. Each suffix of the group in hand points to the previous smaller suffix, the nearest
one to its left in a lower group; that suffix's known prefix grows by the prefix of the
group, so it moves to a new group just above its old one. In the end a group holds the
suffixes of one Lyndon prefix, and one pass from the least suffix up puts each group in
order, with no renaming and no recursion.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes in order. The last symbol must be less than any other."""
    n = len(text)
    symbols = sorted(set(text))
    number = {c: k for k, c in enumerate(symbols)}
    group_of = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group_of):
        members[g].append(i)
    below, above = [k - 1 for k in range(len(symbols))], [k + 1 for k in range(len(symbols))]
    above[-1] = -1
    smaller, skip, done = [-1] * n, [-1] * n, bytearray(n)
    held = [len(m) for m in members]
    passed = []
    g = len(symbols) - 1
    while g >= 0:
        if not held[g]:
            g = below[g]
            continue
        passed.append(g)
        own = members[g] if len(members[g]) == held[g] else [i for i in members[g] if group_of[i] == g]
        followers: dict[int, int] = {}
        for i in own:
            done[i] = 1
            j = i - 1
            if j >= 0 and done[j]:
                while j >= 0 and done[j]:
                    j = skip[j]
                k = i - 1  # shorten the way for the next suffix
                while k > j:
                    skip[k], k = j, skip[k]
            smaller[i] = skip[i] = j
            if j >= 0:
                followers[j] = followers.get(j, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for j, times in followers.items():
            old = group_of[j]
            if held[old] > 1:  # a suffix alone in its group is in its place already
                grown.setdefault((times, old), []).append(j)
        # More repeats stand higher, so they are put above the old group first.
        for times, old in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            moved = grown[times, old]
            if len(moved) == held[old]:
                continue
            new = len(members)
            members.append(moved)
            held.append(len(moved))
            held[old] -= len(moved)
            for j in moved:
                group_of[j] = new
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = new
            below[up] = new
        g = below[g]
    place, at = [0] * len(members), 0
    for g in reversed(passed):
        place[g] = at
        at += held[g]
    order = [n - 1] * n
    for r in range(n):
        i = order[r]
        # These suffixes go on, after their Lyndon prefix, with suffix i.
        j, stop = i - 1, smaller[i]
        while j != stop:
            g = group_of[j]
            order[place[g]] = j
            place[g] += 1
            j = smaller[j]
    return order

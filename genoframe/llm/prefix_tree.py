"""A join of ordered sets through a prefix tree, for the sets of one group."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np


def in_common_order(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The sets as sorted numbers, items that more sets hold first, so that similar sets start alike."""
    lengths = [len(s) for s in sets]
    _, code, count = np.unique(np.concatenate([np.zeros(0, np.int64), *sets]), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    return [np.sort(c) for c in np.split(rank[code], np.cumsum(lengths)[:-1])] if sets else []


class Node:
    """The sets ``low`` to ``high - 1`` share ``items`` after what their parents hold; those before ``inner`` end here."""

    __slots__ = ("low", "inner", "high", "items", "end", "longest", "smallest", "children")


def build_tree(sets: list[np.ndarray], sizes: np.ndarray) -> Node:
    """The tree of sets in lexicographic order. Runs of items without a fork are one node."""
    lengths = np.array([len(s) for s in sets])

    def node(low: int, high: int, depth: int) -> Node:
        a, b = sets[low], sets[high - 1]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:n] != b[depth:n])
        new = Node()
        new.low, new.high, new.end = low, high, depth + int(differ[0]) if len(differ) else n
        new.items = a[depth : new.end]
        new.inner = bisect_left(range(len(sets)), True, low, high, key=lambda i: len(sets[i]) > new.end)
        new.longest, new.smallest, new.children = int(lengths[low:high].max()), int(sizes[low:high].min()), []
        return new

    root = node(0, len(sets), 0)
    todo = [root]
    while todo:
        top = todo.pop()
        at = top.inner
        while at < top.high:
            next_at = bisect_right(range(len(sets)), sets[at][top.end], at, top.high, key=lambda i: sets[i][top.end])
            top.children.append(node(at, next_at, top.end))
            at = next_at
        todo += top.children
    return root


def linked_groups(
    sets: list[np.ndarray], sizes: np.ndarray, percent: int, copies: np.ndarray | None = None, side: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """For each set the number of its group and how many copies of other sets it is linked with.

    Links are pairs with ``100 * shared >= percent * union``; groups are the sets
    that they tie. ``sizes`` are the sizes of the whole sets; ``sets`` may leave
    out items that no other set has. A set counts as one copy unless ``copies``
    says otherwise. With ``side``, only pairs from different sides are linked.

    All sets walk the tree together. They carry their overlaps with the path so
    far, which all sets below share, and a set leaves a subtree when the items
    that remain could not make a link.
    """
    if not len(sets):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sets = in_common_order(sets)
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    sets, sizes = [sets[i] for i in order], np.asarray(sizes, np.int64)[order]
    copies = np.ones(len(sets), np.int64) if copies is None else np.asarray(copies, np.int64)[order]
    side = None if side is None else np.asarray(side)[order]
    root = build_tree(sets, sizes)
    lengths, items = np.array([len(s) for s in sets]), np.concatenate(sets)
    ends, owner = np.cumsum(lengths), np.repeat(np.arange(len(sets)), lengths)
    width = int(items.max(initial=0)) + 1
    placed = owner * width + items
    holders = np.split(owner[np.argsort(items, kind="stable")], np.cumsum(np.bincount(items, minlength=width))[:-1])
    group, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    todo = [(root, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while todo:
        node, some, shared = todo.pop()
        # Each pair is tested once, where the later of its sets ends.
        before = np.searchsorted(some, node.high - 1)
        some, shared = some[:before], shared[:before]
        if not len(some):
            continue
        left = lengths[some]
        if len(node.items):
            shared = shared + np.bincount(np.concatenate([holders[i] for i in node.items]), minlength=len(sets))[some]
            left = ends[some] - np.searchsorted(placed, some * width + node.items[-1], "right")
        most = shared + np.minimum(node.longest - node.end, left)
        able = (100 + percent) * most >= percent * (sizes[some] + node.smallest)
        some, shared = some[able], shared[able]
        for y in range(node.low, node.inner):
            before = np.searchsorted(some, y)
            x = some[:before]
            x = x[(100 + percent) * shared[:before] >= percent * (sizes[x] + sizes[y])]
            if side is not None:
                x = x[side[x] != side[y]]
            links[x] += copies[y]
            links[y] += copies[x].sum()
            if (group[x] != group[y]).any():
                group[np.isin(group, group[x])] = group[y]
        todo += [(child, some, shared) for child in node.children]
    out = np.empty((2, len(sets)), np.int64)
    out[:, order] = group, links
    return out[0], out[1]

"""Best-fit-decreasing bin packing, over counts of equal sizes and over single items."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np


class CapacityTree:
    """Segment tree over remaining capacities: finds the smallest one in use that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)

    def mark(self, remaining: int, used: bool) -> None:
        node = remaining + self.leaves
        self.used[node] = used
        while node > 1:
            node >>= 1
            self.used[node] = self.used[2 * node] | self.used[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        """The least marked capacity of at least ``size``."""
        node = size + self.leaves
        if self.used[node]:
            return size
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def plan_windows(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Pieces of one length are alike, so a whole run of them is placed in one step: the work and the
    plan depend on the number of lengths, not on the number of pieces. Returns rows
    ``(length, first, last, window, each, offset)``: pieces ``first`` to ``last`` (by rank within
    their length) go ``each`` to a window, from ``window`` on, the first one at ``offset``.
    """
    tree, open_windows, plan, opened = CapacityTree(capacity), defaultdict(deque), [], 0
    for length in sorted(counts, reverse=True):
        placed, count = 0, counts[length]
        while placed < count:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, opened
                windows = -(-(count - placed) // (capacity // length))
                opened += windows
            else:
                first, windows = open_windows[room].popleft()
                if not open_windows[room]:
                    tree.mark(room, False)
            each = room // length
            needed = min(windows, -(-(count - placed) // each))
            taken = min(count - placed, needed * each)
            plan.append((length, placed, placed + taken - 1, first, each, capacity - room))
            full, rest = divmod(taken, each)
            for start, n, left in ((first, full, room - each * length), (first + full, int(rest > 0), room - rest * length),
                                   (first + needed, windows - needed, room)):
                if n and left:
                    open_windows[left].append((start, n))
                    tree.mark(left, True)
            placed += taken
    return np.array(plan, dtype=np.int64).reshape(-1, 6)


class _Node:
    __slots__ = ("key", "height", "left", "right")

    def __init__(self, key):
        self.key, self.height, self.left, self.right = key, 1, None, None


def _height(node) -> int:
    return node.height if node else 0


def _turn(node, up: str, down: str):
    """Lift the child on one side above its parent."""
    child = getattr(node, up)
    setattr(node, up, getattr(child, down))
    setattr(child, down, node)
    for x in (node, child):
        x.height = 1 + max(_height(x.left), _height(x.right))
    return child


def _balanced(node):
    node.height = 1 + max(_height(node.left), _height(node.right))
    lean = _height(node.left) - _height(node.right)
    if abs(lean) < 2:
        return node
    up, down = ("left", "right") if lean > 0 else ("right", "left")
    child = getattr(node, up)
    if _height(getattr(child, up)) < _height(getattr(child, down)):
        setattr(node, up, _turn(child, down, up))
    return _turn(node, up, down)


class BinTree:
    """Height-balanced search tree of ``(remaining capacity, bin)``."""

    def __init__(self):
        self.root = None

    def add(self, key: tuple[int, int]) -> None:
        def into(node):
            if node is None:
                return _Node(key)
            side = "left" if key < node.key else "right"
            setattr(node, side, into(getattr(node, side)))
            return _balanced(node)
        self.root = into(self.root)

    def remove(self, key: tuple[int, int]) -> None:
        def out(node, key):
            if key != node.key:
                side = "left" if key < node.key else "right"
                setattr(node, side, out(getattr(node, side), key))
            elif node.left is None or node.right is None:
                return node.left or node.right
            else:
                least = node.right
                while least.left:
                    least = least.left
                node.key = least.key
                node.right = out(node.right, least.key)
            return _balanced(node)
        self.root = out(self.root, key)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """The bin with the least remaining capacity that still holds ``size``."""
        node, found = self.root, None
        while node:
            if node.key[0] >= size:
                node, found = node.left, node.key
            else:
                node = node.right
        return found


def pack_bins(sizes: list[int], capacity: int) -> list[int]:
    """Best-fit decreasing of single items into bins of a fixed capacity: the bin of each item."""
    tree, placed, bins = BinTree(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.tightest(sizes[item])
        if found:
            tree.remove(found)
        else:
            found = (max(capacity, sizes[item]), bins)
            bins += 1
        placed[item] = found[1]
        tree.add((found[0] - sizes[item], found[1]))
    return placed


def pack_into(sizes: list[int], bins: int) -> list[int]:
    """Best-fit decreasing under the least capacity found that needs no more than ``bins`` bins."""
    low = max([1, -(-sum(sizes) // bins), *sizes])
    best, high = pack_bins(sizes, low), 2 * low
    if max(best, default=0) < bins:
        return best
    while max(best := pack_bins(sizes, high)) >= bins:
        high *= 2
    while high - low > max(1, low // 100_000):
        middle = (low + high) // 2
        tried = pack_bins(sizes, middle)
        if max(tried) < bins:
            best, high = tried, middle
        else:
            low = middle
    return best

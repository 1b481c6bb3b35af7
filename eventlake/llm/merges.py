"""Byte-pair merging of one word, shared by the tokenizers.

Candidate merges wait in a priority queue; the symbols form a doubly linked
list, so a merge costs one queue operation however long the word is.  An entry
whose symbols have changed since it was queued is stale and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from heapq import heapify, heappop, heappush


def merge_symbols(symbols: Sequence, ranks: Mapping) -> list:
    """Merge neighbours, lowest rank first and leftmost among equals, until none is left.

    ``ranks`` has ``(rank, merged symbol)`` for each pair ``(a, b)`` that merges.
    """
    rank = ranks.get
    items = list(symbols)
    n = len(items)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = []
    for i in range(n - 1):
        if found := rank((items[i], items[i + 1])):
            queue.append((found[0], i, items[i], items[i + 1], found[1]))
    heapify(queue)
    while queue:
        _, i, a, b, merged = heappop(queue)
        j = after[i]
        if j >= n or items[i] != a or items[j] != b:
            continue
        items[i], items[j] = merged, None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if found := rank((merged, items[k])):
                heappush(queue, (found[0], i, merged, items[k], found[1]))
        if (h := before[i]) >= 0 and (found := rank((items[h], merged))):
            heappush(queue, (found[0], h, items[h], merged, found[1]))
    return [x for x in items if x is not None]


class Remembered(dict):
    """What ``make`` gives for each key, computed once; starts afresh at ``most`` keys to bound its memory."""

    def __init__(self, make: Callable, most: int = 1_000_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value

"""A tree of sets that finds all sets similar to a given one."""

from __future__ import annotations

import numpy as np


class _Branch:
    """A run of values shared by all sets below, and the sets that end with it."""

    __slots__ = ("values", "depth", "branches", "ends", "least", "most", "group")

    def __init__(self, values: np.ndarray, depth: int) -> None:
        self.values, self.depth = values, depth
        self.branches, self.ends, self.group = [], [], None
        self.least = self.most = depth


class PrefixTree:
    """Sets of whole numbers, stored by the order of their values.

    Sets that begin alike share a path, so a search counts the values it has in
    common with them once.  It leaves a branch as soon as the values still left
    on both sides can't make any set below similar enough.

    ``groups`` says which sets are known to belong together; links within a
    group are not looked for, and each link found unites two groups.
    """

    def __init__(self, sets: list[np.ndarray], groups: list, percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.united = {g: g for g in groups}
        self.groups = groups
        self.root = _Branch(np.empty(0, np.int64), 0)
        path, before = [self.root], None
        for number in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()):
            values, shared = sets[number], 0
            if before is not None:
                size = min(len(before), len(values))
                other = np.flatnonzero(before[:size] != values[:size])
                shared = int(other[0]) if len(other) else size
            below = None
            while path[-1].depth > shared:
                below = path.pop()
            if path[-1].depth < shared:
                at = shared - path[-1].depth
                fork = _Branch(below.values[:at], shared)
                fork.branches, below.values = [below], below.values[at:]
                path[-1].branches[-1] = fork
                path.append(fork)
            if len(values) > shared:
                path[-1].branches.append(_Branch(values[shared:], len(values)))
                path.append(path[-1].branches[-1])
            path[-1].ends.append(number)
            before = values
        self._measure()

    def _measure(self) -> None:
        """Note the sizes of the smallest and largest set below each branch."""
        order, waiting = [], [self.root]
        while waiting:
            order.append(waiting.pop())
            waiting += order[-1].branches
        for branch in reversed(order):
            sizes = [branch.depth] if branch.ends else []
            branch.least = min(sizes + [b.least for b in branch.branches], default=0)
            branch.most = max(sizes + [b.most for b in branch.branches], default=0)

    def group_of(self, group):
        """The group that a group has been united with."""
        while self.united.setdefault(group, group) != group:
            self.united[group] = group = self.united[self.united[group]]
        return group

    def _only_group(self, branch: _Branch):
        """The one group that all sets below belong to, if that is known."""
        if branch.group is None:
            found = {self.group_of(self.groups[i]) for i in branch.ends}
            for below in branch.branches:
                if below.group is None or len(found) > 1:
                    return None
                found.add(self.group_of(below.group))
            if len(found) == 1:
                branch.group = found.pop()
        return None if branch.group is None else self.group_of(branch.group)

    def links(self, values: np.ndarray, group, held: np.ndarray) -> list[int]:
        """Numbers of similar sets that link a set with each group it didn't belong to.

        ``held`` is an array of zeros, as long as the values are many.
        """
        held[values] = 1
        found, waiting = [], [(self.root, 0)]
        while waiting:
            branch, common = waiting.pop()
            only = self._only_group(branch)
            if only is not None and only == self.group_of(group):
                continue
            left = len(values)
            if len(branch.values):
                common += int(np.count_nonzero(held[branch.values]))
                left -= int(np.searchsorted(values, branch.values[-1], "right"))
            if branch.ends and self._similar(common, len(values), branch.depth):
                for number in branch.ends:
                    other = self.group_of(self.groups[number])
                    if other != self.group_of(group):
                        found.append(number)
                        self.united[other] = self.group_of(group)
            # Of the sizes below, this one leaves the best chance.
            best = min(max(branch.depth + left, branch.least), branch.most)
            if self._similar(common + min(left, best - branch.depth), len(values), best):
                waiting += [(below, common) for below in branch.branches]
        held[values] = 0
        return found

    def _similar(self, common: int, size: int, other: int) -> bool:
        return (100 + self.percent) * common >= self.percent * (size + other)

"""A bounded cache for values that are costly to compute."""

from __future__ import annotations

from collections.abc import Callable


class RecentCache(dict):
    """``cache[key]`` computes what is missing; keys not used lately are forgotten.

    When ``size`` keys are held, they become the older generation.  A key of
    that generation that is asked for again moves back to the newer one.
    """

    def __init__(self, compute: Callable, size: int, fixed: dict | None = None):
        super().__init__()
        self.compute, self.size, self.fixed, self.older = compute, size, fixed or {}, {}

    def __missing__(self, key):
        value = self.fixed.get(key)
        if value is None:
            value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

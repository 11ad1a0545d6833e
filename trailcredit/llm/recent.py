"""A memory of bounded size for what a Python worker computed before."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Recent:
    """Values by key. When full, it forgets the keys that were not asked for since it was last full."""

    def __init__(self, most: int):
        self.most, self.now, self.before = most, {}, {}

    def look_up(self, keys: Iterable, compute: Callable[[list], Iterable]) -> dict:
        """The value of every key; ``compute`` gives those of new keys, in their order."""
        now, before, found, new = self.now, self.before, {}, []
        for key in set(keys):
            if key in now:
                found[key] = now[key]
            elif key in before:
                found[key] = before[key]
            else:
                new.append(key)
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            found.update(zip(part, compute(part)))
        now.update(found)
        if len(now) > self.most:
            self.before, self.now = now, {}
        return found

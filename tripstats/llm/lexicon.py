"""A minimal acyclic transducer from words to token ids, kept as three flat arrays.

States share suffixes: two states with the same arcs are one. Each arc carries the number
of words that sort before the ones reached through it, so the sum along a word's path is
the word's place in the sorted list, and that place indexes the table of ids. The arrays
can be memory-mapped, and many words are looked up at once, one letter at a time.

- ``arcs``: rows of (state * 256 + byte, next state, number to add), sorted by the first;
- ``finals``: 1 for states that end a word;
- ``offsets`` and ``ids``: the ids of word ``i`` are ``ids[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripstats.llm.shared_files import map_array, write_arrays


@dataclass
class Lexicon:
    arcs: np.ndarray
    finals: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(cls, entries: dict[str, list[int]]) -> Lexicon:
        """Compile words with their ids. The empty word is left out."""
        words = sorted(w.encode() for w in entries if w)
        numbers: dict[tuple, int] = {}   # (is final, arcs) -> state, shared by equal suffixes
        sizes: list[int] = []            # words that can be completed from a state
        # path[i]: the unfinished state after i bytes of the last word: [is final, arcs]
        path: list[list] = [[False, []]]

        def close(depth: int) -> int:
            """Number the states below ``depth``; returns the state of the last closed one."""
            state = -1
            while len(path) > depth:
                final, arcs = path.pop()
                key = (final, tuple(arcs))
                if key not in numbers:
                    numbers[key] = len(sizes)
                    sizes.append(final + sum(sizes[target] for _, target in arcs))
                state = numbers[key]
                if path and len(path) >= depth:
                    path[-1][1].append((last[len(path) - 1], state))
            return state

        last = b""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b),
                          min(len(last), len(word)))
            close(shared + 1)
            path.extend([False, []] for _ in word[shared:])
            path[-1][0] = True
            last = word
        root = close(0)
        arcs, finals = [], np.zeros(len(sizes), "u1")
        for (final, out), state in numbers.items():
            finals[state] = final
            before = int(final)
            for byte, target in out:
                arcs.append((cls._name(state, root) * 256 + byte, cls._name(target, root), before))
                before += sizes[target]
        if root >= 0:
            finals[[0, root]] = finals[[root, 0]]
        table = np.array(sorted(arcs), "<i8").reshape(-1, 3)
        ids = [np.array(entries[w.decode()], "<u4") for w in words]
        offsets = np.cumsum([0, *map(len, ids)]).astype("<i8")
        return cls(table, finals, offsets, np.concatenate([np.empty(0, "<u4"), *ids]))

    @staticmethod
    def _name(state: int, root: int) -> int:
        """States are numbered so that the root is 0."""
        return {root: 0, 0: root}.get(state, state)

    def find(self, words: list[str]) -> np.ndarray:
        """The place of each word in the lexicon, or -1."""
        encoded = [w.encode() for w in words]
        if not encoded or not len(self.arcs):
            return np.full(len(encoded), -1)
        lengths = np.array([*map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), "u1")
        starts = np.cumsum(lengths) - lengths
        keys = self.arcs[:, 0]
        place, state = np.zeros(len(encoded), "i8"), np.zeros(len(encoded), "i8")
        alive = np.flatnonzero(lengths > 0)
        state[lengths == 0] = -1
        step = 0
        while len(alive):
            wanted = state[alive] * 256 + data[starts[alive] + step]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[at] == wanted
            state[alive[~hit]] = -1
            alive, at = alive[hit], at[hit]
            state[alive], place[alive] = self.arcs[at, 1], place[alive] + self.arcs[at, 2]
            step += 1
            alive = alive[lengths[alive] > step]
        return np.where((state >= 0) & (self.finals[state] == 1), place, -1)

    def save(self, uri: str) -> None:
        for name in ("arcs", "finals", "offsets", "ids"):
            write_arrays(f"{uri}.{name}", [getattr(self, name)])

    @classmethod
    def load(cls, uri: str) -> Lexicon:
        """Map a saved lexicon; pages are read as lookups touch them."""
        return cls(map_array(f"{uri}.arcs", "<i8").reshape(-1, 3), map_array(f"{uri}.finals", "u1"),
                   map_array(f"{uri}.offsets", "<i8"), map_array(f"{uri}.ids", "<u4"))

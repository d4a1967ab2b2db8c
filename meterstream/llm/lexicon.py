"""Frequent words and their token ids in a minimal acyclic transducer that lies in a memory-mapped file."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from meterstream.llm.bpe import HashTable, Words

_LETTER_BITS = 21


def compile_lexicon(words: Iterable[str], ids: Iterable[bytes], path: str) -> None:
    """Write the transducer of ``words``, each with its ``ids``, to ``path``.

    States with the same words ahead of them are one state, so common endings
    are stored once. Every transition has as its output the number of words
    that come before all that it leads to; the sum along a word's path is the
    word's place in alphabetical order, where its ids are found.
    """
    entries = sorted(dict(zip(words, ids)).items())
    states: dict[tuple, int] = {}
    ahead: list[int] = []
    keys, values = [], []

    def closed(node: tuple[bool, list]) -> int:
        """The number of the state that equals ``node``, which gets no more words."""
        final, edges = node
        state = states.setdefault((final, tuple(edges)), len(states))
        if state == len(ahead):
            before = int(final)
            for letter, target in edges:
                keys.append(state << _LETTER_BITS | letter)
                values.append(target << 32 | before)
                before += ahead[target]
            ahead.append(before)
        return state

    path_nodes: list[list] = [[False, []]]
    letters: list[int] = []
    for word, _ in [*entries, ("", b"")]:
        own = list(map(ord, word))
        shared = next((k for k, (x, y) in enumerate(zip(letters, own)) if x != y), min(len(letters), len(own)))
        while len(path_nodes) > shared + 1:
            state = closed(tuple(path_nodes.pop()))
            path_nodes[-1][1].append((letters[len(path_nodes) - 1], state))
        path_nodes += [[False, []] for _ in own[shared:]]
        letters = own
        if word:
            path_nodes[-1][0] = True
    root = closed(tuple(path_nodes[0]))
    table = HashTable(np.array(keys, dtype=np.int64), np.array(values, dtype=np.int64))
    final = np.zeros(len(states), dtype=np.int64)
    final[[state for (ends, _), state in states.items() if ends]] = 1
    numbers = [np.frombuffer(own, dtype="<u4").astype(np.int64) for _, own in entries]
    ends = np.cumsum([0, *map(len, numbers)])
    parts = [table.keys, table.values, final, ends, np.concatenate([*numbers, np.zeros(0, dtype=np.int64)])]
    with open(path, "wb") as file:
        np.array([root, *map(len, parts)], dtype=np.int64).tofile(file)
        for part in parts:
            part.astype(np.int64).tofile(file)


class Lexicon:
    """A transducer file, read in place."""

    def __init__(self, path: str):
        file = np.memmap(path, dtype=np.int64, mode="r")
        self.root, *sizes = file[:6].tolist()
        keys, values, self.final, self.ends, self.ids = np.split(file[6:], np.cumsum(sizes)[:-1])
        self.table = HashTable.stored(keys, values)

    def find(self, words: Words) -> list[bytes | None]:
        """The ids of each kind of word, or None where the lexicon lacks it. All words advance by a letter at a time."""
        lengths = words.stops - words.starts
        state = np.full(len(lengths), self.root)
        place = np.zeros(len(lengths), dtype=np.int64)
        going, step = np.arange(len(lengths)), 0
        while len(going):
            letter = words.points[words.starts[going] + step].astype(np.int64)
            moved = self.table.get(state[going] << _LETTER_BITS | letter, -1)
            state[going] = np.where(moved < 0, -1, moved >> 32)
            place[going] += moved & 0xFFFFFFFF
            step += 1
            going = going[(moved >= 0) & (lengths[going] > step)]
        known = np.flatnonzero((state >= 0) & (self.final[state] == 1))
        found: list[bytes | None] = [None] * len(lengths)
        ids = self.ids.astype("<u4").tobytes()
        for k, a, b in zip(known.tolist(), self.ends[place[known]].tolist(), self.ends[place[known] + 1].tolist()):
            found[k] = ids[4 * a : 4 * b]
        return found

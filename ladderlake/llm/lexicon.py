"""A word lexicon as a minimal acyclic transducer.

Words that share a suffix share states. Each transition carries how many words sort before
it at its state, so the sum along a word's path is its rank, and the rank finds the word's
token ids. The automaton is a flat int32 array that a process can memory-map.
"""

from __future__ import annotations

import tempfile

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer of ``entries`` (word -> token ids) as one flat array.

    States are built from the sorted words and registered once their right side is
    complete; an equal state seen before replaces the new one.
    """
    words = sorted(entries)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((byte, target), ...))
    open_path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(open_path) > depth:
            final, edges = open_path.pop()
            state = (final, tuple(edges))
            if state not in register:
                register[state] = len(states)
                states.append(state)
            if open_path:
                edges = open_path[-1][1]
                edges[-1] = (edges[-1][0], register[state])

    last = b""
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b),
                    min(len(last), len(word)))
        close(same + 1)
        for byte in word[same:]:
            open_path[-1][1].append((byte, -1))
            open_path.append([False, []])
        open_path[-1][0] = True
        last = word
    close(0)

    below = np.zeros(len(states), np.int64)  # words accepted from a state
    keys, targets, outputs = [], [], []
    for no, (final, edges) in enumerate(states):  # targets come before their sources
        seen = int(final)
        for byte, target in edges:
            keys.append(no * 256 + byte)
            targets.append(target)
            outputs.append(seen)
            seen += below[target]
        below[no] = seen
    ids = [entries[w] for w in words]
    starts = np.cumsum([0, *map(len, ids)])
    flat = [i for word_ids in ids for i in word_ids]
    sections = [keys, targets, outputs, [s[0] for s in states], starts, flat]
    return np.concatenate([np.array([len(s) for s in sections], np.int32),
                           *[np.asarray(s, np.int32) for s in sections]])


class Lexicon:
    """Looks words up in a compiled lexicon that it maps from a file of its own."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:  # the mapping outlives the name
            file.write(compiled)
            file.flush()
            data = np.memmap(file, np.int32, "r")
        ends = 6 + np.cumsum(data[:6], dtype=np.int64)
        (self.keys, self.targets, self.outputs, self.final, self.starts,
         self.ids) = (data[e - n:e] for e, n in zip(ends, data[:6]))
        self.root = len(self.final) - 1

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Token ids (little-endian uint32) of each word, None where it is not held.

        All words step through the automaton together, one byte at a time.
        """
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.array([len(w) for w in words])
        text = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root, np.int64)
        rank = np.zeros(len(words), np.int64)
        alive = np.arange(len(words))
        for depth in range(int(lengths.max())):
            alive = alive[(state[alive] >= 0)]
            going = alive[lengths[alive] > depth]
            if not len(going):
                break
            key = state[going] * 256 + text[begin[going] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            rank[going] += np.where(hit, self.outputs[at], 0)
            state[going] = np.where(hit, self.targets[at], -1)
        held = (state >= 0) & (self.final[state] == 1)
        ids = np.asarray(self.ids, "<u4")
        return [ids[self.starts[r]:self.starts[r + 1]].tobytes() if ok else None
                for r, ok in zip(rank.tolist(), held.tolist())]

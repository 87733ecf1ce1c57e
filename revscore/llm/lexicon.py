"""A minimal acyclic transducer from words to token ids.

Words that share a suffix share the states of that suffix. The number of
words below each arc gives every word its rank, and the rank finds the
word's ids. All of it lies in one flat file that workers memory-map, so the
Python workers of an executor share one copy.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from revscore.session import work_root


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The transducer of ``entries`` (non-empty words and their ids) as file content."""
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    register: dict[tuple, int] = {}
    below: list[int] = []  # words accepted from each state

    def freeze(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in register:
            register[key] = len(below)
            below.append(state[0] + sum(below[target] for _, target in state[1]))
        return register[key]

    path, last = [[False, []]], b""
    for word in [w for w, _ in words] + [b""]:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b),
                      min(len(word), len(last)))
        while len(path) > shared + 1:
            child = freeze(path.pop())
            path[-1][1].append((last[len(path) - 1], child))
        path.extend([False, []] for _ in word[shared:])
        if word:
            path[-1][0] = True
        last = word
    root = freeze(path[0])

    arcs, final = [], np.zeros(len(below), np.uint32)
    for (accepts, out), state in register.items():
        final[state], rank = accepts, int(accepts)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, rank))
            rank += below[target]
    table = np.array(arcs, np.uint32).reshape(-1, 3)
    table = table[np.argsort(table[:, 0])]
    ends = np.cumsum([0] + [len(ids) for _, ids in words]).astype(np.uint32)
    parts = [np.array([root], np.uint32), final, *table.T, ends,
             np.array([i for _, ids in words for i in ids], np.uint32)]
    return b"".join([np.array([len(p) for p in parts], np.uint32).tobytes(),
                     *(np.ascontiguousarray(p).tobytes() for p in parts)])


class Lexicon:
    """Looks up many words at once in a memory-mapped transducer file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint32, "r")
        bounds = 7 + np.cumsum([0, *data[:7]])
        (self.root, self.final, self.arcs, self.targets, self.ranks, self.ends,
         self.ids) = (data[a:b] for a, b in zip(bounds, bounds[1:]))

    def find(self, words: list[str]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit integers; None for an unknown word."""
        if not len(self.arcs):
            return [None] * len(words)
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw])
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(raw), np.uint8)
        state = np.full(len(words), int(self.root[0]), np.int64)
        rank = np.zeros(len(words), np.int64)
        known = np.zeros(len(words), bool)
        alive, depth = np.arange(len(words)), 0
        while len(alive):
            ended = lengths[alive] == depth
            done = alive[ended]
            known[done] = self.final[state[done]] == 1
            alive = alive[~ended]
            key = state[alive] << 8 | text[starts[alive] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[arc] == key
            alive, arc = alive[found], arc[found]
            state[alive] = self.targets[arc]
            rank[alive] += self.ranks[arc]
            depth += 1
        return [self.ids[self.ends[r]:self.ends[r + 1]].tobytes() if k else None
                for k, r in zip(known, rank)]


def share_file(spark: SparkSession, content: bytes) -> str:
    """Put ``content`` into the shared work folder and hand it to every executor.

    Returns the name under which ``open_shared`` finds the local copy. An
    executor that joins later fetches it too.
    """
    sc, name = spark.sparkContext, f"lexicon-{uuid.uuid4().hex}.bin"
    path = sc._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/{name}")
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(content))
    out.close()
    sc.addFile(path.toString())
    return name


def open_shared(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))

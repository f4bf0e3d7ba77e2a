"""Per-process memory of what was computed for a word."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa


class WordMemory(dict):
    """Maps a word to ``compute(word)``.

    Texts repeat most of their words, so looking one up is far cheaper than
    computing it again.  ``trim`` bounds the memory without changing any
    result: over ``limit`` words, it forgets the later half.  Frequent words
    come first and so stay.
    """

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            for word in list(self)[self.limit // 2:]:
                del self[word]


def hand_back(*memories: WordMemory) -> None:
    """Forget all words and return unused memory, as Spark gives the process
    other work next."""
    for memory in memories:
        memory.clear()
    pa.default_memory_pool().release_unused()

"""Token ids of texts from the ids of their chunks, so that each distinct chunk is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class ChunkIds:
    """Remembers the token ids of chunks in one flat array.

    ``encode`` turns a list of chunks into one id array per chunk.  Once more than
    ``most`` chunks are known, all are forgotten before the next call, which bounds
    the memory without changing any result.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], most: int = 1_500_000):
        self._encode, self._most = encode, most
        self.forget()

    def forget(self) -> None:
        """Free the memory of all chunks; a task calls this at its end, as workers stay alive for later tasks."""
        self._place: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, given as lists of chunks, and where each text's ids start (with the end)."""
        if len(self._place) > self._most:
            self.forget()
        flat = [chunk for text in texts for chunk in text]
        new = list(set(flat).difference(self._place))
        if new:
            ids = self._encode(new)
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._ids = np.concatenate([self._ids, *ids]).astype(np.int32, copy=False)
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(x) for x in ids])])
        code = np.fromiter(map(self._place.__getitem__, flat), np.int64, len(flat))
        sizes = self._ends[code + 1] - self._ends[code]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        out = self._ids[np.arange(ends[-1]) + np.repeat(self._ends[code] - ends[:-1], sizes)]
        return out, ends[np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)]

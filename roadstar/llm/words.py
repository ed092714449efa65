"""Describing each distinct word once per Python worker instead of once per occurrence."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa


class WordTable:
    """Rows of numbers that depend on a word alone, kept from batch to batch.

    ``describe`` turns a list of new words into an array with a row for each. When more than ``limit``
    words are known, the half of them that fewest batches had is forgotten, which bounds the table's
    memory and changes no result.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self.describe, self.limit = describe, limit
        self.index: dict[str, int] = {}
        self.rows: np.ndarray | None = None
        self.batches = np.zeros(0, np.int64)

    def keep(self, places: np.ndarray) -> None:
        """Keep only the rows at ``places``; tables that hold more about each word extend this."""
        self.rows = self.rows[places]

    def _forget(self) -> None:
        kept = np.sort(np.argsort(self.batches, kind="stable")[-(self.limit // 2):]) if self.limit > 1 else np.zeros(0, np.int64)
        words = list(self.index)
        self.index.clear()
        self.index.update((words[place], number) for number, place in enumerate(kept.tolist()))
        self.batches = self.batches[kept] // 2
        self.keep(kept)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the row of every word of ``words`` stands, until the next call; there are no nulls."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) > self.limit:
            self._forget()
        at = np.array([*map(self.index.get, distinct, itertools.repeat(-1))], np.int64)
        unknown = np.flatnonzero(at < 0)
        if len(unknown) or self.rows is None:
            new = [distinct[i] for i in unknown.tolist()]
            made = self.describe(new)
            at[unknown] = numbers = np.arange(len(self.index), len(self.index) + len(new))
            self.index.update(zip(new, numbers.tolist()))
            self.rows = made if self.rows is None else np.concatenate((self.rows, made))
            self.batches = np.concatenate((self.batches, np.zeros(len(new), np.int64)))
        self.batches[at] += 1
        return at[encoded.indices.to_numpy(zero_copy_only=False)]

    def __call__(self, words: pa.Array) -> np.ndarray:
        """The row of every word of ``words``, which has no nulls."""
        at = self.places(words)
        return self.rows[at]


def positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


_kept: dict[Hashable, WordTable] = {}


def kept_table(key: Hashable, make: Callable[[], WordTable]) -> WordTable:
    """The table of ``key`` that an earlier task of this Python worker has left, or a new one.

    A worker keeps one table: a stage that needs another frees the memory of the last.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make()
    return _kept[key]

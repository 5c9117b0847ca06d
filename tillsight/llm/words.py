"""Turning the words of a text into numbers, fast enough for every text of a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

CACHED_WORDS = 500_000


class WordNumbers(dict):
    """Numbers that a function gives to words, each computed once.  Forgets everything when full."""

    def __init__(self, number: Callable[[str], int], most: int = CACHED_WORDS):
        super().__init__()
        self.number, self.most = number, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = self.number(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The numbers of all words of a text, split at white space."""
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

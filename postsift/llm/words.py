"""Words of a text looked up in a table that grows as new words are met."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: Letters in a row, long runs in parts of 40.
WORD = re.compile(r"[^\W\d_]{1,40}")
#: Characters of a text that are split at a time.
TEXT_PART = 1 << 20


def word_lists(text: str) -> Iterator[list[str]]:
    """The lower-case words of a text, in lists that stay small for very long texts."""
    for start in range(0, len(text), TEXT_PART):
        yield WORD.findall(text[start : start + TEXT_PART].lower())


class WordTable(dict):
    """Remembers ``of(word)`` for the words met so far, at most about ``most``."""

    def __init__(self, of: Callable[[str], tuple[int, ...]], most: int = 200_000):
        super().__init__()
        self.of, self.most = of, most

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self[word] = self.of(word)
        return found

    def look_up(self, words: list[str]) -> list[tuple[int, ...]]:
        if len(self) > self.most:
            self.clear()
        return list(map(self.__getitem__, words))

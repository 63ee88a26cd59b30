"""Work done once per distinct word instead of once per occurrence."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

_GAP_BEFORE_SPACE = re.compile(r"\s ")
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


def spaced_words(text: str) -> list[str]:
    """Cut a text at each space that follows a character other than white space.

    The space itself is left out, so every word but the first stands for
    ``" " + word``. Further spaces of a run stay at the front of the next word.
    """
    if _GAP_BEFORE_SPACE.search(text) or text.startswith(" "):
        return _SPACE_AFTER_WORD.split(text)
    return text.split(" ")


class WordTable(dict):
    """Values of a function by word, computed for words not met before.

    ``compute`` gets a list of words and gives their values in order. The table belongs to
    one Python worker. It is emptied once its words hold more than ``most_chars``
    characters, so its memory doesn't grow with the input.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most_chars: int = 6_000_000):
        super().__init__()
        self._compute = compute
        self._most_chars = most_chars
        self._chars = 0

    def __missing__(self, word: str):
        (value,) = self._compute([word])
        self[word] = value
        self._chars += len(word)
        return value

    def learn(self, words: Iterable[str]) -> None:
        """Compute what is missing for many words at once, where that costs less than word by word."""
        if new := list(set(words).difference(self)):
            self.update(zip(new, self._compute(new), strict=True))
            self._chars += sum(map(len, new))

    def values_of(self, words: list[str]) -> list:
        """The value of each word, in order."""
        found = list(map(self.__getitem__, words))
        if self._chars > self._most_chars:
            self.clear()
            self._chars = 0
        return found


def text_blocks(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Group texts in lists of about ``chars`` characters; a longer text comes alone or last."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block

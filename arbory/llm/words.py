"""Encode texts word by word, so that each distinct word is worked on once.

Tokenizers split a text before they merge, and none of those used here joins what stands
before a single blank with what follows it. A text's tokens are therefore those of its words.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator
from typing import Any

#: White space that can't be cut at every blank: blanks at the ends or in a row, or any kind but blank and line feed.
UNEVEN = re.compile(r"\A | \Z|  |[^\S \n]")
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of text that are split at once.
CHARS_AT_ONCE = 1 << 21


def words_of(text: str) -> list[str]:
    """The words of a text, without the single blanks between them; what is between other white space stays whole."""
    return CUT.split(text) if UNEVEN.search(text) else text.split(" ")


def portions(texts: list[str | None], most_chars: int = CHARS_AT_ONCE) -> Iterator[tuple[int, list[str]]]:
    """A few texts at a time, each time with the place of the first; a null text is an empty one."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most_chars:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


class WordMemory:
    """Remembers what ``learn`` finds for each word of a list. When it would hold more than ``most_chars``, it
    forgets all words but those of the present texts."""

    def __init__(self, learn: Callable[[list[str]], list[Any]], split: Callable[[str], list[str]] = words_of, most_chars: int = 6_000_000):
        self.learn, self.split, self.most_chars = learn, split, most_chars
        self.known: dict[str, Any] = {}
        self.chars = 0

    def found(self, texts: list[str]) -> Iterator[list[Any]]:
        """For each text, what was found for its words."""
        split = [self.split(t) for t in texts]
        words = set().union(*split)
        new = [w for w in words if w not in self.known]
        size = sum(map(len, new))
        if self.chars + size > self.most_chars:
            self.known = {w: self.known[w] for w in words if w in self.known}
            self.chars = sum(map(len, self.known))
        # What is learned holds no cycles, and looking for them would take longer than learning.
        gc.disable()
        try:
            self.known.update(zip(new, self.learn(new), strict=True))
        finally:
            gc.enable()
        self.chars += size
        for one in split:
            yield list(map(self.known.__getitem__, one))

"""Cutting text into stretches that a tokenizer treats independently, and remembering their results.

Tokens never run from a visible character into the white space after it, so
a text can be cut there and each stretch handled on its own.  Stretches
repeat a lot, so most of a text is then a dictionary lookup.
"""

from __future__ import annotations

import re
from itertools import filterfalse
from typing import Callable, Iterable

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

# White space with the visible characters after it, or white space at the end of a text.
STRETCH = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# A run of visible characters, and the control characters that only str.split() takes for white space.
_WORD = re.compile(f"[^{WHITE_SPACE}]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def words(text: str) -> list[str]:
    """The runs of visible characters in ``text``."""
    return _WORD.findall(text) if _SEPARATORS.search(text) else text.split()


# The same white space, each character before a space.
_BEFORE_SPACE = [chr(c) + " " for c in range(0x3001) if re.match(f"[{WHITE_SPACE}]", chr(c))]
_ASCII_BEFORE_SPACE = [pair for pair in _BEFORE_SPACE if pair.isascii()]


class Remembered(dict):
    """Results of ``work`` by stretch, in bounded memory.

    When ``entries`` are held, they become the older half and a new half is
    begun; what is used again moves over, the rest goes when that one is full.
    """

    def __init__(self, work: Callable[[str], object], entries: int = 350_000, longest: int = 80):
        super().__init__()
        self.work, self.entries, self.longest = work, entries, longest
        self.older: dict = {}

    def __missing__(self, stretch: str):
        found = self.older.get(stretch)
        if found is None:
            found = self.work(stretch)
        self.remember(stretch, found)
        return found

    def remember(self, stretch: str, found: object) -> None:
        if len(stretch) <= self.longest:
            if len(self) >= self.entries:
                self.older = dict(self)
                self.clear()
            self[stretch] = found

    def new(self, stretches: Iterable[str]) -> set[str]:
        """Those of ``stretches`` whose result isn't held."""
        return {s for s in filterfalse(self.__contains__, stretches) if s not in self.older}


class TextMap:
    """Joins what ``work`` returns for the stretches of a text, each distinct stretch worked out once while remembered."""

    def __init__(self, work: Callable[[str], bytes]):
        self.known = Remembered(work)
        self.after_space = Remembered(lambda rest: work(" " + rest))

    def __call__(self, text: str) -> Iterable[bytes]:
        """Results in the order of the text.

        Where every space follows a visible character, the text is cut at its
        spaces, which is the same and faster.
        """
        if any(pair in text for pair in (_ASCII_BEFORE_SPACE if text.isascii() else _BEFORE_SPACE)):
            return map(self.known.__getitem__, STRETCH.findall(text))
        first, *rest = text.split(" ")
        return [self.known[first], *map(self.after_space.__getitem__, rest)]

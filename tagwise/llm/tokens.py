"""What byte-level tokenizers have in common: how they cut texts and spell bytes."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import regex
from pyspark.sql import SparkSession

#: How byte-level tokenizers cut a text before merging: contractions, words, numbers, marks, white space.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that starts a new piece, whatever comes after it.
_FIRST_SPACE = re.compile(r"(?<=\S) ")
#: All Unicode versions agree on the letters before this one.
_NEWER = "\u0250"
_MARKS = frozenset(".,:;!?")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def tokenizer_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Send a small file of the driver along with the job; the result gives a task its local copy."""
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def local() -> str:
        from pyspark import SparkFiles

        return SparkFiles.get(name)

    return local


def _letters(text: str) -> bool:
    """Whether ``text`` is one or more letters that all Unicode versions know."""
    return text.isalpha() and (text.isascii() or max(text) < _NEWER)


class Remembered(dict):
    """Results of a function by argument, made when first asked for; those of long arguments are not kept."""

    def __init__(self, make: Callable[[str], bytes], longest: int = 200):
        super().__init__()
        self._make, self._longest, self._before = make, longest, {}

    def __missing__(self, key: str) -> bytes:
        made = self._before.get(key)
        if made is None:
            made = self._make(key)
        if len(key) <= self._longest:
            self[key] = made
        return made

    def forget(self) -> None:
        """Drop the results that nobody has asked for since the last call."""
        self._before = dict(self)
        self.clear()


class LooseSpace(Exception):
    """A space follows other white space, so no piece needs to start there."""


class WordwiseEncoder:
    """Encodes texts word by word with a bounded memory of the words seen.

    A space after anything but white space always starts a new piece, so each
    word is encoded once with its space. ``word`` encodes one piece that no
    token may cross; ``special`` finds texts that hold special tokens, and
    ``whole`` encodes those.
    """

    def __init__(self, word: Callable[[str], bytes], whole: Callable[[str], bytes], special: regex.Pattern | None, most: int = 800_000):
        self._whole, self._special, self._most = whole, special, most
        self._pretokens = Remembered(self._pretoken)
        self._pieces, self._word = Remembered(self._piece), word

    def _pretoken(self, text: str) -> bytes:
        """Ids of a piece that no token may cross; letters after a space are remembered as a word."""
        return self._pieces[text[1:]] if text[0] == " " and _letters(text[1:]) else self._word(text)

    def _piece(self, text: str) -> bytes:
        """Ids of what stands between two spaces, with the first of them."""
        # Letters after a space need no cutting, and a mark at their end is a piece of its own.
        if _letters(text):
            return self._word(" " + text)
        if text[-1:] in _MARKS and _letters(text[:-1]):
            return self._pieces[text[:-1]] + self._pretokens[text[-1]]
        if not text or text[-1].isspace():
            raise LooseSpace
        return self.plain(" " + text)

    def plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        return b"".join(map(self._pretokens.__getitem__, PRETOKEN.findall(text)))

    def _joined(self, pieces: list[str]) -> bytes:
        """Ids of pieces with a space between them; only the last may end with white space."""
        first, *rest = pieces
        if not rest:
            return self.plain(first)
        if first[-1:].isspace():
            raise LooseSpace
        last = rest.pop()
        return b"".join([self.plain(first), *map(self._pieces.__getitem__, rest), self.plain(" " + last)])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        for known in (self._pieces, self._pretokens):
            # Common words survive, so that they are not all encoded again.
            if len(known) > self._most // 2:
                known.forget()
        if self._special and self._special.search(text):
            return self._whole(text)
        if len(text) > 2_000_000:
            return self.plain(text)
        try:
            return self._joined(text.split(" "))
        except LooseSpace:
            return self._joined(_FIRST_SPACE.split(text))


def special_pattern(strings) -> regex.Pattern | None:
    """A pattern that finds any of ``strings``, the longest first."""
    return regex.compile("(" + "|".join(map(regex.escape, sorted(strings, key=len, reverse=True))) + ")") if strings else None

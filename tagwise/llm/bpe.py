"""Byte-pair encoding and decoding as a streaming transducer.

The encoder reads bytes and emits a token as soon as no later byte can change
it. Two facts make that possible:

* For every prefix of the input, the last token of its encoding is one of the
  prefix's suffixes, and it is the only one that can stand after the encoding
  of what comes before. So one token for each byte describes all encodings.
* No token is longer than ``lookahead + 1`` bytes, so whatever follows, the
  next token starts within the last ``lookahead`` bytes. Tokens on which all
  encodings that end there agree are final.

What comes next depends only on the tokens that the last bytes may start and
on the token before each. The encoder remembers these states and where each
byte leads, so that most bytes cost one lookup.

Memory stays constant however long the input is. Decoding runs the other way:
token bytes go through an incremental UTF-8 reader that holds back an
unfinished character and puts U+FFFD for bytes that are no text.
"""

from __future__ import annotations

import codecs
import json
import struct
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import accumulate
from operator import getitem

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tagwise.llm.common import bounded, free_name
from tagwise.llm.tokens import WordwiseEncoder, byte_letters, special_pattern, tokenizer_file


#: At most so many states of the encoder are remembered.
STATES = 150_000


class State(dict):
    """All that the tokens to come can depend on, after some bytes of input.

    ``starts`` has two numbers for each stretch at the end of the input that
    some token starts with: its place in the tree of token bytes, and the token
    before it.
    ``token`` is the last token if the input ends here, and ``size`` its
    length in bytes. As a dictionary, a state leads from the next byte to the
    next state, which is worked out when first asked for.
    """

    __slots__ = ("table", "starts", "token", "size")

    def __init__(self, table: MergeTable, starts: tuple, token: int | None, size: int):
        super().__init__()
        self.table, self.starts, self.token, self.size = table, starts, token, size

    def __missing__(self, byte: int) -> State:
        state = self[byte] = self.table.after(self.starts, byte)
        return state


class MergeTable:
    """A byte-level merge list, ready for streaming."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            definition = json.load(f)
        letters, model = byte_letters(), definition["model"]
        spell = lambda token: bytes(letters[c] for c in token)
        self.specials = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.ids = {spell(t): i for t, i in model["vocab"].items() if t not in self.specials}
        self.spelled = {i: b for b, i in self.ids.items()} | {i: s.encode() for s, i in self.specials.items()}
        #: Rank of the merge of two tokens, and the two parts and rank of each merged token.
        self.rank, self.parts = {}, {}
        for r, merge in enumerate(model["merges"]):
            left, right = (spell(x) for x in (merge if isinstance(merge, list) else merge.split(" ")))
            pair = (self.ids[left], self.ids[right])
            self.rank[pair] = r
            self.parts.setdefault(self.ids[left + right], (*pair, r))
        self.lookahead = max(map(len, self.ids)) - 1
        self.stand_together = lru_cache(50_000)(self._stand_together)
        #: The tree of token bytes: place and byte lead to the next place; the root is 0.
        self._next: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token, i in self.ids.items():
            place = 0
            for byte in token:
                place = self._next.setdefault(place << 8 | byte, len(self._next) + 1)
            self._token_at[place] = i
        self._inner = {step >> 8 for step in self._next}
        self._states: dict[tuple, State] = {}
        self.start = State(self, (0, None), None, 0)

    def after(self, starts: tuple, byte: int) -> State:
        """The state that ``byte`` leads to; inputs that can only go on alike share it."""
        longer, last, pairs = [], None, iter(starts)
        for place, before in zip(pairs, pairs):
            place = self._next.get(place << 8 | byte)
            if place is None:
                continue
            if place in self._inner:
                longer += place, before
            token = self._token_at.get(place)
            if last is None and token is not None and (before is None or self.stand_together(before, token)):
                last = token
        if last is None:
            raise ValueError(f"no token ends with byte {byte}")
        key = (*longer, 0, last)
        state = self._states.get(key)
        if state is None:
            if len(self._states) >= STATES:
                # States lead to each other in circles, so they are taken apart.
                for old in (self.start, *self._states.values()):
                    old.clear()
                self._states.clear()
            state = self._states[key] = State(self, key, last, len(self.spelled[last]))
        return state

    def _stand_together(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        The merges that built them are undone from the latest to the earliest.
        If the pieces that then meet could have merged before the one just
        undone, they would have.
        """
        undone, from_right = len(self.rank), False
        while True:
            r = self.rank.get((left, right))
            if r is not None and (r < undone or from_right and r == undone):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[2] > b[2]:
                left, undone, from_right = a[1], a[2], False
            else:
                right, undone, from_right = b[0], b[2], True


def tokens_up_to(end: int, states: list[State]) -> list[int]:
    """The tokens before ``end``, found from there backwards; ``states`` are those before the first byte and after each."""
    out = []
    while end:
        state = states[end]
        out.append(state.token)
        end -= state.size
    out.reverse()
    return out


class Transducer:
    """Encodes one stretch of bytes that no token may cross; feed it piece by piece."""

    def __init__(self, table: MergeTable):
        #: The state at the end of the last final token, and after each later byte.
        self._held, self._lookahead = [table.start], table.lookahead

    def feed(self, data: bytes) -> list[int]:
        """Take more bytes; return the tokens that are now final."""
        out, step = [], 4 * (self._lookahead + 1)
        for at in range(0, len(data), step):
            self._held += accumulate(data[at : at + step], getitem, initial=self._held.pop())
            if len(self._held) > step:
                out += self._settled()
        return out

    def finish(self) -> list[int]:
        """The remaining tokens."""
        return tokens_up_to(len(self._held) - 1, self._held)

    def _settled(self) -> list[int]:
        """Emit and forget the tokens that every possible continuation shares."""
        n = len(self._held) - 1
        open_ends = set(range(n - self._lookahead, n + 1))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(latest - self._held[latest].size)
        cut = open_ends.pop()
        if cut <= 0:
            return []
        out = tokens_up_to(cut, self._held)
        self._held = self._held[cut:]
        return out


def transducing_encoder(table: MergeTable) -> WordwiseEncoder:
    """Encoder that runs the transducer on every word it has not seen lately."""

    def word(text: str) -> bytes:
        data = text.encode()
        if len(data) > 4 * table.lookahead:
            machine = Transducer(table)
            ids = machine.feed(data) + machine.finish()
        else:
            ids = tokens_up_to(len(data), [*accumulate(data, getitem, initial=table.start)])
        return struct.pack(f"<{len(ids)}I", *ids)

    special = special_pattern(table.specials)

    def whole(text: str) -> bytes:
        parts = special.split(text)
        return b"".join(np.array([table.specials[p]], dtype="<u4").tobytes() if p in table.specials else encoder.plain(p) for p in parts)

    encoder = WordwiseEncoder(word, whole, special, most=100_000)
    return encoder


class Decoder:
    """Token ids to text, in pieces of bounded size."""

    def __init__(self, table: MergeTable):
        self._spelled = table.spelled

    def pieces(self, ids: np.ndarray, size: int = 65_536) -> Iterator[str]:
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        spell = lambda i: self._spelled.get(i, b"")
        for at in range(0, len(ids), size):
            part = ids[at : at + size].tolist()
            try:
                data = b"".join(map(self._spelled.__getitem__, part))
            except KeyError:
                data = b"".join(map(spell, part))
            yield reader.decode(data)
        yield reader.decode(b"", True)

    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids; ids without a token give nothing."""
        return "".join(self.pieces(np.frombuffer(ids, "<u4")))


def _mapped(df: DataFrame, source: str, target: str, kind: str, convert) -> DataFrame:
    """``df`` with a column that ``convert()``'s function makes of ``source``, in Arrow batches."""
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, empty = convert(), b"" if kind == "string" else ""
        for whole in batches:
            for batch in bounded(whole, source, 1024):
                made = pa.array([function(x or empty) for x in batch.column(source).to_pylist()], arrow)
                yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, target])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(target, {"binary": BinaryType(), "string": StringType()}[kind])]))


@cache
def _table(path: str) -> MergeTable:
    """The merge list, read once in each Python worker."""
    return MergeTable(path)


@cache
def _encoder(path: str) -> WordwiseEncoder:
    """A Python worker keeps its encoder, and the words it knows, from task to task."""
    return transducing_encoder(_table(path))


def encode(df: DataFrame, tokenizer: str, text_column: str = "text", target: str = "ids") -> DataFrame:
    """Add the token ids of each text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Strings of special tokens in a text
    become those tokens. All other columns stay; a column named like
    ``target`` stays too, and the new one gets underscores at its end.
    """
    local = tokenizer_file(df.sparkSession, tokenizer)
    return _mapped(df, text_column, free_name(df, target)[0], "binary", lambda: _encoder(local()).encode)


def decode(df: DataFrame, tokenizer: str, ids_column: str = "ids", target: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids, special tokens included; null ids give an empty text."""
    local = tokenizer_file(df.sparkSession, tokenizer)

    def convert():
        return Decoder(_table(local())).decode

    return _mapped(df, ids_column, free_name(df, target)[0], "string", convert)

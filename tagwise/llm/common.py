"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.session import work_dir

#: ASCII white space, which separates words.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: A null id sorts before all others.
NO_ID = -(2**63)

#: Hashes that a task compares among its own documents before it sends them on.
TOGETHER = 1_000_000

#: Bits that ``maybe_among`` has for its hashes, as a power of two: 2 MB for every task.
MARKS = 24

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 19


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then restart from these files after the loss of an executor,
    and Spark knows the table's true size when it picks a join.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_key(column: str) -> Column:
    """``column`` as a long that is never null."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def free_name(df: DataFrame, *wanted: str) -> list[str]:
    """Names for helper columns that no column of ``df`` bears, in any letter case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def maybe_among(df: DataFrame, column: str, hashes: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: true for every row whose hash in ``column`` is in the only column of ``hashes``, and for few others.

    Each hash marks one of a fixed number of bits, which every task gets. Rows
    without a mark need no join, so their long texts need not be shuffled.
    """
    slot, bits = free_name(df, "slot", "bits")
    place = lambda c: F.shiftright(F.col(c).bitwiseAND((1 << MARKS) - 1), 6)
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.col(c).bitwiseAND(63).cast("int"))
    (h,) = hashes.columns
    marks = hashes.groupBy(place(h).alias(slot)).agg(F.bit_or(bit(h)).alias(bits))
    marked = df.withColumn(slot, place(column)).join(F.broadcast(marks), slot, "left")
    return marked.select(*df.columns, F.coalesce(F.col(bits).bitwiseAND(bit(column)) != 0, F.lit(False)).alias(name))


def bounded(batch: pa.RecordBatch, column: str, rows: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no part has more than ``rows`` rows, or over ``size`` bytes in ``column`` unless it is one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
        end = min(max(full, at + 1), at + rows)
        yield batch.slice(at, end - at)
        at = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes every word of a text with array operations, in segments of bounded size."""

    def __init__(self):
        self._letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self._blank = np.zeros(256, dtype=bool)
        self._blank[list(BLANKS)] = True
        self._grow(_SEGMENT + 1)

    def _grow(self, n: int) -> None:
        self._up = _powers(_BASE, n)
        self._down = _powers(pow(_BASE, -1, 1 << 64), n)

    def _segment(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(data) >= len(self._up):
            self._grow(len(data) + 1)
        edge = np.diff(np.concatenate(([True], self._blank[data], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._letters[data] * self._up[: len(data)], out=sums[1:])
        return starts, ends, mixed((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of each word of ``data`` (UTF-8)."""
        parts, at = [], 0
        while at < len(data):
            end = len(data)
            if end - at > _SEGMENT:
                # A segment ends at a blank, so that no word is cut.
                back = max(data.rfind(bytes([b]), at + 1, at + _SEGMENT) for b in BLANKS)
                if back < 0:
                    ahead = [x for b in BLANKS if (x := data.find(bytes([b]), at + _SEGMENT)) >= 0]
                    back = min(ahead, default=end)
                end = back
            starts, ends, hashes = self._segment(np.frombuffer(data, np.uint8, end - at, at))
            parts.append((starts + at, ends + at, hashes))
            at = end
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*parts))


def window_hashes(words: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by their starts.

    Runs of 1, 2, 4, ... words are joined, so the work grows with the
    logarithm of the length.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, run, size = np.zeros(n, np.uint64), 0, words, 1
    while True:
        if length & size:
            total = total * np.uint64(pow(base, size, 1 << 64)) + run[done : done + n]
            done += size
        if done == length:
            return mixed(total)
        run = run[:-size] * np.uint64(pow(base, size, 1 << 64)) + run[size:]
        size *= 2


def combined(keys: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows (k, h, s) for the hashes of some documents, ready to be compared with all others.

    Of the documents that share a hash, only the first (s = 1) still has to
    ask whether another one comes before it. For the others (s = 2) that is
    settled, so they bear ``h ^ k`` and go anywhere. A hash that all
    documents have therefore doesn't gather them in one task.
    """
    order = np.lexsort((keys, hashes))
    keys, hashes = keys[order], hashes[order]
    start = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    run = np.cumsum(start) - 1
    later = keys > keys[start][run]
    state = np.where(later, 2, np.bincount(run, later)[run] > 0).astype(np.int8)
    once = start | (keys != np.roll(keys, 1))
    sent = np.where(later, hashes ^ keys, hashes)
    return pa.RecordBatch.from_arrays([pa.array(x[once]) for x in (keys, sent, state)], ["k", "h", "s"])


def shared_hashes(rows: DataFrame, later: bool = False) -> DataFrame:
    """Rows (k, h) of the hashes that another document has too; with ``later``, that one with a smaller ``k`` has.

    Takes rows as ``combined`` makes them, and shuffles them once.
    """
    same = Window.partitionBy("h")
    ends = rows.withColumns({"first": F.min("k").over(same), "last": F.max("k").over(same)})
    return ends.filter("s = 2 OR k > first" if later else "s > 0 OR first < last").select("k", F.expr("IF(s = 2, h ^ k, h)").alias("h"))

"""Removal of word passages that occur in an earlier document.

Passages are found level by level. Windows of half the wanted length are
looked up first; only where such a window occurs in two documents is a window
of twice that length looked up, and so on up to the wanted length. Since a
repeated passage repeats in all its parts, no passage is missed.

The first level also keeps few windows: of the short windows inside each long
one, the one with the smallest hash stands for it. Equal long windows choose
the same, so this loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.common import NO_ID, TOGETHER, WordHasher, bounded, combined, free_name, id_key, shared_hashes, window_hashes


def _anchors(words: np.ndarray, short: int, long: int) -> np.ndarray:
    """For each window of ``long`` words, the smallest hash of a window of ``short`` words inside it."""
    hashes = window_hashes(words, short)
    inside = long - short + 1
    if len(hashes) < inside:
        return hashes[:0]
    lowest, size = hashes, 1
    while size * 2 <= inside:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), size * 2
    rest = inside - size
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    among = np.sort(among)
    at = np.searchsorted(among, values)
    at[at == len(among)] = 0
    return among[at] == values if len(among) else np.zeros(len(values), bool)


def _hash_rows(docs: DataFrame, hashes) -> DataFrame:
    """Rows (k, h, s) as ``combined`` makes them of the distinct hashes that ``hashes(words, found)`` gives for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys, found, held = WordHasher(), [], [], 0
        for batch in batches:
            has = "found" in batch.schema.names
            for i, text in enumerate(batch.column("text")):
                words = hasher.words((text.as_py() or "").encode())[2]
                out = np.unique(hashes(words, batch.column("found")[i].values.to_numpy().view(np.uint64) if has else None))
                keys.append(np.full(len(out), batch.column("k")[i].as_py(), np.int64))
                found.append(out.view(np.int64))
                held += len(out)
                if held > TOGETHER:
                    yield combined(np.concatenate(keys), np.concatenate(found))
                    keys, found, held = [], [], 0
        if held:
            yield combined(np.concatenate(keys), np.concatenate(found))

    return docs.mapInArrow(run, "k long, h long, s byte")


def _shared(rows: DataFrame, later: bool = False) -> DataFrame:
    """For each document, the list ``found`` of its hashes that others have too; with ``later``, that one before it has."""
    return shared_hashes(rows, later).groupBy("k").agg(F.collect_list("h").alias("found"))


def levels(length: int, shortest: int = 5) -> list[int]:
    """Window lengths from about ``shortest`` words on, each at most twice the one before."""
    out = [length]
    while (half := (out[0] + 1) // 2) >= shortest:
        out.insert(0, half)
    return out


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 13) -> DataFrame:
    """Drop every word inside a window of ``length`` words that also starts in a document with a smaller id.

    The text becomes the kept words joined by one space; ``n_words`` and
    ``n_removed`` count words before and removed. Windows are judged on the
    input. Words lie between ASCII white space. A null text has no words, a
    null id is smaller than all others, and rows with the same id do not
    remove words from each other. Windows are compared by 64-bit hashes.
    """
    texts = docs.select(id_key(id_column).alias("k"), F.col(text_column).cast("string").alias("text"))
    steps = levels(length)

    def first_level(words, _):
        return _anchors(words, steps[0], length)

    if len(steps) == 1:
        rows = _hash_rows(texts, lambda words, _: window_hashes(words, length))
        return _without(docs, _shared(rows, later=True), id_column, text_column, length)
    found = _shared(_hash_rows(texts, first_level))
    for i, size in enumerate(steps[1:], 1):

        def longer(words, known, below=steps[i - 1], size=size, start=i == 1):
            """Windows of this level whose parts at the level below are known."""
            if start:
                return _covered_anchors(words, known, below, size, length)
            lower = _member(window_hashes(words, below), known)
            hashes = window_hashes(words, size)
            return hashes[lower[: len(hashes)] & lower[size - below : size - below + len(hashes)]]

        found = _shared(_hash_rows(texts.join(found, "k").select("k", "text", "found"), longer), later=size == length)
    return _without(docs, found, id_column, text_column, length)


def _covered_anchors(words: np.ndarray, known: np.ndarray, short: int, size: int, length: int) -> np.ndarray:
    """Windows of ``size`` words inside a window of ``length`` words whose smallest short window repeats."""
    repeated = np.flatnonzero(_member(_anchors(words, short, length), known))
    if not len(repeated):
        return words[:0]
    starts = np.unique((repeated[:, None] + np.arange(length - size + 1)).ravel())
    return window_hashes(words, size)[starts]


def _without(docs: DataFrame, found: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    k, hashes, n_words, n_removed = free_name(docs, "k", "found", "n_words", "n_removed")
    # The id travels as the key alone, so the texts are shuffled once for all levels if nothing else comes along.
    others = [c for c in docs.columns if c not in (id_column, text_column)]
    keyed = docs.select(id_key(id_column).alias(k), F.col(text_column).cast("string").alias(text_column), *others)
    joined = keyed.join(found.withColumnsRenamed({"k": k, "found": hashes}), k, "left")
    joined = joined.withColumn(id_column, F.when(F.col(k) != NO_ID, F.col(k)).cast(docs.schema[id_column].dataType)).drop(k)
    schema = docs.withColumn(text_column, F.col(text_column).cast("string")).schema.add(n_words, "long").add(n_removed, "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for batch in bounded(whole, text_column, 1024):
                rows = [_kept(hasher, (t or "").encode(), f) for t, f in zip(batch.column(text_column).to_pylist(), batch.column(hashes))]
                texts, totals, lost = zip(*rows)
                new = {text_column: pa.array(texts, pa.string()), n_words: pa.array(totals, pa.int64()), n_removed: pa.array(lost, pa.int64())}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

    def _kept(hasher: WordHasher, data: bytes, found: pa.ListScalar) -> tuple[str, int, int]:
        starts, ends, words = hasher.words(data)
        if not found.is_valid:
            return b" ".join(data.split()).decode(), len(words), 0
        hit = _member(window_hashes(words, length), found.values.to_numpy().view(np.uint64)).astype(np.int32)
        edges = np.zeros(len(words) + 1, np.int32)
        edges[: len(hit)] += hit
        edges[length : length + len(hit)] -= hit
        keep = np.cumsum(edges[:-1]) == 0
        return b" ".join([w for w, ok in zip(data.split(), keep.tolist()) if ok]).decode(), len(words), int((~keep).sum())

    return joined.mapInArrow(cut, schema)

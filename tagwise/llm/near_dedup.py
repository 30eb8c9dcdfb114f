"""Groups of near-duplicate documents by weighted MinHash with hashed darts.

A document is a weighted set: its runs of five words, weighted by how often
each occurs. Darts fall on every unit of weight at fixed pseudo-random times;
each dart also names one coordinate of the signature, and the earliest dart
at a coordinate is kept. Two documents agree at a coordinate with a
probability equal to their weighted Jaccard similarity. Only the earliest
darts matter, so a long document looks at each of its words once.

Bands of coordinates bring similar documents together. Members of a band are
first compared with one centre, and the exact similarity decides. Runs of two
and three bands, which only closer relatives share, have centres of their own.
Linked documents form a group.

Where members of a band are still in different groups, a second search finds
every link between them that the centres missed. Two similar documents have
most of their word runs in common, so they also share one of their rarest;
only documents that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.common import NO_ID, TOGETHER, WordHasher, bounded, combined, free_name, id_key, maybe_among, mixed, shared_hashes, stored, window_hashes

#: With these, two documents of similarity 0.8 meet in at least one band with probability 0.9999.
BANDS, ROWS = 24, 5
#: Longest run of bands with a centre of its own.
RUNS = 3
WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A power of two that is at least ``BANDS``.
_PLACES = 32


def units(words: np.ndarray, run: int = WORDS) -> np.ndarray:
    """One sorted hash for each run of words and each repetition of it; a shorter text is one run."""
    if not len(words):
        return words
    hashes = np.sort(window_hashes(words, min(run, len(words))))
    first = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    starts = np.flatnonzero(first)
    repetition = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    return np.sort(mixed(hashes + repetition.astype(np.uint64) * _STEP))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Earliest dart per coordinate for each set of units; sets must not be empty."""
    out = np.zeros((len(sets), size), np.uint64)
    todo, extra = np.arange(len(sets)), 4.0
    while len(todo):
        counts = np.array([len(sets[i]) for i in todo])
        # So long that a coordinate rarely stays without a dart.
        until = np.repeat(size * (np.log(size) + extra) / counts, counts)
        unit, row = np.concatenate([sets[i] for i in todo]), np.repeat(np.arange(len(todo)), counts)
        time, best, kept = np.zeros(len(unit)), np.full(len(todo) * size, np.inf), np.zeros(len(todo) * size, np.uint64)
        while len(unit):
            unit = mixed(unit + _STEP)
            time = time - np.log(((unit >> np.uint64(11)).astype(np.float64) + 1) / 2**53)
            flying = time < until
            unit, row, time, until = unit[flying], row[flying], time[flying], until[flying]
            dart = mixed(unit ^ _STEP)
            at = row * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, at, time)
            won = time == best[at]
            kept[at[won]] = dart[won]
        full = np.isfinite(best.reshape(-1, size)).all(axis=1)
        out[todo[full]] = kept.reshape(-1, size)[full]
        todo, extra = todo[~full], extra * 2
    return out


def shared_bands(docs: DataFrame) -> DataFrame:
    """Rows (t, b): for each text hash, each once, the keys of its bands that other texts have too.

    The lowest bits of a key say which band it is of. A task computes the keys
    of a repeated text once. Texts without words have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen, texts, found = WordHasher(), set(), [], []
        for whole in batches:
            for batch in bounded(whole, "text", 512):
                new = {}
                for t, text in zip(batch.column("t").to_pylist(), batch.column("text")):
                    if t not in seen:
                        seen.add(t)
                        new[t] = units(hasher.words((text.as_py() or "").encode())[2])
                new = {t: s for t, s in new.items() if len(s)}
                if not new:
                    continue
                darts = signatures(list(new.values()), BANDS * ROWS).reshape(-1, BANDS, ROWS)
                place = np.arange(BANDS, dtype=np.uint64)
                keys = reduce(lambda h, r: mixed(h * _STEP + darts[:, :, r]), range(ROWS), np.broadcast_to(place, darts.shape[:2]))
                keys = keys & ~np.uint64(_PLACES - 1) | place
                texts.append(np.repeat(np.array(list(new)), BANDS))
                found.append(keys.ravel().view(np.int64))
                if sum(map(len, texts)) > TOGETHER:
                    yield combined(np.concatenate(texts), np.concatenate(found))
                    texts, found = [], []
        if texts:
            yield combined(np.concatenate(texts), np.concatenate(found))

    rows = docs.mapInArrow(run, "k long, h long, s byte")
    return shared_hashes(rows).select(F.col("k").alias("t"), F.col("h").alias("b")).distinct()


def _shared(keys: DataFrame) -> DataFrame:
    """The rows (t, b), each once, whose key several texts have."""
    ends = keys.groupBy("b").agg(F.min("t").alias("low"), F.max("t").alias("high"))
    return keys.join(ends.filter("low < high").select("b"), "b").select("t", "b").distinct()


def _runs(bands: DataFrame) -> DataFrame:
    """Rows (t, b): keys for all runs of two to ``RUNS`` neighbouring bands among the rows (t, b) of a text."""
    place = F.col("b").bitwiseAND(_PLACES - 1)
    texts = bands.groupBy("t").agg(*(F.max(F.when(place == i, F.col("b"))).alias(f"b{i}") for i in range(BANDS)))
    parts = [[F.col(f"b{(i + j) % BANDS}") for j in range(n)] for n in range(2, RUNS + 1) for i in range(BANDS)]
    keys = F.array(*(F.when(reduce(Column.__and__, (p.isNotNull() for p in run)), F.xxhash64(*run)) for run in parts))
    return texts.select("t", F.explode(F.array_compact(keys)).alias("b"))


def _unit_rows(docs: DataFrame) -> DataFrame:
    """Rows (t, units), the units as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for batch in bounded(whole, "text", 512):
                rows = [units(hasher.words((t or "").encode())[2]).tobytes() for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("t"), pa.array(rows, pa.binary())], ["t", "units"])

    return docs.mapInArrow(run, "t long, units binary")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays of units."""
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def _alike(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Add ``linked`` to rows (t, c): whether the exact similarity of the two texts reaches ``threshold``."""
    # Both sides name both columns anew, so that Spark shuffles the texts once for the two joins.
    left, right = (texts.select(F.col("t").alias(t), F.col("units").alias(u)) for t, u in (("a", "u"), ("b", "v")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = lambda name: (np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(name))
            linked = [similarity(a, b) >= threshold for a, b in zip(sets("u"), sets("v"))]
            yield pa.RecordBatch.from_arrays([batch.column("t"), batch.column("c"), pa.array(linked, pa.bool_())], ["t", "c", "linked"])

    return pairs.join(left, F.col("t") == F.col("a")).join(right, F.col("c") == F.col("b")).select("t", "c", "u", "v").mapInArrow(run, "t long, c long, linked boolean")


def _rare_units(texts: DataFrame, threshold: float) -> DataFrame:
    """Rows (u, t, g, n, rest) for rows (t, g, units): the rarest units of each text that also occur in other groups.

    All texts order their units alike: first those that stay within one group,
    then the others from rare to common. ``n`` counts the units of the text and
    ``rest`` those from ``u`` on. If the first unit that a text shares with one
    of another group comes so late that less than ``threshold`` of the text
    remains, the two cannot be linked, so later units are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded(whole, "units", 512):
                sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("units")]
                n = np.array([len(s) for s in sets])
                columns = [np.concatenate(sets), *(np.repeat(x, n) for x in (batch.column("t").to_numpy(), batch.column("g").to_numpy(), n))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["u", "t", "g", "n"])

    units = stored(texts.select("t", "g", "units").mapInArrow(run, "u long, t long, g long, n long"), "near-open-units")
    across = units.groupBy("u").agg(F.count("*").alias("f"), F.min("g").alias("low"), F.max("g").alias("high")).filter("low < high").select("u", "f")
    ordered = units.join(across, "u").groupBy("t", "g", "n").agg(F.sort_array(F.collect_list(F.struct("f", "u"))).alias("us"))
    placed = ordered.select("t", "g", "n", F.size("us").alias("m"), F.posexplode("us").alias("at", "unit"))
    return placed.select("unit.u", "t", "g", "n", (F.col("m") - F.col("at")).alias("rest")).filter(F.col("rest") >= threshold * F.col("n") - 1e-6)


def _links_between(groups: DataFrame, led: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (t, c) between texts that share a key in ``led`` but are in different ``groups``.

    ``led`` leaves out the centre of each key, which was compared with every
    other text. So two texts that meet by chance need no second look.
    """
    placed = stored(led.select("b", "t").join(groups, "t", "left").withColumn("g", F.coalesce("g", "t")), "near-placed")
    apart = placed.groupBy("b").agg(F.min("g").alias("low"), F.max("g").alias("high")).filter("low < high").select("b")
    rare = stored(_rare_units(texts.join(placed.join(apart, "b").select("t", "g").distinct(), "t"), threshold), "near-rare-units")
    other = rare.select("u", *(F.col(c).alias("other_" + c) for c in ("t", "g", "n", "rest")))
    # The most that the two can share, if this is the first unit that they share.
    enough = F.least("rest", "other_rest") * (1 + threshold) >= threshold * (F.col("n") + F.col("other_n")) - 1e-6
    pairs = rare.join(other, "u").filter((F.col("g") < F.col("other_g")) & enough).select("t", F.col("other_t").alias("c")).distinct()
    pairs = stored(pairs, "near-rare-pairs")
    few = texts.join(pairs.select("t").union(pairs.select("c")).distinct(), "t", "left_semi")
    return _alike(pairs, few, threshold).filter("linked").select("t", "c")


def links(docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs (t, c) of texts among rows (k, t, text) that connect the texts of each group.

    Under every key that several texts share, the text with most company over
    all its keys is the centre, as a text that others derive from would be.
    """
    bands = stored(shared_bands(docs), "near-shared-bands")
    # Texts that share a run of bands share each of them, so the other bands need no runs.
    keys = stored(bands.union(_shared(stored(_runs(bands), "near-runs"))), "near-keys")
    members = stored(keys.join(keys.groupBy("b").agg(F.count("*").alias("n")), "b"), "near-members")
    company = members.groupBy("t").agg(F.sum("n").alias("company"))
    centres = members.join(company, "t").groupBy("b").agg(F.max(F.struct("company", "t"))["t"].alias("c"))
    led = stored(members.join(centres, "b").filter("t <> c").select("b", "t", "c"), "near-led")
    pairs = stored(led.select("t", "c").distinct(), "near-pairs")
    wanted = pairs.select("t").union(pairs.select("c")).distinct()
    # Copies are dropped before the join, so that a text with very many of them is no burden to one task.
    likely = maybe_among(docs.select("t", "text"), "t", wanted, "likely").filter("likely").select("t", "text").dropDuplicates(["t"])
    texts = stored(_unit_rows(likely.join(wanted, "t", "left_semi")), "near-units")
    groups = components(stored(_alike(pairs, texts, threshold).filter("linked").select("t", "c"), "near-links"))
    return groups.select("t", F.col("g").alias("c")).union(stored(_links_between(groups, led, texts, threshold), "near-missed-links"))


def components(edges: DataFrame) -> DataFrame:
    """Rows (t, g): for every node of ``edges`` (t, c) that is not the smallest of its component, the smallest.

    Alternates two steps that link each node's neighbours to the smallest of
    them, until every component is a star. Nodes with very many neighbours are
    reduced before they are shuffled.
    """
    edges, before = edges.select(F.greatest("t", "c").alias("t"), F.least("t", "c").alias("c")).distinct(), None
    while True:
        both = edges.union(edges.select("c", "t"))
        lowest = both.groupBy("t").agg(F.least(F.min("c"), F.col("t")).alias("g"))
        large = both.join(lowest, "t").filter("c > t").select(F.col("c").alias("t"), F.col("g").alias("c")).distinct()
        lowest = large.groupBy("t").agg(F.min("c").alias("g"))
        small = large.join(lowest, "t").select(F.explode(F.array(F.struct("t", F.col("g").alias("c")), F.struct(F.col("c").alias("t"), F.col("g").alias("c")))).alias("e")).select("e.*")
        edges = stored(small.filter("t <> c").distinct(), "near-stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("t", "c").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("c", "g")
        before = state


def _groups(docs: DataFrame, id_column: str, text_column: str, threshold: float) -> DataFrame:
    """Rows (t, first, n): for each text hash, the smallest id and text hash of its group, and the group's size."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(id_key(id_column).alias("k"), F.xxhash64(text).alias("t"), text.alias("text"))
    stars = components(links(rows, threshold))
    of = rows.select("k", "t").join(stars, "t", "left").withColumn("g", F.coalesce("g", "t"))
    groups = of.groupBy("g").agg(F.min(F.struct("k", "t")).alias("first"), F.count("*").alias("n"))
    return of.select("t", "g").distinct().join(groups, "g").select("t", "first", "n")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """Add ``group_id``, the smallest id of the document's group, and ``group_size`` to every row.

    Documents with equal texts, empty and null ones included, share a group;
    so do documents linked by a similarity of at least ``threshold``, directly
    or through others. A document without relatives is its own group. Rows
    with null ids take part; if a group has one, its ``group_id`` is null.
    """
    t, group, size = free_name(docs, "t", "group_id", "group_size")
    named = _groups(docs, id_column, text_column, threshold)
    named = named.select(F.col("t").alias(t), F.when(F.col("first.k") != F.lit(NO_ID), F.col("first.k")).alias(group), F.col("n").alias(size))
    return docs.withColumn(t, F.xxhash64(F.coalesce(F.col(text_column).cast("string"), F.lit("")))).join(named, t).select(*docs.columns, group, size)


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents that remain when each group of near duplicates keeps its smallest id, once.

    Only rows that go, or that occur more than once, are shuffled with their texts.
    """
    k, t, both, open_ = free_name(docs, "k", "t", "both", "open")
    kept = _groups(docs, id_column, text_column, threshold).filter("t = first.t").select(F.col("first.k").alias(k), F.col("t").alias(t), F.lit(1).alias(open_))
    kept = stored(kept, "near-kept")
    keyed = docs.withColumns({k: id_key(id_column), t: F.xxhash64(F.coalesce(F.col(text_column).cast("string"), F.lit("")))}).withColumn(both, F.xxhash64(k, t))
    unsettled = keyed.groupBy(k, t, both).count().join(kept, [k, t], "left").filter(F.col(open_).isNull() | (F.col("count") > 1)).select(both)
    marked = maybe_among(keyed, both, stored(unsettled, "near-unsettled"), open_)
    chosen = marked.filter(open_).join(kept.select(k, t), [k, t], "left_semi").dropDuplicates([k, t])
    return marked.filter(~F.col(open_)).select(*docs.columns).union(chosen.select(*docs.columns))

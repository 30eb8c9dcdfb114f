"""Hard negatives for contrastive training: other labels' vectors that score close to a positive.

Every row keeps the angle to the nearest of a few reference directions. By the
triangle inequality, the angles of two vectors to one reference bound the angle
between them, so their norms bound their inner product. A pair is scored, in
whole numbers, only where these bounds overlap the window of wanted scores.

Anchors and rows meet in blocks of bounded size. A block returns its best few
rows for each anchor, and a window over those finds the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.common import stored

#: Directions that angles are measured to; more make bounds tighter and cost more.
REFERENCES = 32
#: Most rows and most anchors in a block.
BLOCK_ROWS, BLOCK_ANCHORS = 50_000, 20_000
_AT_ONCE = 64
_NONE = -(2**62)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms of the vectors and their angles to each reference direction; a zero vector is at a right angle."""
    width = min(vectors.shape[1], references.shape[1])
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    along = vectors[:, :width] @ references[:, :width].T
    return norms, np.arccos(np.clip(along / np.maximum(norms, 1e-300)[:, None], -1, 1))


def score_bounds(norms: np.ndarray, to_all: np.ndarray, others: np.ndarray, cells: np.ndarray, to_own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each vector with each other one, widened by more than rounding can err."""
    theirs = to_all[:, cells]
    size = norms[:, None] * others
    slack = 1 + 1e-6 * size
    return size * np.cos(np.minimum(theirs + to_own, math.pi)) - slack, size * np.cos(theirs - to_own) + slack


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores in each row, the earlier column first where they are equal."""
    if scores.shape[1] > k:
        least = np.maximum(np.partition(scores, -k, axis=1)[:, -k], _NONE + 1)
    else:
        least = np.full(len(scores), _NONE + 1)
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point serves while every sum stays below 2**53."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = np.linalg.norm(a.astype(float), axis=1).max(initial=0) * np.linalg.norm(b.astype(float), axis=1).max(initial=0)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**52 else a @ b.T


def _placed(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Add to rows (id, label, v) the norm, the nearest reference and the angle to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, to_all = angles(matrix(batch.column("v")), references)
            cell = to_all.argmin(axis=1)
            new = [pa.array(norms), pa.array(cell.astype(np.int32)), pa.array(to_all[np.arange(len(cell)), cell])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "norm", "cell", "angle"])

    return rows.mapInArrow(run, "id long, label string, v array<bigint>, norm double, cell int, angle double")


def _in_blocks(anchors: DataFrame, rows: DataFrame, pick, schema: str, counts: tuple[int, int]) -> DataFrame:
    """``pick(anchors, rows)`` for every block of anchors with every block of rows, as Arrow tables."""
    n_anchors, n_rows = counts
    across = max(1, math.ceil(n_anchors / BLOCK_ANCHORS))
    down = max(2 * rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / BLOCK_ROWS))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("i", block(across)).withColumn("j", every(down))
    right = rows.withColumn("j", block(down)).withColumn("i", every(across))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(pick, schema)


def _windows(anchors: pa.Table, rows: pa.Table, references: np.ndarray):
    """A few anchors at a time: where they start, and a function that scores the rows whose bounds meet their window."""
    rows = rows.sort_by("id")
    ids, labels = rows["id"].to_numpy(), np.array(rows["label"].to_pylist(), object)
    vectors, norms, cells, to_own = matrix(rows["v"]), *(rows[c].to_numpy() for c in ("norm", "cell", "angle"))
    for at in range(0, anchors.num_rows, _AT_ONCE):
        some = anchors.slice(at, _AT_ONCE)
        own = matrix(some["v"])
        low, high = score_bounds(*angles(own, references), norms, cells, to_own)
        other = some["id"].to_numpy()[:, None] != ids
        same = np.array(some["label"].to_pylist(), object)[:, None] == labels

        def scored(wanted: np.ndarray, own=own) -> tuple[np.ndarray, np.ndarray]:
            """Columns that any anchor wants, and the scores of the wanted pairs there."""
            columns = np.flatnonzero(wanted.any(axis=0))
            return columns, np.where(wanted[:, columns], _products(own, vectors[columns]), _NONE)

        yield some, ids, low, high, other & same, other & ~same, scored


def mine(
    df: DataFrame,
    anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchor`` is a condition on ``df``. The score of two rows is the inner
    product of their components times ``scale``, rounded down. Higher scores
    come first, ties by smaller id. An anchor's positives are its best other
    rows of the same label. For each of them, the result has the best rows of
    other labels that score between the two percentages of the positive's.

    Rows with a null id or label, a null vector, or a component that is null or
    not finite take no part. A shorter vector counts as if it ended in zeros.
    Rows that share an id are compared with others one by one, never with each
    other; if they are anchors, the one of the smallest label and vector is.
    """
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    chosen = df.filter(sound & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    rows = chosen.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), whole.alias("v"))
    drawn = rows.select("v").orderBy(F.xxhash64("v"), "v").limit(REFERENCES).toArrow()
    drawn = matrix(drawn["v"]).astype(float) if drawn.num_rows else np.ones((1, 1))
    drawn = drawn if drawn.shape[1] else np.ones((1, 1))
    references = drawn / np.maximum(np.linalg.norm(drawn, axis=1), 1e-300)[:, None]

    table = stored(_placed(rows, references), "negatives-rows")
    first = F.min(F.struct("label", "v")).alias("first")
    anchors = chosen.filter(anchor).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), whole.alias("v"))
    anchors = stored(anchors.groupBy("id").agg(first).select("id", "first.*"), "negatives-anchors")
    counts = anchors.count(), table.count()

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for some, ids, low, high, same, _, scored in _windows(left, right, references):
            # A row below the least possible score of enough others is not among the best.
            certain = np.where(same, low, -np.inf)
            limit = np.partition(certain, -positives, axis=1)[:, -positives] if certain.shape[1] > positives else np.full(len(certain), -np.inf)
            columns, scores = scored(same & (high >= limit[:, None]))
            row, column = best(scores, positives)
            out.append(pa.table({"id": some["id"].to_numpy()[row], "other": ids[columns[column]], "score": scores[row, column]}))
        return pa.concat_tables(out) if out else pa.table({n: pa.array([], pa.int64()) for n in ("id", "other", "score")})

    order = F.col("score").desc(), F.col("other")
    found = _in_blocks(anchors, table, same_label, "id long, other long, score long", counts)
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(*order))).filter(F.col("place") <= positives)
    known = F.sort_array(F.collect_list(F.struct("place", "other", "score")))
    found = found.groupBy("id").agg(known.alias("p")).select("id", F.col("p.other").alias("positives"), F.col("p.score").alias("scores"))
    found = stored(found, "negatives-positives")

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for some, ids, low, high, _, other, scored in _windows(left, right, references):
            goals = matrix(some["scores"])
            real = np.arange(goals.shape[1]) < some["scores"].combine_chunks().value_lengths().to_numpy()[:, None]
            least, most = -(-window[0] * goals // 100), window[1] * goals // 100
            real &= least <= most
            bottom, top = np.where(real, least, 2**62).min(axis=1), np.where(real, most, _NONE).max(axis=1)
            columns, scores = scored(other & (high >= bottom[:, None]) & (low <= top[:, None]))
            for p in range(goals.shape[1]):
                inside = real[:, p, None] & (scores >= least[:, p, None]) & (scores <= most[:, p, None])
                row, column = best(np.where(inside, scores, _NONE), negatives)
                out.append(pa.table({"id": some["id"].to_numpy()[row], "p": np.full(len(row), p), "other": ids[columns[column]], "score": scores[row, column]}))
        return pa.concat_tables(out) if out else pa.table({n: pa.array([], pa.int64()) for n in ("id", "p", "other", "score")})

    pairs = _in_blocks(anchors.join(found, "id"), table, other_labels, "id long, p long, other long, score long", counts)
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("id", "p").orderBy(*order))).filter(F.col("rank") <= negatives)
    at = lambda column: F.element_at(column, (F.col("p") + 1).cast("int"))
    return ranked.join(found, "id").select(
        F.col("id").alias("anchor_id"),
        at("positives").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        at("scores").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )

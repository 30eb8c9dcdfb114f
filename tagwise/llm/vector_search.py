"""Approximate search for the largest inner products by multi-probe hashing.

Vectors get one more component that makes all of them equally long, so the
largest inner product becomes the smallest distance. Random projections, cut
into slots, put close vectors into the same or neighbouring buckets of each
hash table. A query visits buckets in the order of the estimated chance that
a near neighbour lies there, until these chances add up to the wanted share.
Every candidate is then ranked by its exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import ceil, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.common import stored

TABLES = 2
#: Chance for each table to meet a near neighbour; together they miss about one in fifty.
MET = 0.86
#: Slots per projection, and vectors per bucket that the number of projections aims at.
SLOTS, BUCKET = 3, 4000
#: Vectors, and queries, that meet in one block.
BLOCK = 4096
#: Vectors that the estimate of the neighbours' distance looks at.
SAMPLE = 2048


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, v) that can take part: finite, not zero, and of the most frequent length."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).filter("id is not null and v is not null")
    good = rows.filter("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    good = stored(good.withColumn("d", F.size("v")), "search-vectors")
    usual = good.groupBy("d").count().orderBy(F.desc("count"), "d").first()
    return good.filter(F.col("d") == (usual[0] if usual else 0)).select("id", "v")


@dataclass
class Tables:
    """Projections and slots of all hash tables, with the chances of neighbours."""

    directions: np.ndarray  # table, projection, component
    inner: np.ndarray  # borders between slots
    longest: float
    cosine: float

    def slots(self, vectors: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Projections and slot numbers, by vector, table and projection."""
        length = np.sqrt((vectors**2).sum(1))
        if query:
            full = np.column_stack((vectors / length[:, None], np.zeros(len(vectors))))
        else:
            full = np.column_stack((vectors, np.sqrt(np.maximum(self.longest**2 - length**2, 0)))) / self.longest
        at = np.einsum("nd,tkd->ntk", full, self.directions)
        return at, np.searchsorted(self.inner, at)

    def visits(self, queries: np.ndarray, met: float) -> Iterator[tuple[int, int, int]]:
        """Query number, table and bucket of each visit."""
        at, _ = self.slots(queries, query=True)
        borders = np.concatenate(([-np.inf], self.inner, [np.inf]))
        # A neighbour's projection is normal around the query's, shrunk by their cosine.
        spread = max(sqrt(1 - self.cosine**2), 1e-6)
        below = np.vectorize(erf)((borders - self.cosine * at[..., None]) / (spread * sqrt(2))) / 2
        chance = np.diff(below, axis=-1)
        buckets = np.array(list(product(range(SLOTS), repeat=at.shape[2])))
        codes = buckets @ SLOTS ** np.arange(at.shape[2])
        for table in range(at.shape[1]):
            for i in range(len(queries)):
                each = np.prod(chance[i, table][np.arange(at.shape[2]), buckets], axis=1)
                order = np.argsort(-each, kind="stable")
                for j in order[: np.searchsorted(np.cumsum(each[order]), met) + 1]:
                    yield i, table, int(codes[j])


def make_tables(rows: DataFrame, k: int, seed: int = 7) -> Tables | None:
    """Hash tables for ``rows`` (id, v); a bounded sample tells how near neighbours are."""
    count, longest = rows.agg(F.count("*"), F.sqrt(F.max(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)")))).first()
    if not count:
        return None
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()])
    likeness = sample[:128] @ sample.T / np.sqrt((sample[:128] ** 2).sum(1))[:, None] / longest
    likeness[np.arange(len(likeness)), np.arange(len(likeness))] = -1
    rank = min(max(1, round(k * len(sample) / count)), max(1, len(sample) - 1))
    cosine = float(np.quantile(np.sort(likeness, axis=1)[:, -rank], 0.1)) if len(sample) > 1 else 0.0
    projections = max(3, ceil(log(max(1.0, count / BUCKET)) / log(SLOTS)))
    directions = np.random.default_rng(seed).standard_normal((TABLES, projections, sample.shape[1] + 1))
    # Thirds of a standard normal distribution.
    return Tables(directions, np.array([-0.4307, 0.4307]), longest, min(max(cosine, 0.0), 0.999))


def _best(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best pairs of each query in a block: query ids, vector ids, scores."""
    for at in range(0, len(queries), 256):
        q, own = queries[at : at + 256], query_ids[at : at + 256]
        rough = q @ vectors.T
        rough[own[:, None] == ids[None, :]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.finfo(float).max)
        i, j = np.nonzero(rough >= (least - 1e-9 * np.maximum(1, np.abs(least)))[:, None])
        ok = np.isfinite(rough[i, j])
        i, j = i[ok], j[ok]
        # Adding component by component gives equal vectors equal scores.
        score = np.zeros(len(i))
        for d in range(vectors.shape[1]):
            score += q[i, d] * vectors[j, d]
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        yield own[i[place < k]], ids[j[place < k]], score[place < k]


def nearest(vectors: DataFrame, queries, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, found through hash tables.

    ``queries`` is a condition on the column ``id`` that picks the query rows.
    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller id. A query does not find its own id. Vectors that are null, zero,
    not finite or of unusual length take no part, nor do null ids; repeated
    ids count once, with one of their vectors.
    """
    rows = usable(vectors, id_column, vector_column).groupBy("id").agg(F.min("v").alias("v"))
    rows = stored(rows, "search-rows")
    tables = make_tables(rows, k)
    if tables is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    matrix = lambda column: column.values.to_numpy().reshape(len(column), -1) if isinstance(column, pa.ListArray) else column.combine_chunks().values.to_numpy().reshape(len(column), -1)

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                slots = tables.slots(matrix(batch.column("v").slice(0)))[1]
                codes = slots @ SLOTS ** np.arange(slots.shape[2])
                for t in range(TABLES):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), t, np.int32)), pa.array(codes[:, t].astype(np.int64)), batch.column("id"), batch.column("v")], ["t", "b", "id", "v"])

    def visit(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = np.array(list(tables.visits(np.array(batch.column("v").to_pylist()), MET)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, 1].astype(np.int32)), pa.array(found[:, 2]), batch.column("id").take(pa.array(found[:, 0])), batch.column("v").take(pa.array(found[:, 0]))], ["t", "b", "id", "v"]
                )

    schema = "t int, b long, id long, v array<double>"
    indexed, visits = stored(rows.mapInArrow(index, schema), "search-index"), stored(rows.filter(queries).mapInArrow(visit, schema), "search-visits")
    # Large buckets, and long lists of their visitors, are cut into blocks that meet pairwise.
    parts = lambda df, name: df.groupBy("t", "b").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    blocks = parts(indexed, "nv").join(parts(visits, "nq"), ["t", "b"])
    spread = lambda df, own, other, n, m: (
        df.join(blocks, ["t", "b"]).withColumn(own, F.pmod(F.xxhash64("id"), n)).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(m) - 1))).select("t", "b", "pv", "pq", "id", "v")
    )
    key = ["t", "b", "pv", "pq"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        else:
            found = list(_best(matrix(right.column("v")), matrix(left.column("v")), right.column("id").to_numpy(), left.column("id").to_numpy(), k))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    pairs = spread(indexed, "pv", "pq", "nv", "nq").groupBy(*key).cogroup(spread(visits, "pq", "pv", "nq", "nv").groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return best.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

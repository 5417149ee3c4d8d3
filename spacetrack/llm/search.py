"""Exact top-k inner-product search with an impact-ordered index.

The index cuts the vectors into shards.  Within a shard every dimension is a
posting list, sorted by value and cut into segments of similar value.  A query
takes segments of all dimensions in descending order of what they can add to a
score.  It stops when no vector outside a small set can reach the top k, and
computes the exact scores of that set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetrack.llm.common import saved

LEVELS = 12
INDEX = "dims int, shard long, ids binary, vectors binary, postings binary, ends binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components and none of them is NULL or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double"))
                   | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _postings(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of each dimension by ascending value, and where each level's segment ends."""
    low, high = vectors.min(0), vectors.max(0)
    order = np.argsort(vectors, axis=0, kind="stable").T
    level = (vectors - low) * LEVELS // (high - low + 1)
    ends = np.stack([np.searchsorted(np.sort(level[:, d]), np.arange(LEVELS), side="right")
                     for d in range(vectors.shape[1])])
    return order.astype(np.int32), ends.astype(np.int32)


def build_index(vectors: DataFrame, key: str, vector: str, shard_rows: int = 16_384) -> DataFrame:
    """One row per shard of about ``shard_rows`` vectors, with its posting lists.

    ``vector`` holds integers whose inner products fit 63 bits.  Vectors that are
    NULL, empty or hold a NULL take no part, nor do rows without a key; of rows
    that repeat a key the smallest vector counts.  Vectors of different lengths go
    to shards of their own and never meet.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    shards = -(-rows.count() // shard_rows) or 1
    dealt = rows.withColumn("dims", F.size("vector")).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(shards)))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(part["vector"].to_numpy()).astype(np.int64)
        order, ends = _postings(matrix)
        return pd.DataFrame([(int(part["dims"].iloc[0]), int(part["shard"].iloc[0]),
                              part["id"].to_numpy(np.int64).tobytes(), matrix.tobytes(), order.tobytes(),
                              ends.tobytes())], columns=["dims", "shard", "ids", "vectors", "postings", "ends"])

    return dealt.groupBy("dims", "shard").applyInPandas(build, INDEX)


class Shard:
    """A shard's posting lists, ready to be searched."""

    def __init__(self, row: pd.Series):
        dims = int(row["dims"])
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int64).reshape(-1, dims)
        postings = np.frombuffer(row["postings"], np.int32).reshape(dims, -1).astype(np.intp)
        ends = np.frombuffer(row["ends"], np.int32).reshape(dims, LEVELS)
        starts = np.hstack([np.zeros((dims, 1), np.int32), ends[:, :-1]])
        self.dim, level = np.nonzero(ends > starts)
        first, last = starts[self.dim, level], ends[self.dim, level]
        self.segments = [postings[d, a:b] for d, a, b in zip(self.dim, first, last)]
        self.least = self.vectors[postings[self.dim, first], self.dim]
        self.most = self.vectors[postings[self.dim, last - 1], self.dim]
        self.low, self.high = self.vectors.min(0), self.vectors.max(0)

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best vectors other than ``own``, ties to smaller ids."""
        count, dims = self.vectors.shape
        # A segment's impact: the most that it adds to a score beyond the dimension's lowest product.
        floor = np.minimum(query * self.low, query * self.high)
        weight = query[self.dim]
        impact = np.maximum(weight * self.least, weight * self.most) - floor[self.dim]
        order = np.argsort(-impact, kind="stable")
        ranked = impact[order].tolist()
        # Sum of impacts and number of dimensions seen, in one number per vector.
        unit = dims + 1
        seen = np.zeros(count, np.int64)
        step, enough = max(1, len(order) // 16), max(4 * k, count // 4)
        possible = np.arange(count)
        for at, segment in enumerate(order.tolist()):
            if at % step == 0 and at * 2 > len(order):
                total, dims_seen = np.divmod(seen, unit)
                # What is still to come adds at most the next impact for each dimension not yet seen.
                bound = total + (dims - dims_seen) * ranked[at] + floor.sum()
                likely = np.argpartition(-bound, min(2 * k, count - 1))[:2 * k + 1]
                likely = likely[self.ids[likely] != own]
                if len(likely) >= k:
                    sure = np.sort(self.vectors[likely] @ query)[-k]
                    possible = np.flatnonzero(bound >= sure)
                    if len(possible) <= enough:
                        break
            seen[self.segments[segment]] += ranked[at] * unit + 1
        possible = possible[self.ids[possible] != own]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


def search(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int,
           block_rows: int = 4_096) -> DataFrame:
    """The ``k`` indexed vectors with the highest inner product for every query.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller
    id, and a query never finds its own id.  Queries meet every shard in blocks of
    about ``block_rows``, and each meeting returns ``k`` rows a query at most.
    Queries follow the rules of ``build_index``.  A query without any partner has
    no rows.
    """
    asked = queries.where(usable(F.col(vector)) & F.col(key).isNotNull()).groupBy(
        F.col(key).cast("long").alias("id")).agg(F.min(F.col(vector).cast("array<long>")).alias("vector"))
    asked = saved(asked, "queries")
    blocks = -(-asked.count() // block_rows) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(-1)) + 1).first()[0]
    if not shards:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sent = asked.withColumn("block", block).withColumn("dims", F.size("vector")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    met = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def answer(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(stored) and len(asking):
            shard = Shard(stored.iloc[0])
            for own, query in zip(asking["id"], asking["vector"]):
                ids, scores = shard.top(own, np.asarray(query, np.int64), k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    by = ("dims", "shard", "block")
    near = met.groupBy(*by).cogroup(sent.groupBy(*by)).applyInPandas(
        answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

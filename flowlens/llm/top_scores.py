"""Exact search for the vectors with the largest inner products, by MaxScore over shards.

Every dimension is a query term with its own posting list of values. The terms
whose bounds together can't reach the current threshold are non-essential: they are
only looked up for vectors that are still competitive after the essential ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from flowlens.llm.tables import kept
from flowlens.session import ship_package

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 2_000
#: Terms looked up between two checks of what is still competitive.
PROBED_TERMS = 8


def whole_numbers(vector: str | Column, factor: int = 256) -> Column:
    """floor(factor * x) of each component; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, unusable), F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def search_shard(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of one query's best vectors; ``postings`` has a row of values for each term, ids ascend."""
    bounds = np.maximum(postings.max(1) * query, postings.min(1) * query)
    terms = np.argsort(-np.abs(bounds), kind="stable")
    # The threshold starts at the exact scores of vectors that are good on the strongest terms.
    strong = terms[:PROBED_TERMS]
    first = query[strong] @ postings[strong]
    seeds = np.argsort(-first, kind="stable")[:count + 1]
    seeds = seeds[ids[seeds] != own][:count]
    threshold = np.sort(query @ postings[:, seeds])[0] if len(seeds) == count else -np.inf
    left = np.concatenate([np.cumsum(bounds[terms][::-1])[::-1], [0.0]])
    split = max(PROBED_TERMS, int(np.argmax(left < threshold)) if (left < threshold).any() else len(terms))
    scores = first + query[terms[PROBED_TERMS:split]] @ postings[terms[PROBED_TERMS:split]]
    alive = np.flatnonzero((scores + left[min(split, len(terms))] >= threshold) & (ids != own))
    scores = scores[alive]
    for cut in range(split, len(terms), PROBED_TERMS):
        probed = terms[cut:cut + PROBED_TERMS]
        scores = scores + query[probed] @ postings[np.ix_(probed, alive)]
        competitive = scores + left[min(cut + PROBED_TERMS, len(terms))] >= threshold
        alive, scores = alive[competitive], scores[competitive]
    best = np.lexsort((ids[alive], -scores))[:count]
    return ids[alive[best]], scores[best]


def _search_tile(queries: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("id")
        width = max(map(len, [*vectors["vector"], *queries["vector"]]))
        padded = lambda column: np.array([np.pad(v, (0, width - len(v))) for v in column], dtype=float).reshape(len(column), width)
        postings, ids = np.ascontiguousarray(padded(vectors["vector"]).T), vectors["id"].to_numpy()
        for own, query in zip(queries["id"], padded(queries["vector"])):
            best, scores = search_shard(postings, ids, query, own, count) if width else (ids[ids != own][:count], np.zeros(min(count, (ids != own).sum())))
            found.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores.astype("int64")}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def largest_products(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` largest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    ``vectors`` has the long ``id`` and ``vector``, an array of whole numbers; rows
    with a null in either take no part, repeated rows count once, and shorter
    vectors are filled up with zeros. A query isn't compared with its own id. Ties
    go to the smaller id. Sums must stay below 2^53. Blocks of queries meet shards of
    vectors; each pair is one task's work and returns ``count`` rows a query.
    """
    ship_package(vectors.sparkSession)
    usable = kept(vectors.where("id is not null and vector is not null").select("id", "vector").distinct())
    queries = usable.where(is_query)
    shards = max(1, -(-usable.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))
    right = usable.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(
        lambda q, v: _search_tile(q[["id", "vector"]], v[["id", "vector"]], count), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

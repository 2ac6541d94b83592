"""Search results against scoring everything."""

import numpy as np
from pyspark.sql import functions as F

from flowlens.llm import top_scores


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "SHARD_VECTORS", 60)
    monkeypatch.setattr(top_scores, "BLOCK_QUERIES", 7)
    random = np.random.default_rng(5)
    vectors = {k: random.normal(0, 0.2, 24).astype(np.float32).tolist() for k in range(300)}
    vectors |= {k: vectors[k % 10] for k in range(300, 340)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (None, vectors[0]), (5, vectors[5])]
    table = spark.createDataFrame([*vectors.items(), *odd], "id long, embedding array<float>")
    whole = table.select("id", top_scores.whole_numbers("embedding").alias("vector"))
    found = {tuple(r) for r in top_scores.largest_products(whole, F.col("id") % 10 == 0).collect()}
    ids, matrix = np.array(list(vectors)), np.floor(np.array(list(vectors.values()), float) * 256).astype(int)
    expected = set()
    for query in ids[ids % 10 == 0]:
        scores = matrix @ matrix[query]
        order = [k for k in np.lexsort((ids, -scores)) if k != query][:5]
        expected |= {(int(query), rank, int(k), int(scores[k])) for rank, k in enumerate(order, 1)}
    assert found == expected


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [])], "id long, vector array<long>")
    found = top_scores.largest_products(table, F.col("id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 3), (2, 2, 0)]
    assert top_scores.largest_products(table.limit(0), F.col("id") == 0).count() == 0

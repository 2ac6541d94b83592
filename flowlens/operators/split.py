"""Seeded stratified train/test splits and cross-validation folds.

Rows are ordered within their class by a seeded hash of ``row_id`` (see
:func:`flowlens.functions.stats.positions`), so assignments depend only on the
seed and the ids, never on partitioning, and no class is funnelled through one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.stats import positions, seeded_key

SEED = 42


def class_counts(table: DataFrame, label_col: str = "label") -> dict[int, int]:
    return {r[label_col]: r["n"] for r in table.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Per-class test sizes within 1 of fraction x class rows, summing to ceil(fraction x rows)."""
    total = math.ceil(fraction * sum(counts.values()) - 1e-9)
    base = {c: math.floor(fraction * n + 1e-9) for c, n in counts.items()}
    extra = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), c))
    for c in order[:max(0, extra)]:
        base[c] += 1
    return base


def stratified_split(table: DataFrame, test_fraction: float = 0.2, seed: int = SEED,
                     id_col: str = "row_id", label_col: str = "label") -> DataFrame:
    """All rows with ``side`` 'train' or 'test'; the test side rounds up overall."""
    quotas = test_quotas(class_counts(table, label_col), test_fraction)
    ranked = positions(table, seeded_key(seed, F.col(id_col)), [label_col], tie_cols=[id_col], out="_pos")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label_col) == c, F.lit(q)).otherwise(quota)
    return ranked.withColumn("side", F.when(F.col("_pos") < quota, "test").otherwise("train")).drop("_pos")


def split_counts(split: DataFrame, label_col: str = "label") -> DataFrame:
    return split.groupBy("side", label_col).agg(F.count(F.lit(1)).alias("rows"))


def stratified_folds(table: DataFrame, k: int = 5, seed: int = SEED, id_col: str = "row_id",
                     label_col: str = "label") -> DataFrame:
    """All rows with ``fold`` 0..k-1; within each class fold sizes differ by at most 1."""
    ranked = positions(table, seeded_key(seed, F.col(id_col)), [label_col], tie_cols=[id_col], out="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")

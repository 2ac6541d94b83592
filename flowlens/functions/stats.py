"""Order statistics at scale: exact medians, approximate medians and seeded positions.

Spark's exact ``median`` keeps a count for every distinct value in its final
aggregation task, which does not survive high-cardinality columns at scale.
:func:`exact_medians` reads a double as 64 ordered bits instead. Each pass over the
table counts, for all columns at once, how many values have each of the possible next
``DIGIT_BITS`` bits, and goes on with the digit that holds the middle rank. So six passes
find any median, and fewer do when that digit holds a single value or the two middle
ranks are the ends of neighbouring digits. Only counts by digit are shuffled and
reach the Spark driver, however many values there are.

:func:`positions` gives every row its 0-based place in a seeded random order,
per group, without a single-partition window: rows are range-partitioned by
(group, key), each partition is numbered locally, and per-partition counts
(one small row per partition and group) supply the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import checkpoint_root, ship_package


DIGIT_BITS = 11
DIGITS = 1 << DIGIT_BITS
SIGN = np.uint64(1 << 63)


def _ordered_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned integers that compare as the doubles do; minus zero counts as zero."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & SIGN, ~bits, bits | SIGN)


def _values_of(bits: np.ndarray) -> np.ndarray:
    return np.where(bits & SIGN, bits ^ SIGN, ~bits).view(np.float64)


def _digit_counter(heads: dict[int, int], shift: int):
    """Counts the digits above ``shift`` bits in each open column, among the values whose higher bits are its head."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {i: (np.zeros(DIGITS, np.int64), np.full(DIGITS, ~np.uint64(0)), np.zeros(DIGITS, np.uint64)) for i in heads}
        for batch in batches:
            for place, (i, head) in enumerate(heads.items()):
                n, low, high = found[i]
                bits = np.sort(_ordered_bits(batch.column(place).drop_null().to_numpy(zero_copy_only=False)))
                digits, least = bits >> np.uint64(shift), np.uint64(head * DIGITS)
                begin, end = np.searchsorted(digits, least), np.searchsorted(digits, least + np.uint64(DIGITS - 1), "right")
                seen, first, times = np.unique((digits[begin:end] - least).astype(np.int64), return_index=True, return_counts=True)
                n[seen] += times
                low[seen] = np.minimum(low[seen], bits[begin + first])
                high[seen] = np.maximum(high[seen], bits[begin + first + times - 1])
        for i, (n, low, high) in found.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), i)), pa.array(seen), pa.array(n[seen]), pa.array(_values_of(low[seen])),
                                              pa.array(_values_of(high[seen]))], ["i", "digit", "n", "low", "high"])
    return count


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of the non-null values of each column (None when empty).

    Callers null out values that must not count (NaN, infinities) beforehand.
    """
    ship_package(df.sparkSession)
    result: dict[str, float | None] = dict.fromkeys(columns)
    heads, before, totals = dict.fromkeys(range(len(columns)), 0), dict.fromkeys(range(len(columns)), 0), {}
    shift = 64
    while heads:
        # The first digit is the one that is cut short, so that the last ends with the last bit.
        shift = shift - DIGIT_BITS if shift < 64 else 64 // DIGIT_BITS * DIGIT_BITS
        values = df.select(*[F.col(columns[i]).cast("double").alias(f"v{i}") for i in heads])
        counted = values.mapInArrow(_digit_counter(heads, shift), "i long, digit long, n long, low double, high double")
        rows = counted.groupBy("i", "digit").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).collect()
        for i in list(heads):
            digits = sorted((r for r in rows if r.i == i), key=lambda r: r.digit)
            n = totals.setdefault(i, sum(r.n for r in digits))
            upto = list(accumulate((r.n for r in digits), initial=before[i]))
            lower, upper = (next((k for k, r in enumerate(digits) if rank < upto[k + 1]), None) for rank in ((n - 1) // 2, n // 2))
            if n and lower == upper and digits[lower].low < digits[lower].high:
                heads[i], before[i] = heads[i] * DIGITS + digits[lower].digit, upto[lower]
                continue
            if n:
                result[columns[i]] = (digits[lower].high + digits[upper].low) / 2.0
            del heads[i]
    return result


def approx_medians(df: DataFrame, columns: list[str], relative_error: float = 0.001) -> dict[str, float | None]:
    """Medians within ``relative_error`` x n of the exact middle rank, from one sketch pass.

    The sketch is sized ten times finer than the stated error, and each result is
    a value of the column (the lower middle when the sketch is exact).
    """
    if not columns:
        return {}
    accuracy = max(1, int(round(10.0 / relative_error)))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (None if row[f"m{i}"] is None else float(row[f"m{i}"])) for i, c in enumerate(columns)}


def seeded_key(seed: int, *cols: Column | str) -> Column:
    """A 64-bit pseudo-random key that depends only on the seed and the given values."""
    return F.xxhash64(F.lit(seed), *cols)


def positions(df: DataFrame, key: Column, group_cols: list[str] | None = None,
              tie_cols: list[str] | None = None, out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based place of each row in ``key`` order within its group.

    The ordering is total when ``tie_cols`` break equal keys.  The numbered rows
    are checkpointed to the shared checkpoint folder so that the counts and the
    rows they offset come from the same materialised partitions, and a lost
    executor recomputes nothing inconsistent.
    """
    group_cols = group_cols or []
    tie_cols = tie_cols or []
    spark: SparkSession = df.sparkSession
    checkpoint_root(spark)
    order = [*group_cols, "_key", *tie_cols]
    ranged = (df.withColumn("_key", key)
                .repartitionByRange(*[F.col(c) for c in order])
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    ranged = ranged.checkpoint(eager=True)
    per_part = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(F.broadcast(offsets.select("_pid", *group_cols, "_offset", "_first")),
                         ["_pid", *group_cols], "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_idx") - F.col("_first")).cast("long")) \
        .drop("_key", "_pid", "_idx", "_offset", "_first")


def deal_out(df: DataFrame, rows_per_part: int = 10_000) -> DataFrame:
    """Deal rows out evenly, over a few partitions for each core at most, for work that passes over them many times."""
    most = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(most, df.count() // rows_per_part)))


def running_totals(df: DataFrame, group: str, order: str, counts: list[str]) -> DataFrame:
    """Turn counts into totals over all rows of the group up to each row, in the order of a column without ties; other columns stay.

    Rows are dealt out by ranges of (group, order), so a large group fills many tasks;
    what comes before each range is added from one small row for each range and group.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_pid", group).agg(*[F.sum(c).alias(c) for c in counts])
    earlier = sums.select("_pid", group, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in counts])
    within = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(earlier), ["_pid", group])
    others = [c for c in df.columns if c not in (group, order, *counts)]
    return joined.select(group, order, *others, *[(F.sum(c).over(within) + F.col(f"_{c}")).alias(c) for c in counts])

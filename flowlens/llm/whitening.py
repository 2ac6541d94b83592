"""Whitening of vectors: their leading principal components, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowlens.llm.leading_eigenvectors import leading_eigenvectors
from flowlens.session import scratch_path, ship_package

#: Partial covariances are merged in so many groups before Spark's driver adds those up.
MERGE_GROUPS = 16
MOMENTS = "n long, sums array<long>, means array<double>, scatter array<double>"
#: Entries beyond this size don't fit a long when scaled.
LARGEST = float(1 << 40)


@dataclass
class Moments:
    """Number, exact sums, means and centred scatter matrix of vectors."""

    n: int
    sums: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """Both together; the difference of the means moves each scatter to the common mean."""
        n, apart = self.n + other.n, other.means - self.means
        scatter = self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, self.sums + other.sums, self.means + apart * (other.n / n), scatter)

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        sums = rows.sum(0) if rows.dtype.kind == "i" else np.zeros(rows.shape[1], np.int64)
        means = sums / len(rows) if rows.dtype.kind == "i" else rows.mean(0)
        centred = rows - means
        means = means + centred.mean(0)
        return cls(len(rows), sums, means, centred.T @ centred)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _row(total: Moments | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        columns = [pa.array([total.n], pa.int64()), pa.array([total.sums.tolist()], pa.list_(pa.int64())),
                   pa.array([total.means.tolist()], pa.list_(pa.float64())), pa.array([total.scatter.ravel().tolist()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["n", "sums", "means", "scatter"])


def _added(parts: Iterator[Moments]) -> Moments | None:
    total = None
    for part in parts:
        total = part if total is None else total + part
    return total


def _stored(rows: list[dict]) -> Iterator[Moments]:
    for row in rows:
        width = len(row["means"])
        yield Moments(row["n"], np.array(row["sums"], np.int64), np.array(row["means"]), np.array(row["scatter"], float).reshape(width, width))


def moments(vectors: DataFrame, projected=None) -> Moments | None:
    """Moments of the column ``vector``, or of its projection; None without rows.

    Each partition is reduced to one matrix. A few tasks add these up, so that Spark's
    driver receives ``MERGE_GROUPS`` matrices, however many partitions there are.
    """
    change = projected or (lambda rows: rows)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _row(_added(Moments.of(change(_matrix(batch.column("vector")))) for batch in batches if len(batch)))

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_row(_added(_stored(table.to_pylist()))))

    parts = vectors.select("vector").mapInArrow(reduce, MOMENTS).withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
    merged = parts.groupBy("part").applyInArrow(lambda table: merge(table.drop("part")), MOMENTS).collect()
    return _added(_stored([row.asDict() for row in merged]))


def scaled(vector: str | Column, factor: int = 64, offset: int = 1_000_000) -> Column:
    """floor(factor * x) + offset of each entry as a long; null if the vector or an entry is null, not finite or beyond ``LARGEST``."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST)
    return F.when(~F.exists(vector, unusable), F.transform(vector, lambda x: F.floor(x.cast("double") * factor) + offset))


def _whitened(batches: Iterator[pa.RecordBatch], fit: Moments, projection: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _matrix(batch.column("vector")) if len(batch) else np.zeros((0, len(fit.sums)), np.int64)
        apart = fit.n * rows - fit.sums
        deviation = (apart ** 2).sum(1)
        too_large = (apart.astype(float) ** 2).sum(1) >= 2.0 ** 63
        values = (rows - fit.sums / fit.n) @ projection
        ends = np.arange(len(rows) + 1, dtype=np.int32) * projection.shape[1]
        yield pa.RecordBatch.from_arrays(
            [*(c for c, name in zip(batch.columns, batch.schema.names) if name != "vector"), pa.array(deviation, mask=too_large),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
            [*(name for name in batch.schema.names if name != "vector"), "deviation", "whitened"])


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """The leading components of each vector, scaled so that the different vectors have covariance one.

    ``vectors`` has an ``id`` and ``vector``, an array of longs as :func:`scaled` makes it.
    Returns a row for each of them and each component up to ``count``: id, component (from
    1, by falling variance), n (different vectors), deviation (squared distance from the
    mean times n squared, exact; null where no long holds it), whitened, explained (the
    component's share of the variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity at most).

    Repeated vectors count once for the means and the covariance, but each row has its
    result. Rows with a null vector take no part; a null id is kept. Vectors are filled
    with zeros up to the longest. Components without variance are left out, so equal
    vectors, a single one or an empty table give no rows. Sums must stay below 2^63.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where("vector is not null").select("id", "vector")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    path = scratch_path(spark, "different-vectors")
    usable.select("vector").distinct().write.parquet(path)
    different = spark.read.parquet(path)
    fit = moments(different) if width else None
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)
    covariance = fit.scatter / fit.n
    values, directions = leading_eigenvectors(covariance, count)
    real = values > width * np.finfo(float).eps * np.trace(covariance)
    if not real.any():
        return spark.createDataFrame([], schema)
    values, projection = values[real], directions[:, real] / np.sqrt(values[real])
    mean = fit.sums / fit.n
    check = moments(different, lambda rows: (rows - mean) @ projection)
    error = float(np.abs(check.scatter / check.n - np.eye(len(values))).max())
    sent = spark.sparkContext.broadcast((Moments(fit.n, fit.sums, fit.means, np.zeros((0, 0))), projection))
    rows = usable.mapInArrow(lambda batches: _whitened(batches, *sent.value), "id long, deviation long, whitened array<double>")
    explained = F.array(*[F.lit(float(value / np.trace(covariance))) for value in values])
    return rows.select("id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "id", (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"))

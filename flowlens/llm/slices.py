"""Documents in slices of neighbouring ids, and hashes exchanged between slices by bucket.

Comparing all documents at once takes three kinds of tasks: one for each slice that
hashes its texts, one for each bucket of hashes that sees which slices share some,
and again one for each slice that uses what its buckets found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowlens.llm.tables import text_or_empty
from flowlens.llm.words import mix

SLICE_DOCUMENTS = 512
SLICE_BYTES = 8 << 20
#: Slices whose hashes one bucket holds in full, about.
BUCKET_SLICES = 8
#: The last bits of a slice's number are 0, or count the parts of an id whose rows fill several slices.
PART_BITS = 24
NULL_ID = -(1 << 63)


def _filled(stretches: Iterable[tuple[int, float]]) -> Iterator[tuple[int, float]]:
    """Join neighbouring stretches, given as first id and weight, while they weigh up to 1 together."""
    first, total = None, 0.0
    for start, weight in stretches:
        if first is not None and total + weight > 1:
            yield first, total
            first, total = None, 0.0
        first = start if first is None else first
        total += weight
    if first is not None:
        yield first, total


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = ((i, w) for batch in batches for i, w in zip(batch.column("id").to_pylist(), batch.column("weight").to_pylist()))
    for first, weight in _filled(ids):
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([weight], pa.float64())], ["id", "weight"])


def sliced(docs: DataFrame) -> tuple[DataFrame, int]:
    """(slice, doc_id, text) with slices in the order of ids, and the number of bits that name a bucket.

    A null id counts as the least one. A slice holds up to ``SLICE_DOCUMENTS`` rows
    and ``SLICE_BYTES`` of text, however ids are spaced. Rows with one id share a
    slice, unless they are too many: then their texts are dealt by hash over parts,
    which :func:`seen_earlier` orders by where hashes start. Spark's driver holds
    the first id of each slice.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    weight = F.greatest(F.count(F.lit(1)) / F.lit(SLICE_DOCUMENTS), F.sum(F.octet_length(text_or_empty())) / F.lit(SLICE_BYTES))
    ids = docs.groupBy(key.alias("id")).agg(weight.alias("weight"))
    found = ids.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_stretches, "id long, weight double").collect()
    slices = list(_filled(sorted((row.id, row.weight) for row in found))) or [(NULL_ID, 0.0)]
    firsts = np.array([first for first, _ in slices], np.int64)
    parts = np.array([math.ceil(weight) if weight > 1 else 0 for _, weight in slices], np.int64)

    @F.arrow_udf("long")
    def number(ids: pa.Array, hashes: pa.Array) -> pa.Array:
        at = np.maximum(np.searchsorted(firsts, ids.to_numpy(zero_copy_only=False), "right") - 1, 0)
        part = np.where(parts[at] > 0, 1 + hashes.to_numpy(zero_copy_only=False) % np.maximum(parts[at], 1), 0)
        return pa.array((at << PART_BITS) + part, pa.int64())

    bits = max(0, (int(np.maximum(parts, 1).sum()) // BUCKET_SLICES).bit_length())
    return docs.select(number(key, F.xxhash64(text_or_empty())).alias("slice"), F.col("doc_id").cast("long").alias("doc_id"),
                       text_or_empty().alias("text")), bits


def bucket_bounds(ordered: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket starts in ascending hashes, whose first ``bits`` bits name their bucket."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(ordered, edges), [len(ordered)]]).astype(np.int64)


def short_hashes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after those that name the bucket."""
    return (hashes >> np.uint64(32 - bits)).astype(np.uint32)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """values[bounds[i]:bounds[i + 1]] as one list per row."""
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(values)).cast(pa.list_(pa.array(values).type))


def flat(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the length of each list; null lists are empty."""
    if not len(column):
        return np.zeros(0, kind), np.zeros(0, np.int64)
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).view(kind), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def first_places(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each hash, the least place at which it occurs."""
    order = np.lexsort((places, hashes))
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    out = np.empty(len(hashes), places.dtype)
    out[order] = places[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(hashes) else out
    return out


def part_starts(number: int, hashes: np.ndarray, starts: np.ndarray, chosen: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """By bucket, where the chosen hashes of a slice start first; null unless the slice is a part of one id's rows."""
    if number & ((1 << PART_BITS) - 1):
        return lists(first_places(hashes, starts)[chosen].astype(np.int32), bounds)
    return pa.nulls(len(bounds) - 1, pa.list_(pa.int32()))


def seen_earlier(rows: pa.Table, column: str) -> np.ndarray:
    """Which of one bucket's hashes stand in an earlier slice too, or further to the front in another part of the same id."""
    hashes, lengths = flat(rows[column], np.int64)
    slices = np.repeat(rows["slice"].to_numpy(), lengths)
    places = slices >> PART_BITS << 32
    in_part = np.repeat(rows["starts"].is_valid().to_numpy(), lengths)
    if not in_part.any():
        return places > first_places(hashes, places)
    places[in_part] += flat(rows["starts"], np.int32)[0]
    # A part may come in several rows; its first place counts for all of them.
    own = first_places(mix(hashes.view(np.uint64)) ^ mix(slices.view(np.uint64)), places)
    return own > first_places(hashes, places)


def seen_in_earlier_slices(rows: pa.Table) -> pa.Table:
    """Of one bucket's hashes (slice, hashes, starts), those of each slice that stand earlier in another."""
    hashes, lengths = flat(rows["hashes"], np.int64)
    again = seen_earlier(rows, "hashes")
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    counts = np.concatenate([[0], np.cumsum(again)])[bounds]
    return pa.table({"slice": rows["slice"], "hashes": lists(hashes[again], counts)})

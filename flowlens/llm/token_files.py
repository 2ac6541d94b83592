"""Token files: the ids of all documents in order, compressed in shards that can be read by themselves.

The files are Parquet with one row for each shard of about a megabyte of text:

- ``part``, ``start``: the range of documents it belongs to, and how many ids of that range come before it
- ``doc_ids``, ``doc_lengths``: its documents and how many ids each has, end id included
- ``first_rule``, ``rules``, ``rule_lengths``, ``symbols``: the grammar of its ids, see
  :mod:`flowlens.llm.pair_grammar`; the last three hold little-endian unsigned 32-bit numbers
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from flowlens.llm.pair_grammar import Grammar, compress, decode
from flowlens.llm.pieces import PieceTokens
from flowlens.llm.tables import text_or_empty
from flowlens.session import ship_package

SHARD_BYTES = 1 << 20
SHARD_SCHEMA = ("part int, start long, doc_ids array<long>, doc_lengths array<int>, first_rule long, "
                "rules binary, rule_lengths binary, symbols binary")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceTokens:
    """The tokenizer of a worker process, which keeps the words it has met from task to task."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for piece, number in tokenizer.get_vocab().items():
        sizes[number] = len(piece)
    return PieceTokens(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], sizes)


def _shards(batches: Iterator[pa.RecordBatch], definition, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, start = _encoder(definition.value), 0
    first_rule = max(len(encoder.sizes), end_id + 1)
    for batch in batches:
        filled = pc.binary_length(batch.column("text")).to_numpy().cumsum() // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(filled)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            ids, bounds = encoder.encode(batch.column("text")[a:b])
            ended = np.insert(ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, b - a + 1)
            grammar, _ = compress(ended, ends, first_rule)
            numbers = [x.astype("<u4").tobytes() for x in (grammar.rules, grammar.lengths, grammar.symbols)]
            row = {"part": TaskContext.get().partitionId(), "start": start, "doc_ids": batch.column("doc_id")[a:b].to_pylist(),
                   "doc_lengths": np.diff(ends, prepend=0).tolist(), "first_rule": first_rule,
                   "rules": numbers[0], "rule_lengths": numbers[1], "symbols": numbers[2]}
            start += len(ended)
            yield pa.RecordBatch.from_pylist([row], SHARDS)


SHARDS = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int32())),
                    ("first_rule", pa.int64()), ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of ``doc_id``.

    A null or empty text has the end id only. A null ``doc_id`` comes first; rows with
    one id are ordered by a hash of their texts. An empty table gives files without
    shards. Texts that look like special tokens are ordinary text. ``tokenizer`` is the
    JSON file of a byte-level tokenizer on the machine of the Spark driver; ``path`` is
    a new folder that all executors reach.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(lambda batches: _shards(batches, definition, end_id), SHARD_SCHEMA).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of token files, ``start`` counted from the very first id; Spark's driver holds a number for each part."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    parts, before = [], 0
    for part, size in sorted(sizes.collect()):
        parts.append((part, before))
        before += size
    offsets = spark.createDataFrame(parts, "part int, before long")
    return shards.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def shard_grammar(row: dict) -> Grammar:
    numbers = lambda name: np.frombuffer(row[name], "<u4")
    return Grammar(row["first_rule"], numbers("rules").reshape(-1, 2), numbers("rule_lengths"), numbers("symbols"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode(shard_grammar(row)).astype("<u4")
            bounds = np.append(0, np.cumsum(row["doc_lengths"], dtype=np.int64))
            texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]), pa.array(np.diff(bounds)), texts.cast(pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of token files: doc_id, start (the number of ids before it), n_tokens and ``ids`` as 32-bit numbers."""
    return read_shards(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, whatever documents they belong to, decoding little more than those."""
    length = F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    rows = read_shards(spark, path).where((F.col("start") < stop) & (F.col("start") + length > start)).orderBy("start").collect()
    found = [decode(shard_grammar(row.asDict()), max(0, start - row.start), stop - row.start) for row in rows]
    return np.concatenate([*found, np.zeros(0, np.uint32)])

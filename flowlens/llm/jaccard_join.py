"""Similarity join of documents on word n-grams: groups of documents linked by their Jaccard similarity.

Equal sets are merged first. MinHash bands then route sets that may be linked to the
same tile, and in each tile a signature tree joined with itself finds the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowlens.llm.components import connected
from flowlens.llm.signature_tree import join_groups
from flowlens.llm.tables import kept, text_or_empty
from flowlens.llm.words import BYTE_CODES, LOWER_ASCII, mix, run_hashes, span_hashes, text_slices, words
from flowlens.session import ship_package

#: Hashes in one band. Texts that only share a passage hardly ever agree in so many.
BAND_ROWS = 8
#: Chance that a pair just at the threshold shares no band.
MISS_CHANCE = 1e-6
#: Sets that one task joins at a time.
TILE_SETS = 1500


def bands_for(percent: int) -> int:
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the different word n-grams of each text, A-Z in lower case.

    A text with fewer words has its whole sequence as one; one without words, none.
    """
    for _, _, data, bounds in text_slices(texts):
        data = LOWER_ASCII[data]
        starts, ends, first = words(data, bounds)
        hashes = span_hashes(BYTE_CODES[data], starts, ends)
        runs, found = run_hashes(hashes, first, length)
        cuts = np.searchsorted(runs, first)
        for k in range(len(first) - 1):
            if first[k] == first[k + 1]:
                yield np.zeros(0, np.uint64)
            elif cuts[k] == cuts[k + 1]:
                yield span_hashes(hashes[first[k]:first[k + 1]], np.array([0]), np.array([first[k + 1] - first[k]]))
            else:
                yield np.unique(found[cuts[k]:cuts[k + 1]])


def _band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key for each band: a hash of the band's least values under its hash functions."""
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for cut in range(0, len(short), 256):
        part = short[cut:cut + 256, None] * factors
        np.minimum(least, (part ^ (part >> np.uint32(15))).min(0), out=least)
    grouped = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    ends = np.arange(1, len(grouped) + 1) * BAND_ROWS
    return span_hashes(mix(grouped.ravel()), ends - BAND_ROWS, ends) + np.arange(len(grouped), dtype=np.uint64)


def _describe(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(1).integers(0, 1 << 31, bands_for(percent) * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in batches:
        sizes, nodes, bands = [], [], []
        for shingles in shingle_sets(batch.column("text"), length):
            sizes.append(len(shingles))
            nodes.append((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))
            bands.append(_band_keys(shingles, factors).astype(np.int64) if len(shingles) else np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, bands)])
        keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*bands, np.zeros(0, np.int64)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.int64)), keys],
            ["doc_id", "text_key", "n_shingles", "node", "bands"])


def _join_tile(tile: pd.DataFrame, length: int, percent: int) -> pd.DataFrame:
    """Links of one tile as (a, b): each set with the first one of its group."""
    tile = tile.sort_values(["family", "node"]).drop_duplicates("node")
    sets = list(shingle_sets(pa.array(tile["text"], pa.string()), length))
    nodes = tile["node"].to_numpy()
    return pd.DataFrame({"a": nodes, "b": nodes[join_groups(sets, percent)]})


def _tiles(members: DataFrame) -> DataFrame:
    """Deal families into tiles: small ones share a tile, a large one is cut into several, each with the family's first set."""
    sizes = kept(members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / TILE_SETS).alias("cuts")))
    own = F.array(F.pmod(F.xxhash64("node"), F.col("cuts")))
    every = F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)
    shared = F.pmod(F.xxhash64("family"), F.lit(max(1, members.count() // TILE_SETS)))
    return members.join(sizes, "family").withColumn("cut", F.explode(F.when(F.col("node") == F.col("family"), every).otherwise(own))).withColumn(
        "tile", F.when(F.col("cuts") == 1, F.xxhash64(shared)).otherwise(F.xxhash64("family", "cut")))


def _tiles_of_strays(tiles: DataFrame, found: DataFrame) -> DataFrame:
    """For families in several tiles: their sets not yet connected with the family's first, against all tiles of the family."""
    cut = tiles.where("cuts > 1 and node != family")
    strays = cut.join(found, cut["node"] == found["a"]).where("b != family").select(cut["*"])
    counts = kept(strays.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / TILE_SETS).alias("stray_cuts")))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    ours = strays.join(counts, "family").withColumn("stray_cut", F.pmod(F.xxhash64("node"), F.col("stray_cuts"))).withColumn("cut", upto("cuts"))
    others = cut.join(counts, "family").withColumn("stray_cut", upto("stray_cuts"))
    return ours.unionByName(others).withColumn("tile", F.xxhash64("family", "cut", "stray_cut"))


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of at least ``percent`` Jaccard similarity on ``length``-word shingles.

    ``docs`` needs doc_id and text. Returns for each row doc_id, text_key (a hash of
    the text), n_shingles, component_id (the least doc_id reachable through links)
    and is_first (whether the row stands for its group). A null text, or one without
    words, has no shingles and is linked with nothing; a text shorter than a shingle
    counts as one. Repeated rows are linked like other equal texts. A link just at
    the threshold is missed with a chance of ``MISS_CHANCE``, a closer one with a
    much smaller one.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).withColumn("text_key", F.xxhash64("text"))
    described = kept(keyed.mapInArrow(lambda b: _describe(b, length, percent),
                                      "doc_id long, text_key long, n_shingles long, node long, bands array<long>"))
    sets = described.where("n_shingles > 0")
    banded = sets.select("node", F.explode("bands").alias("band"))
    hubs = kept(banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").select("band", "hub"))
    families = connected(banded.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    families = kept(families.union(families.select("root", "root").distinct()).toDF("node", "family"))
    holders = sets.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("holder"))
    members = kept(families.join(holders, "node").select("node", "family", "holder.*"))

    def links(tiles: DataFrame) -> DataFrame:
        same = keyed["doc_id"].eqNullSafe(tiles["doc_id"]) & (keyed["text_key"] == tiles["text_key"])
        return kept(keyed.join(tiles, same).select("tile", "family", "node", "text").groupBy("tile").applyInPandas(
            lambda tile: _join_tile(tile, length, percent), "a long, b long"))

    tiles = kept(_tiles(members))
    found = links(tiles)
    strays = kept(_tiles_of_strays(tiles, found))
    if not strays.isEmpty():
        found = found.union(links(strays))
    roots = connected(found)
    rooted = kept(sets.join(roots, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("root", "node").alias("root")))
    groups = kept(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "text_key")).alias("first")))
    linked = rooted.join(groups, "root").select("doc_id", "text_key", "n_shingles", "component_id",
                                                (F.struct("doc_id", "text_key").eqNullSafe(F.col("first"))).alias("is_first"))
    alone = described.where("n_shingles = 0").select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("is_first"))
    return linked.unionByName(alone)


def keep_first(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of :func:`similar_groups`, with all columns; repeated rows count as one document."""
    firsts = similar_groups(docs, length, percent).where("is_first").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(text_or_empty()))
    same = keyed["doc_id"].eqNullSafe(firsts["_id"]) & (keyed["_text_key"] == firsts["_key"])
    return keyed.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")

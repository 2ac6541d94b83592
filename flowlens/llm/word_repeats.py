"""Removing passages of words that stand earlier in the corpus, by fixed-block anchors.

Reference blocks of 10 words, cut end to end from every text, are the index. Every
rolling window of 10 words probes it. A passage of 20 words that occurs twice holds a
whole reference block where it occurs first, so each repeat has a hit; around the
hits, repeats are extended to their full length by comparing runs of 20 words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.slices import bucket_bounds, contained, first_places, flat, lists, part_starts, seen_in_earlier_slices, short_hashes, sliced
from flowlens.llm.words import run_hashes, text_slices, word_hashes
from flowlens.session import ship_package


def _texts_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of several texts, and each text's first word."""
    parts, firsts, done = [], [np.zeros(1, np.int64)], 0
    for _, _, data, bounds in text_slices(texts):
        hashes, first = word_hashes(data, bounds)
        parts.append(hashes)
        firsts.append(first[1:] + done)
        done += len(hashes)
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), np.concatenate(firsts)


def _blocks_and_windows(texts: pa.Array, block: int) -> tuple[np.ndarray, ...]:
    """Words, first words, and start, hash and reference mark of every window of ``block`` words."""
    hashes, first = _texts_words(texts)
    starts, windows = run_hashes(hashes, first, block)
    offset = starts - np.repeat(first[:-1], np.diff(first))[starts]
    return hashes, first, starts, windows, offset % block == 0


def _index_and_probes(batches: Iterator[pa.RecordBatch], block: int, bits: int) -> Iterator[pa.RecordBatch]:
    """For each slice and bucket: short hashes of reference blocks, and of all windows, which probe them."""
    for batch in batches:
        batch, at = batch.sort_by("slice"), 0
        for number, rows in groupby(batch.column("slice").to_pylist()):
            count = sum(1 for _ in rows)
            _, _, _, windows, reference = _blocks_and_windows(batch.column("text").slice(at, count), block)
            at += count
            columns = []
            for hashes in (np.unique(windows[reference]), np.unique(windows)):
                columns.append(lists(short_hashes(hashes, bits).view(np.int32), bucket_bounds(hashes, bits)))
            buckets = np.arange(1 << bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.int64()), pa.array(np.full(len(buckets), number), pa.int64()), *columns],
                ["bucket", "slice", "blocks", "probes"]).filter(pa.array(np.diff(bucket_bounds(hashes, bits)) > 0))


def _hits(rows: pa.Table, bits: int) -> pa.Table:
    """Of one bucket: the hashes of each slice that are a reference block somewhere and occur in another slice too."""
    blocks, _ = flat(rows["blocks"], np.uint32)
    probes, lengths = flat(rows["probes"], np.uint32)
    ordered = np.sort(probes)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = contained(probes, shared[contained(shared, np.unique(blocks))])
    bounds = np.concatenate([[0], np.cumsum(hit)])[np.concatenate([[0], np.cumsum(lengths)])]
    bucket = int(rows["bucket"][0].as_py())
    return pa.table({"slice": rows["slice"], "hits": lists((probes[hit].astype(np.int64) | (bucket << 32)), bounds)})


def _runs_at_hits(docs: pa.Table, hits: pa.Table, block: int, length: int, bits: int) -> pa.Table:
    """Hashes of one slice's runs of ``length`` words that hold a hit, by bucket."""
    hashes, first, starts, windows, reference = _blocks_and_windows(docs["text"], block)
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    known = np.sort(flat(hits["hits"], np.int64)[0])
    hit = contained((windows >> np.uint64(32 - bits)).astype(np.int64), known) | contained(windows, np.intersect1d(twice, windows[reference]))
    upto = np.zeros(len(hashes) + 1, np.int64)
    upto[starts[hit] + 1] = 1
    upto = np.cumsum(upto)
    runs, found = run_hashes(hashes, first, length)
    held = upto[runs + length - block + 1] > upto[runs]
    runs, found = runs[held], found[held]
    hashes, chosen = np.unique(found, return_index=True)
    bounds = bucket_bounds(hashes, bits)
    number = docs["slice"][0].as_py() if len(docs) else 0
    starts = runs - first[np.searchsorted(first, runs, "right") - 1]
    return pa.table({"bucket": pa.array(np.arange(1 << bits), pa.int64()), "slice": pa.array(np.full(1 << bits, number), pa.int64()),
                     "hashes": lists(hashes.view(np.int64), bounds), "starts": part_starts(number, found, starts, chosen, bounds)})


def _remove(docs: pa.Table, seen: pa.Table, length: int) -> pa.Table:
    """One slice's texts without the words of runs that start earlier."""
    hashes, first = _texts_words(docs["text"])
    runs, found = run_hashes(hashes, first, length)
    ids = docs["doc_id"].fill_null(-(1 << 63)).to_numpy()
    text_of = np.repeat(np.arange(len(ids)), np.diff(first))[runs]
    # Places order runs by document, then start. Rows with one id have the same places.
    places = np.unique(ids, return_inverse=True)[1][text_of] * (len(hashes) + 1) + runs - first[text_of]
    repeated = contained(found.view(np.int64), np.sort(flat(seen["hashes"], np.int64)[0])) | (places > first_places(found, places))
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, runs[repeated], 1)
    np.add.at(edges, runs[repeated] + length, -1)
    left = np.cumsum(edges)[:-1] == 0
    kept = [b" ".join(compress(text.as_py().encode().split(), left[first[k]:first[k + 1]].tolist())).decode()
            for k, text in enumerate(docs["text"])]
    removed = np.diff(np.concatenate([[0], np.cumsum(~left)])[first])
    return pa.table({"doc_id": docs["doc_id"], "text": pa.array(kept, pa.string()), "n_words": pa.array(np.diff(first), pa.int64()),
                     "n_removed": pa.array(removed, pa.int64())})


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word inside a run of ``length`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or in the same one further to
    the front; a null doc_id is the smallest. Runs are looked for in the texts as
    given, within one text each. Returns doc_id, text (the words left, joined by
    single spaces), n_words and n_removed for each row. Null and empty texts have no
    words. Rows that repeat a doc_id are the same document, so their equal runs at
    equal places don't count as earlier. Runs are compared by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    block = (length + 1) // 2
    texts, bits = sliced(docs)
    probes = texts.mapInArrow(lambda b: _index_and_probes(b, block, bits), "bucket long, slice long, blocks array<int>, probes array<int>")
    hits = probes.groupBy("bucket").applyInArrow(lambda t: _hits(t, bits), "slice long, hits array<long>")
    by_slice = texts.groupBy("slice")
    runs = by_slice.cogroup(hits.groupBy("slice")).applyInArrow(
        lambda d, h: _runs_at_hits(d, h, block, length, bits), "bucket long, slice long, hashes array<long>, starts array<int>")
    seen = runs.groupBy("bucket").applyInArrow(seen_in_earlier_slices, "slice long, hashes array<long>")
    return by_slice.cogroup(seen.groupBy("slice")).applyInArrow(
        lambda d, s: _remove(d, s, length), "doc_id long, text string, n_words long, n_removed long")

"""Removing strings of bytes that stand earlier in the corpus, with suffix arrays.

Every string of 100 bytes has an anchor: the place in it whose next 40 bytes have the
least hash. Equal strings have equal anchors, so it is enough to compare the
surroundings of equal anchors. Surroundings known from an earlier slice are removed
outright; of those that differ, a suffix array finds the strings they share. An
anchor with very many different surroundings, such as the edge of a passage that
stands in every third document, would fill one task: the hashes of its strings are
exchanged between slices instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowlens.llm.slices import (bucket_bounds, contained, first_places, flat, lists, part_starts, seen_earlier, seen_in_earlier_slices,
                                 short_hashes, sliced)
from flowlens.llm.suffix_order import suffix_array
from flowlens.llm.words import BYTE_CODES, mix, span_hashes, text_slices, window_hashes
from flowlens.session import ship_package

#: Bytes that are hashed to choose and to compare anchors.
ANCHOR_BYTES = 40
#: Bytes that one suffix array sorts, about.
SORTED_BYTES = 12_000
#: Different surroundings from which on an anchor is crowded.
CROWD = 1000


class Surroundings(NamedTuple):
    """Longest runs of strings with one anchor. Starts count from each text's first byte."""

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _surroundings(texts: pa.Array, length: int) -> Surroundings:
    parts = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2]
    for row, _, data, bounds in text_slices(texts):
        sizes = np.diff(bounds)
        if len(data) < length or not (sizes >= length).any():
            continue
        codes, place_bits = BYTE_CODES[data], np.uint64(len(data).bit_length())
        hashes = window_hashes(codes, ANCHOR_BYTES)
        # Hashes end in their place, so the least one of a stretch names its own place and ties go to the first.
        least = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
        reach, width = 1, length - ANCHOR_BYTES + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        strings = np.flatnonzero(np.arange(length, len(least) + length) <= np.repeat(bounds[1:], sizes)[:len(least)])
        anchors = (least[strings] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        new = np.ones(len(strings), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text_of[strings[1:]] != text_of[strings[:-1]])
        first = np.flatnonzero(new)
        starts, counts = strings[first], np.diff(np.append(first, len(strings)))
        # The least hashes are all small: mixed again, they spread evenly over the buckets.
        parts.append((text_of[starts] + row, starts - bounds[text_of[starts]], counts, mix(hashes[anchors[first]]),
                      span_hashes(codes, starts, starts + counts + length - 1)))
    return Surroundings(*map(np.concatenate, zip(*parts)))


def _document_places(docs: pa.Table, found: Surroundings) -> np.ndarray:
    """Numbers that order surroundings by doc_id, then start; rows with one id share their numbers."""
    rank = np.unique(docs["doc_id"].fill_null(-(1 << 63)).to_numpy(), return_inverse=True)[1]
    return (rank[found.text] << 40) + found.start


def _describe(batches: Iterator[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """For each slice and bucket of anchors: short hashes of anchors, and of what surrounds each."""
    for batch in batches:
        batch, at = batch.sort_by("slice"), 0
        for number, rows in groupby(batch.column("slice").to_pylist()):
            count = sum(1 for _ in rows)
            found = _surroundings(batch.column("text").slice(at, count), length)
            at += count
            chosen = np.unique(found.content, return_index=True)[1]
            chosen = chosen[np.argsort(found.anchor[chosen], kind="stable")]
            anchors = found.anchor[chosen]
            bounds = bucket_bounds(anchors, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(1 << bits), pa.int64()), pa.array(np.full(1 << bits, number), pa.int64()),
                 lists(short_hashes(anchors, bits).view(np.int32), bounds), lists(found.content[chosen].view(np.int64), bounds),
                 part_starts(number, found.content, found.start, chosen, bounds)],
                ["bucket", "slice", "anchors", "contents", "starts"]).filter(pa.array(np.diff(bounds) > 0))


def _compare(rows: pa.Table, crowd: int) -> pa.Table:
    """Of one bucket, for each slice: contents that an earlier slice has, and new ones whose anchor has others too, a few or a crowd."""
    anchors, lengths = flat(rows["anchors"], np.uint32)
    contents, _ = flat(rows["contents"], np.int64)
    seen = seen_earlier(rows, "contents")
    order = np.lexsort((contents, anchors))
    new = np.ones(len(order), bool)
    new[1:] = (anchors[order][1:] != anchors[order][:-1]) | (contents[order][1:] != contents[order][:-1])
    pairs = anchors[order][new]
    others = (np.searchsorted(pairs, anchors, "right") - np.searchsorted(pairs, anchors)) - 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    part = lambda chosen: lists(contents[chosen], np.concatenate([[0], np.cumsum(chosen)])[bounds])
    return pa.table({"slice": rows["slice"], "seen": part(seen), "unclear": part(~seen & (others > 0) & (others < crowd)),
                     "crowded": part(~seen & (others >= crowd))})


def _first_with(found: Surroundings, places: np.ndarray, contents: pa.ChunkedArray) -> np.ndarray:
    """Rows of one slice's surroundings with the given contents, each content where it stands first."""
    wanted = contained(found.content.view(np.int64), np.sort(flat(contents, np.int64)[0]))
    chosen = np.flatnonzero(wanted & (places == first_places(found.content, places)))
    return chosen[np.unique(found.content[chosen], return_index=True)[1]]


def _bytes_of(docs: pa.Table, found: Surroundings, chosen: np.ndarray, length: int) -> list[bytes]:
    raw = {k: docs["text"][int(k)].as_py().encode() for k in np.unique(found.text[chosen])}
    return [raw[t][s:s + n + length - 1] for t, s, n in zip(found.text[chosen].tolist(), found.start[chosen].tolist(), found.strings[chosen].tolist())]


def _string_hashes(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all strings of ``length`` bytes in the parts, with the part and the offset of each."""
    counts = np.array([len(part) - length + 1 for part in parts], dtype=np.int64)
    part_of = np.repeat(np.arange(len(parts)), counts)
    offsets = np.arange(len(part_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum(counts + length - 1) - (counts + length - 1)
    starts = begins[part_of] + offsets
    return span_hashes(BYTE_CODES[np.frombuffer(b"".join(parts), np.uint8)], starts, starts + length), part_of, offsets


def _unclear_texts(docs: pa.Table, answers: pa.Table, length: int, bits: int) -> pa.Table:
    """What one slice has to compare further, by bucket: the bytes of unclear surroundings, and hashes of the strings in crowded ones.

    Buckets of hashes are numbered from -1 down.
    """
    found = _surroundings(docs["text"], length)
    places = _document_places(docs, found)
    chosen = _first_with(found, places, answers["unclear"])
    anchors = found.anchor[chosen]
    rows = pa.table({
        "bucket": pa.array((anchors >> np.uint64(64 - bits - 2)).astype(np.int64)),
        "slice": docs["slice"].take(pa.array(found.text[chosen])), "doc_id": docs["doc_id"].take(pa.array(found.text[chosen])),
        "start": pa.array(found.start[chosen], pa.int64()), "anchor": pa.array(anchors.view(np.int64)),
        "content": pa.array(found.content[chosen].view(np.int64)), "bytes": pa.array(_bytes_of(docs, found, chosen, length), pa.binary()),
        "hashes": pa.nulls(len(chosen), pa.list_(pa.int64())), "starts": pa.nulls(len(chosen), pa.list_(pa.int32()))})
    crowded = _first_with(found, places, answers["crowded"])
    if not len(crowded):
        return rows
    strings, part_of, offsets = _string_hashes(_bytes_of(docs, found, crowded, length), length)
    hashes, first = np.unique(strings, return_index=True)
    number, bounds = docs["slice"][0].as_py(), bucket_bounds(hashes, bits)
    strings = pa.table({"bucket": pa.array(-1 - np.arange(1 << bits), pa.int64()), "slice": pa.array(np.full(1 << bits, number), pa.int64()),
                        "hashes": lists(hashes.view(np.int64), bounds),
                        "starts": part_starts(number, strings, found.start[crowded][part_of] + offsets, first, bounds)})
    return pa.concat_tables([rows, strings], promote_options="default")


def repeated_strings(parts: list[bytes], documents: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each part, the offsets of its strings of ``length`` bytes that start earlier in another part."""
    data = np.frombuffer(b"\0".join(parts), np.uint8)
    sizes = np.array([len(part) for part in parts])
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    # Parts end in a symbol that is less than any byte.
    text = data.astype(np.int16)
    text[begins[1:] - 1] = -1
    order = np.array(suffix_array(text.tolist()), dtype=np.int64)
    part_of = np.searchsorted(begins, order, "right") - 1
    inside = order - begins[part_of] + length <= sizes[part_of]
    order, part_of = order[inside], part_of[inside]
    # Equal strings are neighbours in the suffix array.
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for cut in range(1, len(order), 20_000):
        rows = strings[order[cut - 1:cut + 20_000]]
        new[cut:cut + 20_000] = (rows[1:] != rows[:-1]).any(1)
    offsets = order - begins[part_of]
    place = (np.unique(documents, return_inverse=True)[1][part_of] << 40) + starts[part_of] + offsets
    again = place > np.minimum.reduceat(place, np.flatnonzero(new))[np.cumsum(new) - 1]
    by_part = np.argsort(part_of[again], kind="stable")
    return np.split(offsets[again][by_part], np.cumsum(np.bincount(part_of[again], minlength=len(parts)))[:-1])


def _with_shared_strings(rows: pa.Table, length: int) -> pa.Table:
    """Surroundings in which a string may stand that others of their anchor hold too, by its hash; only those need sorting."""
    strings, part_of, _ = _string_hashes(rows["bytes"].to_pylist(), length)
    keys = strings ^ mix(rows["anchor"].to_numpy().view(np.uint64))[part_of]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = np.zeros(len(rows), bool)
    shared[part_of[counts[which] > 1]] = True
    return rows.filter(pa.array(shared))


def _shared_strings(rows: pa.Table, length: int) -> pa.Table:
    """Of one bucket, which strings start earlier: by suffix arrays under the same anchor, or by their hashes."""
    if rows["bucket"][0].as_py() < 0:
        seen = seen_in_earlier_slices(rows)
        return pa.table({"slice": seen["slice"], "seen": pa.nulls(len(seen), pa.list_(pa.int64())),
                         "offsets": pa.nulls(len(seen), pa.list_(pa.int32())), "strings": seen["hashes"]})
    rows = _with_shared_strings(rows, length).sort_by("anchor")
    anchors, sizes = rows["anchor"].to_numpy(), np.array([len(b) for b in rows["bytes"].to_pylist()])
    documents, starts = rows["doc_id"].fill_null(-(1 << 63)).to_numpy(), rows["start"].to_numpy()
    ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)) if len(rows) else []
    found, begin, total = [], 0, np.concatenate([[0], np.cumsum(sizes)])
    for k, end in enumerate(ends):
        if k + 1 == len(ends) or total[ends[k + 1]] - total[begin] > SORTED_BYTES:
            found += repeated_strings(rows["bytes"][begin:end].to_pylist(), documents[begin:end], starts[begin:end], length)
            begin = end
    some = np.array([len(f) > 0 for f in found], bool)
    return pa.table({"slice": rows["slice"], "seen": pa.array([[c] for c in rows["content"].to_pylist()], pa.list_(pa.int64())),
                     "offsets": pa.array(found, pa.list_(pa.int32())), "strings": pa.nulls(len(rows), pa.list_(pa.int64()))}).filter(pa.array(some))


def _remove(docs: pa.Table, answers: pa.Table, length: int) -> pa.Table:
    """One slice's texts without the bytes of strings that start earlier."""
    found = _surroundings(docs["text"], length)
    places = _document_places(docs, found)
    contents = found.content.view(np.int64)
    whole = answers.filter(answers["offsets"].is_null())
    seen = contained(contents, np.sort(flat(whole["seen"], np.int64)[0])) | (places > first_places(contents, places))
    crowded = np.flatnonzero(~seen & contained(contents, np.sort(flat(whole["crowded"], np.int64)[0])))
    partly = answers.filter(answers["offsets"].is_valid())
    offsets = dict(zip(flat(partly["seen"], np.int64)[0].tolist(), partly["offsets"].to_pylist()))
    texts = [text.as_py().encode() for text in docs["text"]]
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    starts = first[found.text] + found.start
    edges = np.zeros(first[-1] + 1, np.int64)
    np.add.at(edges, starts[seen], 1)
    np.add.at(edges, starts[seen] + found.strings[seen] + length - 1, -1)
    for k in np.flatnonzero(~seen & contained(contents, np.sort(np.array(list(offsets), np.int64)))):
        own = starts[k] + np.array(offsets[int(contents[k])])
        np.add.at(edges, own, 1)
        np.add.at(edges, own + length, -1)
    if len(crowded):
        hashes, part_of, own = _string_hashes(_bytes_of(docs, found, crowded, length), length)
        string_places = places[crowded][part_of] + own
        again = contained(hashes.view(np.int64), np.sort(flat(whole["strings"], np.int64)[0])) | (string_places > first_places(hashes, string_places))
        own = starts[crowded][part_of[again]] + own[again]
        np.add.at(edges, own, 1)
        np.add.at(edges, own + length, -1)
    gone = np.cumsum(edges) > 0
    begins = np.concatenate([[0], np.cumsum(gone[1:] & ~gone[:-1])]) + gone[0]
    upto = np.concatenate([[0], np.cumsum(gone)])
    kept = []
    for k, text in enumerate(texts):
        mask = gone[first[k]:first[k + 1] - 1]
        kept.append(np.frombuffer(text, np.uint8)[~mask].tobytes() if mask.any() else text)
    spans = begins[first[1:] - 1] - np.where(first[:-1] > 0, begins[first[:-1] - 1], 0)
    return pa.table({"doc_id": docs["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                     "n_removed": pa.array(np.diff(upto[first]), pa.int64()), "n_spans": pa.array(spans, pa.int64())})


def remove_repeats(docs: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or in the same one further to
    the front; a null doc_id is the smallest. Strings are looked for in the texts as
    given, as UTF-8, within one text each. Returns doc_id, kept (the bytes left,
    which may end inside a character), n_bytes, n_removed and n_spans (longest
    removed runs) for each row. A null text is empty. Rows that repeat a doc_id are
    the same document. ``length`` must be over ``ANCHOR_BYTES``. From ``crowd``
    different surroundings of one anchor on, strings are compared by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    texts, bits = sliced(docs)
    described = texts.mapInArrow(lambda b: _describe(b, length, bits), "bucket long, slice long, anchors array<int>, contents array<long>, starts array<int>")
    answers = described.groupBy("bucket").applyInArrow(
        lambda t: _compare(t, crowd), "slice long, seen array<long>, unclear array<long>, crowded array<long>")
    by_slice = texts.groupBy("slice")
    unclear = by_slice.cogroup(answers.groupBy("slice")).applyInArrow(
        lambda d, a: _unclear_texts(d, a, length, bits),
        "bucket long, slice long, doc_id long, start long, anchor long, content long, bytes binary, hashes array<long>, starts array<int>")
    shared = unclear.groupBy("bucket").applyInArrow(
        lambda t: _shared_strings(t, length), "slice long, seen array<long>, offsets array<int>, strings array<long>")
    both = answers.select("slice", "seen", F.lit(None).cast("array<int>").alias("offsets"), F.lit(None).cast("array<long>").alias("strings"),
                          "crowded").unionByName(shared.withColumn("crowded", F.lit(None).cast("array<long>")))
    return by_slice.cogroup(both.groupBy("slice")).applyInArrow(
        lambda d, a: _remove(d, a, length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")

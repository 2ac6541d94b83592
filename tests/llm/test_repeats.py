"""Removal of repeated passages, against a plain search over all windows."""

import random

import pytest

from flowlens.llm import byte_repeats, word_repeats
from flowlens.llm.slices import sliced
from flowlens.llm.suffix_order import suffix_array

ORDER = lambda doc_id: -1 if doc_id is None else doc_id


def remove_plainly(rows, length):
    """For each (doc_id, sequence): which items are covered by a window that starts earlier."""
    first = {}
    for doc_id, items in rows:
        for i in range(len(items) - length + 1):
            key = tuple(items[i:i + length])
            first[key] = min(first.get(key, (ORDER(doc_id), i)), (ORDER(doc_id), i))
    for doc_id, items in rows:
        gone = [False] * len(items)
        for i in range(len(items) - length + 1):
            if first[tuple(items[i:i + length])] < (ORDER(doc_id), i):
                gone[i:i + length] = [True] * length
        yield doc_id, gone


def odd_texts(rng):
    """Shared passages at different offsets, copies, periodic text, repeated and null ids, and texts without words."""
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (19, 20, 21, 35, 60)]
    texts = [f"{prose(rng.randint(0, 30))} {rng.choice(passages)} {prose(rng.randint(0, 30))}" for _ in range(40)]
    texts += [passages[4], passages[4], "ha " * 90, "x" * 400, "", "  \n ", None, passages[3].replace(" ", "\n\t"), prose(3000)]
    ids = [*range(len(texts) - 3), None, None, 5]
    rng.shuffle(ids)
    return list(zip(ids, texts)) + [(3, texts[0]), (3, texts[0])]


@pytest.mark.parametrize("slice_documents", [512, 3, 1])
def test_words_equal_plain_search(docs, monkeypatch, slice_documents):
    monkeypatch.setattr("flowlens.llm.slices.SLICE_DOCUMENTS", slice_documents)
    rows = odd_texts(random.Random(1))
    split = [(d, (t or "").split()) for d, t in rows]
    expected = sorted((ORDER(d), len(w), " ".join(x for x, g in zip(w, gone) if not g)) for (_, w), (d, gone) in zip(split, remove_plainly(split, 20)))
    found = word_repeats.remove_repeats(docs(*rows)).collect()
    assert sorted((ORDER(r.doc_id), r.n_words, r.text) for r in found) == expected
    assert all(r.n_removed == r.n_words - len(r.text.split()) for r in found)


@pytest.mark.parametrize("slice_documents, crowd", [(512, 1000), (3, 1000), (3, 3), (512, 1), (1, 1000), (1, 1)])
def test_bytes_equal_plain_search(docs, monkeypatch, slice_documents, crowd):
    monkeypatch.setattr("flowlens.llm.slices.SLICE_DOCUMENTS", slice_documents)
    rows = odd_texts(random.Random(2))
    split = [(d, (t or "").encode()) for d, t in rows]
    expected = []
    for (_, raw), (doc_id, gone) in zip(split, remove_plainly(split, 100)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((ORDER(doc_id), len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    found = byte_repeats.remove_repeats(docs(*rows), crowd=crowd).collect()
    assert sorted((ORDER(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)


def test_slices_hold_few_rows_however_ids_are_spaced(docs, monkeypatch):
    monkeypatch.setattr("flowlens.llm.slices.SLICE_DOCUMENTS", 8)
    monkeypatch.setattr("flowlens.llm.slices.SLICE_BYTES", 1000)
    ids = [*range(40), *range(1 << 33, (1 << 33) + 40), (1 << 63) - 1, *[None] * 40]
    rows = [(doc_id, f"text {k} " + "x" * (300 if k < 20 else 0)) for k, doc_id in enumerate(ids)]
    texts = sliced(docs(*rows))[0].collect()
    assert len(texts) == len(rows)
    by_slice = {}
    for row in texts:
        by_slice.setdefault(row.slice, []).append(row)
    # Rows without an id are dealt by hash, so their slices are only about as full as others.
    assert all(len(held) <= (8 if held[0].doc_id is not None else 20) for held in by_slice.values())
    assert all(sum(len(row.text) for row in held) <= 1000 for held in by_slice.values())
    in_order = [ORDER(row.doc_id) for number in sorted(by_slice) for row in sorted(by_slice[number], key=lambda r: ORDER(r.doc_id))]
    assert in_order == sorted(in_order)


def test_empty_tables(docs):
    assert word_repeats.remove_repeats(docs()).count() == 0
    assert byte_repeats.remove_repeats(docs()).count() == 0


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(2000):
        text = [rng.randint(0, rng.choice([0, 1, 3])) for _ in range(rng.randint(0, 20))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])

"""Groups of similar documents, against all pairs."""

import random

import pytest

from flowlens.llm import jaccard_join
from flowlens.llm.components import connected


def shingles(text, length):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def groups_of_all_pairs(rows, length, percent):
    sets = [shingles(text, length) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old = label[i]
                label = [label[j] if x == old else x for x in label]
    return {doc_id: (len(sets[i]), min(rows[k][0] for k in range(len(rows)) if label[k] == label[i])) for i, (doc_id, _) in enumerate(rows)}


def families(rng):
    """Texts in chains of small edits, so that far members are linked only through others, and odd ones."""
    rows = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([3, 25, 120, 300]))]
        for _ in range(rng.randint(1, 9)):
            words = list(words)
            words[rng.randrange(len(words))] = f"w{rng.randint(0, 500)}"
            rows.append(" ".join(words))
    rows += ["One two", "one TWO", "one", "", None, " \n", "É a b c", "é a b c"]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("length, percent, tile", [(3, 90, 1500), (5, 80, 1500), (3, 90, 4)])
def test_groups_equal_all_pairs(docs, monkeypatch, length, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile)
    rows = families(random.Random(length))
    found = jaccard_join.similar_groups(docs(*rows), length, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_of_all_pairs(rows, length, percent)


def test_keep_first_keeps_one_of_each_group(docs):
    text = "the same words stand in all of these texts"
    kept = jaccard_join.keep_first(docs((4, text), (2, text), (2, text), (9, "another text with its own words"), (7, None), (8, "")))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]
    assert "size" in kept.columns
    assert jaccard_join.keep_first(docs()).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 101: 100}

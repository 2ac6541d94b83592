"""The mix against targets worked out one source at a time."""

import random

import pytest

from flowlens.llm import mixing


def targets(sizes, repeats=3):
    """Raise a common level until all words are given out; sources stop at their limit."""
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, float(sum(sizes.values()))
    while True:
        level = left / max(1e-9, sum(w for s, w in weights.items() if s not in full))
        over = [s for s in sizes if s not in full and level * weights[s] > repeats * sizes[s]]
        if not over:
            return {s: full.get(s, level * weights[s]) for s in sizes}
        for s in over:
            full[s] = repeats * sizes[s]
            left -= full[s]


@pytest.fixture
def table(spark):
    rng = random.Random(4)
    counts = {"a": 900, "B": 40, "é": 300, None: 200, "c": 5, "d": 400}
    rows = [(k, " ".join("x" * rng.randint(1, 30)), s) for s, n in counts.items() for k in range(n)]
    return spark.createDataFrame(rows + [(1, None, "a"), (1, "", "a"), (7, "same row", "a"), (7, "same row", "a")], "doc_id long, text string, source string")


def test_sources_reach_their_targets(table):
    rows = mixing.mix_sources(table, parts=16).collect()
    sizes = {}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    expected = targets(sizes)
    assert len(rows) == table.count()
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in own) - expected[source]) <= 15, "half of the longest document"
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(table.repartition(7), parts=16).collect()))


def test_tables_without_words(docs):
    assert mixing.mix_sources(docs()).count() == 0
    assert [r.copies for r in mixing.mix_sources(docs((1, None), (2, " "))).collect()] == [1, 1]

"""The classifier must tell prose from symbols, shouting and repetition in texts it hasn't seen."""

import random

from flowlens.llm import quality


def sample(count, seed):
    """Made-up prose with label 1, and the same prose spoilt in three ways with label 0."""
    rng = random.Random(seed)
    for k in range(count):
        words = ["".join(rng.choices(["ba", "ne", "to", "ri", "su"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        spoil = [lambda: [w + "%%%" for w in words], lambda: [w for w in words[:20] for _ in range(9)], lambda: [w.upper() + "!!" for w in words]]
        good = k % 3 > 0
        yield k, " ".join(words if good else rng.choice(spoil)()) + ".", int(good)


def test_held_out_accuracy(spark, docs):
    rows = list(sample(600, 1))
    labels = spark.createDataFrame([(d, y) for d, _, y in rows] + [(9999, 1), (0, None)], "doc_id long, quality int")
    model = quality.train(docs(*[(d, t) for d, t, _ in rows]), labels)
    new = list(sample(300, 2))
    scored = {r.doc_id: r for r in quality.score(docs(*[(d, t) for d, t, _ in new]), model).collect()}
    assert sum(scored[d].predicted == y for d, _, y in new) >= 294
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scored.values())


def test_odd_texts_and_tables(spark, docs):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(docs((1, "text")), no_labels)
    found = quality.score(docs((1, None), (1, ""), (None, "word " * 100_000)), model).collect()
    assert len(found) == 3 and found[0].score == found[1].score == 0.5
    assert quality.score(docs(), model).count() == 0

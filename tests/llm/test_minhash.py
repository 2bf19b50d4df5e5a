"""Near-duplicate groups by sketches, against a comparison of all pairs (texts are made up)."""

import random

import numpy as np
import pytest

from tidewater.llm import minhash


@pytest.fixture(scope="module")
def rows():
    made = random.Random(4)
    texts = [None, "", " \n", "one", "One", "one two", "x " * 900]
    for _ in range(12):
        words = [f"w{made.randrange(400)}" for _ in range(made.randrange(30, 400))]
        texts.append(" ".join(words))
        for _ in range(6):
            changed = [f"v{made.randrange(9)}" if made.random() < made.choice([0.01, 0.05, 0.08]) else w for w in words]
            texts.append("  ".join(changed).upper())
    return [*enumerate(texts), (9, texts[9]), (None, texts[10]), (None, None)]


@pytest.mark.parametrize("size, percent", [(2, 80), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, two in enumerate(sets[:a]):
            if one and two and 100 * len(one & two) >= percent * len(one | two):
                group = [group[b] if g == group[a] else g for g in group]
    keys = [key for key, _ in rows]
    least = {g: min((k for k, h in zip(keys, group) if h == g and k is not None), default=None) for g in group}
    docs = spark.createDataFrame([(*row, 1, "extra") for row in rows], "doc_id long, text string, node int, kept string")
    found = minhash.duplicate_groups(docs.repartition(3), size=size, percent=percent).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id, r.kept)) for r in found) == sorted(
        str((k, len(s), least[g], k == least[g])) for k, s, g in zip(keys, sets, group))
    assert minhash.duplicate_groups(docs.where("false")).count() == 0


def test_sketches_agree_as_often_as_sets_overlap():
    made = np.random.default_rng(8)
    for n in (1, 3, 40, 5000):
        errors = []
        for _ in range(60):
            pool = made.integers(0, 1 << 63, 2 * n, np.int64).astype(np.uint64)
            one, two = np.unique(pool[:n + n // 2]), np.unique(pool[n // 2:])
            similarity = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
            sketches = minhash.sketch(one), minhash.sketch(two)
            assert all(s.max() < np.iinfo(np.uint64).max for s in sketches)
            errors.append((sketches[0] == sketches[1]).mean() - similarity)
        assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2

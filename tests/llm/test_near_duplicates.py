import random

import numpy as np

from eventlens.llm.components import connected_components
from eventlens.llm.near_duplicates import near_duplicates, shingles, signature


def plain_components(nodes, edges):
    leader = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            leader[a] = leader[b] = min(leader[a], leader[b])
    return leader


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40, 70)] + [(100, i) for i in range(101, 140)] + [(5, 5), (7, 6), (6, 7)]
    edges += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    rng.shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = plain_components({n for e in edges for n in e}, edges)
    assert found == {n: c for n, c in expected.items() if n in found} and set(expected) - set(found) == {5}


def test_signatures_within_the_threshold_share_a_key():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    missed = 0
    for _ in range(300):
        other = list(words)
        for i in rng.sample(range(400), 9):
            other[i] = f"x{rng.random()}"
        one, two = shingles(" ".join(words), 3), shingles(" ".join(other), 3)
        assert len(np.intersect1d(one, two)) / len(np.union1d(one, two)) > 0.85
        missed += not set(signature(one)[1]) & set(signature(two)[1])
    assert missed == 0


def test_groups_against_every_pair(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 10 ** 6)}" for _ in range(rng.choice([2, 5, 60, 150]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            texts.append(" ".join(copy))
    texts += [None, "", " ", "one", "ONE", "word " * 100_000, texts[0], texts[0].upper()]
    rng.shuffle(texts)
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[0])], "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 3, 0) + 1)} if words else set())
    edges = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = plain_components(range(len(sets)), edges)
    rows = near_duplicates(docs, 3, 85).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_crowd_of_copies_around_a_missing_original(spark):
    """Copies with changes of their own, of which some pairs are linked only with each other."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(260):
        copy = list(base)
        for _ in range(rng.choice([3, 5, 7, 9, 12])):
            copy[rng.randrange(150)] = f"x{rng.random()}"
        texts.append(copy)
        if i % 8 == 0:
            copy = list(copy)
            copy[rng.randrange(150)] = f"y{i}"
            texts.append(copy)
    rng.shuffle(texts)
    sets = [{tuple(t[i:i + 3]) for i in range(148)} for t in texts]
    edges = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = plain_components(range(len(sets)), edges)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert len(set(expected.values())) > 20
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 85).collect()} == expected

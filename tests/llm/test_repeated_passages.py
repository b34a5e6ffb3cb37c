import random
from collections import Counter

import pandas as pd
import pytest

from eventlens.llm import repeated_passages
from eventlens.llm.repeated_passages import anchors, divided, remove_repeats, repeats, sort_suffixes


def test_suffixes_in_order():
    rng = random.Random(1)
    for _ in range(500):
        data = bytes(rng.choices(b"abc", k=rng.randint(1, 40))) * rng.randint(1, 3)
        assert sort_suffixes(data, len(data)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeats_stay_inside_parts():
    assert repeats([b"xabcd", b"abcdabc", b"bcd"], 3) == [[1, 2], [0, 1, 4], [0]]


@pytest.mark.parametrize("crowd", [300, 2])  # sorted in shards, and counted by digest
def test_against_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng, width = random.Random(2), 24
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(10, 60))) for _ in range(6)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdé ", k=15))
                     for _ in range(rng.randint(0, 8))) for _ in range(60)]
    texts += [None, "", "z" * 100, "q" * width, texts[0], texts[0]]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    expected = []
    for i, d in enumerate(data):
        gone = {j for s in range(len(d) - width + 1) if seen[d[s:s + width]] > 1 for j in range(s, s + width)}
        expected.append((i if i % 9 else None, bytes(b for j, b in enumerate(d) if j not in gone), len(d), len(gone),
                         sum(j - 1 not in gone for j in gone)))
    found = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(docs, width, 6).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert remove_repeats(docs.limit(0), width, 6).count() == 0


def test_surroundings_are_divided_by_their_cores():
    rng, width, short = random.Random(3), 40, 8
    line = "a line that very many texts have in common"
    texts = [("".join(rng.choices("abcdé ", k=60)) + line + "".join(rng.choices("abcdé ", k=60))).encode() for _ in range(50)]
    texts += [t[:80] + b"?" + t[81:] for t in texts]
    parts = [(i, 0, first, t[first:last + width]) for i, t in enumerate(texts) for _, first, last in anchors(t, width, short)]
    shares = pd.concat(divided(width, short)([pd.DataFrame(parts, columns=["doc_id", "text_id", "first", "around"])]))
    assert len(shares) < sum(len(around) - width + 1 for *_, around in parts) / 2
    # Every window is in one share, and equal windows are in shares of the same name.
    names, found = {}, Counter()
    for share in shares.itertuples():
        for i in range(len(share.around) - width + 1):
            found[share.doc_id, share.first + i] += 1
            assert names.setdefault(share.around[i:i + width], share.anchor) == share.anchor
    assert found == Counter((i, start) for i, t in enumerate(texts) for start in range(len(t) - width + 1))

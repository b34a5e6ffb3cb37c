import itertools
import random

import numpy as np
import pytest

from eventlens.llm.quality import FEATURES, LineField, line_features, score_quality, train


def test_marginals_against_all_labelings():
    rng = np.random.default_rng(1)
    field = LineField()
    field.pair = rng.normal(size=(2, 2))
    odds, mask = rng.normal(size=(2, 4)), np.array([[1, 1, 1, 1], [1, 1, 0, 0]], bool)
    good, joint = field.marginals(odds, mask, pairs=True)
    expected_pairs = np.zeros((2, 2))
    for row, length in enumerate((4, 2)):
        total, marginal, pairs = 0.0, np.zeros(length), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=length):
            steps = list(itertools.pairwise(labels))
            weight = np.exp(odds[row, :length] @ labels + sum(field.pair[step] for step in steps))
            total += weight
            marginal += weight * np.array(labels)
            for step in steps:
                pairs[step] += weight
        assert good[row, :length] == pytest.approx(marginal / total)
        expected_pairs += pairs / total
    assert joint == pytest.approx(expected_pairs)


def test_features_of_neighbours_stay_within_a_text():
    features, lengths, counts = line_features([b"Ab 1\n!!!!", b"", b"x"])
    alone = line_features([b"x"])[0]
    assert features.shape == (4, FEATURES) and list(lengths) == [4, 4, 0, 1] and list(counts) == [2, 1, 1]
    assert features[3] == pytest.approx(alone[0])


def made_up(rng, good):
    """Plain sentences, or shouted repetitions, made up for the test."""
    words = ["stone", "river", "walks", "over", "the", "old", "bridge", "at", "night"]
    if good:
        return "\n".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(rng.randint(1, 6)))
    return "\n".join((rng.choice(words).upper() + "!! ") * 9 for _ in range(rng.randint(1, 6)))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 > 0), i % 4 > 0, "x") for i in range(600)]
    docs = spark.createDataFrame(rows + [(0, rows[0][1], False, "x"), (None, None, None, None), (-1, "", None, None),
                                         (-2, "a b\n" * 100_000, None, None)],
                                 "doc_id long, text string, truth boolean, score string")
    labels = docs.filter("doc_id between 0 and 299").selectExpr("doc_id", "int(truth) quality")
    scored = score_quality(docs, train(docs, labels)).collect()
    assert len(scored) == 604 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.truth for r in scored if (r.doc_id or 0) >= 300]) > 0.98
    assert len({r.score for r in scored if not r.text}) == 1


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, train(docs, labels)).first().score == pytest.approx(0.5)
    assert score_quality(docs.limit(0), LineField()).count() == 0

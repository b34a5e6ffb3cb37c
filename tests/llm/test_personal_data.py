import itertools
import random
import re

import numpy as np
import pytest

from eventlens.llm.personal_data import LABELS, Field, Nodes, find_personal_data, joined, passes_luhn, patterned, train

# All addresses and numbers below are made up for the tests.
PLAIN = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
         (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
         (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(d)),
         (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)]


def test_patterns_against_plain_search():
    rng = random.Random(1)
    pieces = ["a.b+c@x-y.org", "@", "a@b", "@@c.d.e", "1.2.3.4", "300.1.1.1", "0001.02.3.255", "4111 1111-1111 1111",
              "4111111111111112", "+49 (30) 123-45 67", "+1", "7" * 25, " ", " ", ".", "é", "x", "-"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 8)))
        expected = [(kind, *m.span()) for kind, (pattern, holds) in enumerate(PLAIN) for m in re.finditer(pattern, text)
                    if holds(m)]
        assert patterned(text) == expected, text


def test_messages_give_exact_marginals_on_a_tree():
    rng = np.random.default_rng(2)
    field = Field()
    field.weights = rng.normal(size=field.weights.shape)
    field.near, field.alike = ((m + m.T) / 2 for m in rng.normal(size=(2, LABELS, LABELS)))
    features, near, alike = rng.integers(0, 256, (4, 8)), np.array([[0, 1], [1, 2]]), np.array([[0, 3]])
    exact = np.zeros((4, LABELS))
    for labels in itertools.product(range(LABELS), repeat=4):
        weight = np.exp(sum(field.weights[features[i], label].sum() for i, label in enumerate(labels))
                        + sum(field.near[labels[i], labels[j]] for i, j in near)
                        + sum(field.alike[labels[i], labels[j]] for i, j in alike))
        exact[range(4), labels] += weight
    assert field.marginals(features, near, alike) == pytest.approx(exact / exact.sum(1, keepdims=True))


def sentences(seed, n):
    rng = random.Random(seed)
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    return [f"order {rng.randint(1, 99)} of {rng.randint(1990, 2030)} call {phone()} or mail u{i}.x@mail.example.org"
            for i in range(n)]


def test_field_labels_a_repeated_number_without_its_prefix(spark):
    docs = spark.createDataFrame([(t,) for t in sentences(1, 300)], "text string")
    text = "Dial +1 (432) 555-7788 now. Later ask for 555-7788 again, by 1999."
    rows = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("no numbers", 4), ("no numbers", 4)],
                                 "text string, personal_data int")
    found = {r.text: [(s.kind, r.text[s.start:s.end], s.added) for s in r.personal_data]
             for r in find_personal_data(rows, train(docs)).collect()}
    assert found == {text: [("phone", "+1 (432) 555-7788", False), ("phone", "555-7788", True)],
                     None: [], "": [], "no numbers": []}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string")
    rows = spark.createDataFrame([("12 or a@b.cd",)], "text string")
    assert [s.kind for s in find_personal_data(rows, train(empty)).first().personal_data] == ["email"]
    assert find_personal_data(empty, Field()).count() == 0


def test_similar_words_are_linked_once_each():
    nodes = Nodes("a@b.cd x a@b.cd " * 3, [])
    assert len(nodes.alike) <= len(nodes.spans)
    assert len(joined([nodes, nodes])[0]) == 2 * len(nodes.spans)

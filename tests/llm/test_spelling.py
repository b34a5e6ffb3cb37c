import random
import re
from collections import Counter

import pytest

from eventlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def plain_variants(words, at_least, times):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= at_least).items() if n > 1}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[word]:
            form[word] = best
    result = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        result.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return result


@pytest.mark.parametrize("frequent", [20_000, 5])
def test_variants_against_plain_comparison(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    rng = random.Random(frequent)
    words = []
    for _ in range(150):
        word = "".join(rng.choices(["a", "b", "é"], k=rng.randint(6, 9)))
        words += [word] * rng.choice([1, 2, 3, 20, 45, 600])
    words += ["abcdefg"] * 2 + ["abcdefgh"] * 20 + ["abcdefghi"] * 200 + ["abcdefghij"] * 2000 + [None, ""] + ["q" * 3000] * 2
    table = spark.createDataFrame([(w, 1) for w in words], "word string, form long")
    rows = [tuple(r) for r in spelling.spelling_variants(table, 7, 10).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_variants(words, 7, 10)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_each_edit_leaves_one_of_the_chosen_grams():
    rng = random.Random(1)
    frequent = {"".join(rng.choices("ab", k=k)): rng.randint(1, 9) for k in (3, 3, 3, 3, 4, 4, 4)}
    for _ in range(2000):
        word, at = "".join(rng.choices("ab", k=rng.randint(7, 12))), rng.randint(0, 12)
        other = word[:at] + rng.choice(["", "a", "b"]) + word[at + rng.randint(0, 1):]
        if len(other) < 7:
            continue
        chosen = []
        for w in (word, other):
            grams = spelling.cut(w, frequent, 4)
            assert spelling.spoilt(grams) < len(grams)
            chosen.append({g[1] for g in sorted(grams)[:spelling.spoilt(grams) + 1]})
        assert chosen[0] & chosen[1]


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ünderstand it, CAFÉTERIA2seventy_xx"), (2, None), (3, "")], "doc_id long, text string")
    expected = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in ("Ünderstand", "CAFÉTERIA", "seventy")]
    assert [r.word for r in spelling.letter_runs(docs).collect()] == expected

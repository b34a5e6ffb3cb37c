import random
import re

import numpy as np

from eventlens.llm import contamination
from eventlens.llm.contamination import Phrases, ShardIndex, find_passages, remove_passages, sorted_suffixes, words


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(texts, items, width):
    """Words in windows, and items found, by comparing every position with every window."""
    result = []
    for text in texts:
        own, hit, found = plain_words(text), set(), set()
        for item, phrase in items:
            phrase = plain_words(phrase)
            for i in range(max(len(phrase) - width, 0) + 1 if phrase else 0):
                window = phrase[i:i + width]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        result.append((hit, found))
    return result


def test_suffixes_and_search_against_plain_ones():
    rng = random.Random(1)
    for _ in range(200):
        sequence = rng.choices(range(4), k=rng.randint(1, 40)) * rng.randint(1, 3)
        assert list(sorted_suffixes(np.array(sequence))) == sorted(range(len(sequence)), key=lambda i: sequence[i:])
        phrases = [rng.choices(range(1, 4), k=rng.randint(1, 5)) for _ in range(6)]
        rows = np.array([[0] * (5 - len(p)) + p for p in phrases])
        found = ShardIndex(np.array([*sequence, 0]), 3).search(rows, np.array([len(p) for p in phrases]))
        assert sorted(zip(*map(list, found), strict=True)) == [
            (n, i) for n, p in enumerate(phrases) for i in range(len(sequence)) if sequence[i:i + len(p)] == p]


def test_words():
    text = "Ab-c1 É中z_\x7fQ\x00 K[x]"
    assert [w.decode() for w in words(text)] == plain_words(text)


def test_tables_against_plain_search(spark, monkeypatch):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choices(["a", "B", "c,", "é", "x.\n"], k=n))
    items = [(str(i), make(rng.randint(0, 9))) for i in range(8)] + [("8", None), ("9", "Rare word"), ("9", "Rare word")]
    texts = [make(rng.randint(0, 60)) for _ in range(60)] + [None, "", "one rare WORD", "one rare WORD", "q " * 50_000]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, passages string, n_chars long")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = plain_search(texts, [(i, t) for i, t in items if t], 5)
    for block in (contamination.BLOCK, 12):  # in one block, and in several
        monkeypatch.setattr(contamination, "BLOCK", block)
        for r in find_passages(docs, benchmark, 5).collect():
            hit, found = expected[r.doc_id]
            assert {w for run in r.passages.runs for w in range(run.start, run.end)} == hit
            assert r.passages.items == sorted(found) and r.passages.n_words == len(plain_words(r.text))
    for r in remove_passages(docs, benchmark, 5).collect():
        kept = [w for i, w in enumerate(plain_words(texts[r.doc_id])) if i not in expected[r.doc_id][0]]
        assert plain_words(r.text) == kept and r.n_chars in (0, len(r.text or ""))
    assert find_passages(docs, benchmark.limit(0)).filter("size(passages.items) > 0").count() == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0


def test_no_phrases():
    assert Phrases([], 10).find([[b"a"], []]) == ([[], []], [set(), set()])


def test_cutting_keeps_other_columns(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    rows = spark.createDataFrame([(1, f"before {passage} after", 5), (2, None, 6)], "doc_id long, text string, _cut long")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    found = {r.doc_id: r for r in remove_passages(rows, items).collect()}
    assert remove_passages(rows, items).columns == rows.columns and "word5" not in found[1].text
    assert (found[1]._cut, found[2].text, found[2]._cut) == (5, None, 6)

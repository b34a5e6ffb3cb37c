import random
import re

from eventlens.llm import license_scan
from eventlens.llm.license_scan import NOTICES, PHRASES, find_licenses


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_scan(text, phrases, notices, percent):
    """Places and blocks by comparing every position with every phrase, and every block with every notice."""
    own, places, blocks = plain_words(text), set(), set()
    for phrase, label in phrases.items():
        phrase = plain_words(phrase)
        places |= {(label, i, i + len(phrase)) for i in range(len(own)) if own[i:i + len(phrase)] == phrase}
    for notice, label in notices.items():
        size, distinct = len(plain_words(notice)), set(plain_words(notice))
        for start in range(0, max(len(own), 1), size):
            shared = len(distinct & set(own[start:start + 2 * size]))
            if 100 * shared >= percent * len(distinct):
                blocks.add((label, start, min(start + 2 * size, len(own)), round(shared / len(distinct), 9)))
    return places, blocks


def test_places_and_blocks_against_plain_search(spark):
    rng = random.Random(3)
    phrases, notices = {"a b": "x", "b a b": "y", "é": "z"}, {"a b c d e": "n", "C c a": "m", "e d, a f g h": "n"}
    texts = [" ".join(rng.choices(["a", "B", "c,", "d", "e.\n", "é", "f", "g-h", "w"], k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", "a", "A b a b a b", "w " * 50_000 + "a-b", *NOTICES, "all rights\nreserved"]
    docs = spark.createDataFrame([(i % 150, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    for own, blocks, percent in ((phrases, notices, 80), (phrases, notices, 60), (PHRASES, NOTICES, 80), ({}, {}, 80)):
        rows = find_licenses(docs, own, blocks, percent).collect()
        assert len(rows) == len(texts)
        for r in rows:
            found = r.licenses
            assert found.n_words == len(plain_words(r.text))
            places = [tuple(p) for p in found.phrases]
            shares = [(*b[:3], round(b.share, 9)) for b in found.notices]
            assert (set(places), set(shares)) == plain_scan(r.text, own, blocks, percent)
            assert len(places) == len(set(places))
    assert find_licenses(docs.limit(0)).count() == 0


def test_query_columns(spark, tmp_path):
    texts = ["x CC-BY. All rights reserved, all rights reserved", "Released under the MIT License.", "plain words", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(r) for r in license_scan.run_license_scan(spark, str(tmp_path)).collect()) == [
        (0, 9, 3, 1, 6, "cc-by,reserved", "cc-by,reserved", 1.0), (1, 5, 0, None, None, "", "mit", 1.0),
        (2, 2, 0, None, None, "", "", 0.0), (3, 0, 0, None, None, "", "", 0.0)]

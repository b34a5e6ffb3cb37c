import random
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from eventlens.llm.fingerprints import REACH, bid, fingerprints, likeness, weighted_fingerprints


def similarity(one, other):
    one, other = Counter(one.split()), Counter(other.split())
    return sum((one & other).values()) / sum((one | other).values())


def test_likeness_estimates_the_weighted_similarity(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(300):
        one = rng.choices([f"w{i}.{j}" for j in range(60)], weights=range(1, 61), k=120)
        cut = rng.randint(0, 120)
        pairs.append((i, " ".join(one), " ".join(one[:cut] + rng.choices([f"v{i}.{j}" for j in range(60)], k=120 - cut))))
    frame = spark.createDataFrame(pairs, "id long, one string, other string")
    sides = [fingerprints(frame.selectExpr("id", f"{side} text")).withColumnRenamed("fingerprint", side)
             for side in ("one", "other")]
    near = {r.id: r.near for r in sides[0].join(sides[1], "id").select("id", likeness("one", "other").alias("near"))
            .collect()}
    errors = np.array([near[i] - similarity(one, other) for i, one, other in pairs])
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.07


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a b b", "b  a\nb", "word " * 100_000, "a b b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.fingerprint for r in fingerprints(rows).collect()}
    assert len(found) == len(texts)
    assert found[0] == found[1] == found[2] and found[3] == found[4] == found[6] != found[0]
    assert fingerprints(rows.limit(0)).count() == 0


def test_fractional_weights(spark):
    rng = random.Random(4)
    sets, expected = [], {}
    for i in range(200):
        one = {t: rng.choice([0.05, 0.4, 1.0, 2.5, 30.0]) * rng.uniform(0.5, 1.5) for t in range(40)}
        other = {t: w * rng.choice([1, 1, 1, 0.3, 2.2]) for t, w in one.items() if rng.random() < 0.9}
        sets += [(i, side, 1000 * i + t, w) for side, own in enumerate((one, other)) for t, w in own.items()]
        expected[i] = sum(min(w, other.get(t, 0)) for t, w in one.items()) / sum(max(w, other.get(t, 0)) for t, w in one.items())
    found = weighted_fingerprints(spark.createDataFrame(sets, "id long, side int, _term long, _weight double"))
    near = found.filter("side = 0").join(found.filter("side = 1").selectExpr("id", "fingerprint other"), "id") \
        .select("id", likeness("fingerprint", "other").alias("near")).collect()
    errors = np.array([r.near - expected[r.id] for r in near])
    assert len(errors) == 200 and abs(errors.mean()) < 0.015 and errors.std() < 0.075


def test_total_weight_saves_bids_and_changes_no_fingerprint(spark):
    terms = spark.range(3000).selectExpr("id % 3 AS set", "id AS _term", "1 + id % 4 AS _weight")
    known = terms.join(terms.groupBy("set").agg(F.sum("_weight").alias("_total")), "set")
    assert sorted(weighted_fingerprints(known).collect()) == sorted(weighted_fingerprints(terms).collect())
    bids = known.selectExpr("_term", "ln(_weight) AS _log", f"{REACH} * _weight / _total AS _reach").select(bid(F.lit(5)).alias("bid"))
    assert 0 < bids.filter("bid is not null").count() < 3000 / 3

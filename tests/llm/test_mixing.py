import math
import random

import pytest

from eventlens.llm.mixing import mix, plan_mix

SCHEMA = "doc_id long, source string, text string, copy string"


def expected_targets(sizes, weights=(5, 2, 1), ceiling=3):
    """Share by weight, cut off what exceeds the ceiling, and share that again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and free:
        whole = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / whole
        left = sum(max(0.0, target[s] - ceiling * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= ceiling * sizes[s]}
        target.update({s: float(ceiling * sizes[s]) for s in full})
        free -= full
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "Z", None]), " ".join(["w"] * rng.randint(0, 40)), "x")
            for i in range(900)]
    rows += [(1000, "a", None, "x"), (1001, "none", "", "x"), (1002, "b", "two\u00a0parts one", "x")]
    got = plan_mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").replace("\u00a0", "_").split())
    for source, target in expected_targets(sizes).items():
        own = got[got.source.isna() if source is None else got.source == source]
        assert own.target.iloc[0] == pytest.approx(target)
        assert abs((own["copies"] * own["size"]).sum() - target) <= 3 * 40
    assert got["copies"].max() <= 3


def test_mixed_rows_follow_the_plan_and_agree_between_runs(spark):
    rows = [(i % 50, f"s{i % 3}", "word " * (i % 50), "x") for i in range(100)] + [(None, None, "one", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = {(r.doc_id, r.source): (r.copies, r.n_rows) for r in plan_mix(docs).collect()}
    mixed = [(r.doc_id, r.source) for r in mix(docs).collect()]
    assert {k: mixed.count(k) for k in plan} == {k: math.prod(v) for k, v in plan.items()}
    assert sorted(map(str, mixed)) == sorted(str((r.doc_id, r.source)) for r in mix(docs.repartition(5)).collect())


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0

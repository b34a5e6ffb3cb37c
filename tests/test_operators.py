"""Golden values and edge cases of the scalar functions and operators, on rows built here."""

import math

from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_id
from eventlens.functions.predicates import is_bot, is_regular_push
from eventlens.functions.text import period_text, range_label
from eventlens.functions.time import parse_utc, time_of_day
from eventlens.operators.histogram import duration_bounds, fixed_histogram, log_histogram
from eventlens.operators.topk import global_top_k, top_k_per_group
from eventlens.plans import closing, live


def test_period_text_golden_values(spark):
    rows = spark.createDataFrame([(76032007.0,), (7209.0,), (0.0,), (0.4,), (86400.0,), (3600.0,), (None,)],
                                 "s double")
    out = [r[0] for r in rows.select(period_text(F.col("s"))).collect()]
    assert out == ["2 y, 5 m", "2 h, 9 sec", "0 sec", "0 sec", "1 d", "1 h", None]
    empty_zero = spark.createDataFrame([(0.0,)], "s double").select(period_text(F.col("s"), "")).first()[0]
    assert empty_zero == ""


def test_bin_label(spark):
    row = spark.createDataFrame([(3600.0, 86400.0)], "a double, b double") \
        .select(range_label(F.col("a"), F.col("b"))).first()
    assert row[0] == "1 h - 1 d"


def test_parse_utc_accepts_only_iso_z(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:01Z",), ("2024-01-01 00:00:01",), ("2024-02-30T00:00:00Z",),
                                ("garbage",), (None,)], "t string")
    out = [r[0] for r in df.select(parse_utc("t").isNotNull()).collect()]
    assert out == [True, False, False, False, False]
    tod = spark.createDataFrame([("2024-08-21T23:05:06Z",)], "t string") \
        .select(time_of_day(parse_utc("t"))).first()[0]
    assert tod == "23:05:06"


def test_bot_suffix_and_regular_push(spark):
    df = spark.createDataFrame([("ci[bot]",), ("CI[BOT]",), ("bot",)], "u string")
    assert [r[0] for r in df.select(is_bot("u")).collect()] == [True, False, False]
    pushes = spark.createDataFrame([(150, 150), (160, 150), (100, 100), (300, 201), (5, 0)], "s long, d long")
    assert [r[0] for r in pushes.select(is_regular_push("s", "d")).collect()] == [True, False, True, False, True]


def _brute_fixed(values, edges):
    counts = [0] * (len(edges) - 1)
    for v in values:
        for i in range(len(edges) - 1):
            last = i == len(edges) - 2
            if edges[i] <= v < edges[i + 1] or (last and v == edges[i + 1]):
                counts[i] += 1
                break
    return counts


def test_fixed_histogram_matches_brute_force(spark):
    values = [0.0, 59.0, 60.0, 3599.0, 3600.0, 86400.0, 2592000.0, 31536000.0, 315360000.0, 400000000.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "seconds double")
    edges, table = fixed_histogram(df)
    assert list(edges.values)[-1] == 400000000.0
    got = [r["frequency"] for r in table.orderBy("bin").collect()]
    assert got == _brute_fixed(values, list(edges.values))
    assert sum(got) == len(values)


def test_fixed_histogram_keeps_empty_bins_and_no_extra_edge(spark):
    df = spark.createDataFrame([(10.0,), (315360000.0,)], "seconds double")
    edges, table = fixed_histogram(df)
    rows = table.orderBy("bin").collect()
    assert len(rows) == 6 and [r["bin"] for r in rows] == [0, 1, 2, 3, 4, 5]
    assert rows[-1]["frequency"] == 1 and rows[0]["frequency"] == 1
    assert rows[2]["label"] == "1 h - 1 d"


def test_log_histogram_equal_values_and_empty(spark):
    same = spark.createDataFrame([(99.0,), (99.0,)], "seconds double")
    edges, table = log_histogram(same)
    assert math.isclose(edges.values[0], 1.5) and math.isclose(edges.values[-1], 2.5)
    rows = table.orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["frequency"] for r in rows) == 2
    empty = spark.createDataFrame([], "seconds double")
    edges, table = log_histogram(empty)
    assert edges is None and table.count() == 0


def test_log_histogram_matches_brute_force(spark):
    values = [0.0, 1.0, 9.0, 99.0, 1000.0, 12345.0, 99999.0, 5.0e6]
    df = spark.createDataFrame([(v,) for v in values], "seconds double")
    edges, table = log_histogram(df, bounds=duration_bounds(df))
    xs = [math.log10(v + 1) for v in values]
    e = list(edges.values)
    expected = [0] * 10
    for x in xs:
        idx = min(sum(1 for edge in e[1:10] if x >= edge), 9)
        expected[idx] += 1
    assert [r["frequency"] for r in table.orderBy("bin").collect()] == expected


def test_top_k_ties_and_global_top(spark):
    rows = [("d1", "a", 3), ("d1", "b", 3), ("d1", "c", 5), ("d1", "d", 1), ("d1", "e", 1), ("d1", "f", 1),
            ("d2", "x", 1)]
    df = spark.createDataFrame(rows, "day string, u string, n long")
    top = top_k_per_group(df, ["day"], [F.desc("n"), F.asc("u")], 5).orderBy("day", "rank").collect()
    assert [(r["day"], r["rank"], r["u"]) for r in top] == [
        ("d1", 1, "c"), ("d1", 2, "a"), ("d1", 3, "b"), ("d1", 4, "d"), ("d1", 5, "e"), ("d2", 1, "x")]
    g = global_top_k(df, [F.desc("n"), F.asc("u")], 2).orderBy("rank").collect()
    assert [r["u"] for r in g] == ["c", "a"]


def test_distinct_top_keeps_each_name_once(spark):
    rows = [("d1", "maps", 40), ("d2", "chess", 31), ("d3", "maps", 31), ("d4", "audio", 12), ("d5", "chess", 9)]
    df = spark.createDataFrame(rows, "day string, topic string, num_of_occurrences long")
    top = live.distinct_top(df, "topic", "num_of_occurrences", "best_day_count").orderBy("rank").collect()
    assert [(r["topic"], r["best_day_count"]) for r in top[:3]] == [
        ("maps", 40), ("chess", 31), ("audio", 12)]
    assert len(top) == 3


def test_merge_latest_ignores_null_and_arrival_order(spark):
    from eventlens.operators.dedup import numeric_id
    order = lambda ts, i: F.struct(F.lit(ts).cast("timestamp").alias("ts"), numeric_id(F.lit(i)).alias("nid"))
    base = spark.createDataFrame([(1,)], "k int")
    a = base.select("k", F.lit("2025-01-01 00:00:00").cast("timestamp").alias("opening_time"),
                    F.lit(None).cast("timestamp").alias("closing_time"))
    b = base.select("k", F.lit(None).cast("timestamp").alias("opening_time"),
                    F.lit("2025-01-03 00:00:00").cast("timestamp").alias("closing_time"))
    a = a.select("*", order("2025-01-05 00:00:00", "9").alias("opening_time__order"),
                 order("2025-01-05 00:00:00", "9").alias("closing_time__order"))
    b = b.select("*", order("2025-01-05 00:00:00", "10").alias("opening_time__order"),
                 order("2025-01-05 00:00:00", "10").alias("closing_time__order"))
    for rows in (a.unionByName(b), b.unionByName(a)):
        row = closing.merge_latest(rows, ["k"]).first()
        assert str(row["opening_time"]).startswith("2025-01-01")
        assert str(row["closing_time"]).startswith("2025-01-03")


def test_closing_markers(spark):
    rows = [(i, float(i), f) for i, f in zip(range(1, 11), [3, 9, 1, 0, 0, 0, 0, 0, 0, 2])]
    table = spark.createDataFrame(rows, "bin int, center_seconds double, frequency long")
    out = closing.closing_markers(table, 3, None).orderBy("bin").collect()
    assert [r["marker_a"] for r in out] == [0, 0, 9, 0, 0, 0, 0, 0, 0, 0]
    assert all(r["marker_b"] == 0 for r in out)


def test_copies_are_sought_after_the_shuffle_only(spark):
    events = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b")], "id string, text string")
    once = one_per_id(events)
    assert sorted(map(tuple, once.collect())) == [("1", "a"), ("2", "b")]
    after, before = one_per_id(events)._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in after and "Aggregate" not in before

"""Group near-duplicate documents: MinHash signatures, joined on chunks with errors allowed.

A signature has 40 symbols; two texts differ in each with a chance of one minus their
similarity.  It is cut into 10 chunks of 4.  Two signatures that differ in up to 19 symbols
must have a chunk with at most one error, so each chunk is filed four times, each time
without one of its symbols, and all such pairs meet in some bucket.  At a similarity of
0.85, one pair in three million differs in more, and most of these meet too.

Links are then confirmed on the full sets of shingles.  Equal sets are one node from the
start.  In a bucket, all are first compared with one member, which joins most groups of
copies at once; only members that are still in different components are compared further, in
crowded buckets only if they differ from the best linked member in the same shingles.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from eventlens.llm.components import connected_components, within_two_links

CHUNKS, CHUNK, SYMBOL_BITS = 10, 4, 19
FOLD = bytes(range(256)).lower()
FACTORS = np.random.default_rng(11).integers(1 << 62, (1 << 63) - 1, CHUNKS * CHUNK, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Hashes of words that a task remembers at once.
REMEMBERED = 100_000
#: Bits of each symbol in the sketch that is compared before two texts are, and how many of all 240 may
#: differ.  A pair at a similarity of 0.8 differs in 24 bits on average, and in over 72 with a chance under 1 in a million.
SKETCH_BITS, SKETCH_ERRORS = 6, 72
#: Members of a bucket that are simply compared with each other.
FEW = 8
MEASURED = StructType().add("n_shingles", LongType()).add("set_id", StringType()) \
    .add("sketch", ArrayType(LongType())).add("keys", ArrayType(LongType()))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of fewer words, all are one run."""
    words = (text or "").encode().translate(FOLD).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs + hashes[i:i + len(runs)])
    return np.unique(runs)


@lru_cache(maxsize=4)
def shingles_again(text: str | None, width: int) -> np.ndarray:
    """``shingles`` of a text that many others are compared with in a row."""
    return shingles(text, width)


def signature(own: np.ndarray) -> tuple[list[int], list[int]]:
    """A sketch of some bits of each symbol, and the keys to file a set under.

    A key is a chunk without one of its symbols, packed with its place into one number.
    """
    least = np.array([(own * factor).min() for factor in FACTORS], np.uint64)
    symbols = [int(s) for s in mixed(least) >> np.uint64(64 - SYMBOL_BITS)]
    keys = []
    for place in range(CHUNKS * CHUNK):
        key, chunk = place, place // CHUNK * CHUNK
        for i in range(chunk, chunk + CHUNK):
            if i != place:
                key = key << SYMBOL_BITS | symbols[i]
        keys.append(key)
    sketch = [sum((s & (1 << SKETCH_BITS) - 1) << SKETCH_BITS * i for i, s in enumerate(symbols[part:part + 10]))
              for part in range(0, len(symbols), 10)]
    return sketch, keys


def measure(width: int):
    @F.pandas_udf(MEASURED)
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingles(text, width)
            rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest(), *signature(own))
                        if len(own) else (0, None, None, None))
        return pd.DataFrame(rows, columns=MEASURED.names)
    return measured


def confirm(width: int, percent: int):
    """Whether two texts share at least ``percent`` of their joint shingles."""
    @F.pandas_udf(BooleanType())
    def linked(one: pd.Series, other: pd.Series) -> pd.Series:
        result = []
        for a, b in zip(one, other, strict=True):
            a, b = shingles_again(a, width), shingles(b, width)
            common = len(np.intersect1d(a, b, assume_unique=True))
            result.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(result, dtype=bool)
    return linked


def plausible(percent: int) -> Column:
    """Whether the sizes and sketches of two sets allow for a link."""
    sizes = 100 * F.least("n_shingles", "_n") >= percent * F.greatest("n_shingles", "_n")
    errors = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("_sketch")[i])) for i in range(4)]
    return sizes & (sum(errors[1:], errors[0]) <= SKETCH_ERRORS)


def compared_with_one(buckets: DataFrame, order: Column, percent: int) -> DataFrame:
    """Pairs of the first member of each bucket by ``order``, and each member of another component."""
    first = buckets.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node", "component", "n_shingles", "sketch"))
                                       .alias("first")) \
        .select("key", F.col("first.node").alias("a"), F.col("first.component").alias("own"),
                F.col("first.n_shingles").alias("_n"), F.col("first.sketch").alias("_sketch"))
    return buckets.join(first, "key").filter((F.col("component") != F.col("own")) & plausible(percent)) \
        .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))


def compared_with_all(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of each bucket that are in different components."""
    other = buckets.select("key", F.col("node").alias("_node"), F.col("component").alias("_component"),
                           F.col("n_shingles").alias("_n"), F.col("sketch").alias("_sketch"))
    return buckets.join(other, "key") \
        .filter((F.col("node") < F.col("_node")) & (F.col("component") != F.col("_component")) & plausible(percent)) \
        .select(F.col("node").alias("a"), F.col("_node").alias("b"))


def differences(width: int, percent: int):
    """In what shingles a text differs from a hub, as far as a text linked with it has to share one of them.

    Let two sets differ from a hub in d and e shingles.  They are linked only if at least
    (d + e - most) / 2 of these are the same, where ``most`` is what linked sets of their sizes may
    differ in.  So they share one among the ``first`` of each in any fixed order.  ``half`` of them will
    do against a text that is not linked with the hub, as that differs in more than ``most`` itself.
    """
    total, rest = 100 + percent, 100 - percent

    @F.pandas_udf("n long, d long, apart boolean, half long, first long, own array<long>")
    def differing(texts: pd.Series, hubs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, hub in zip(texts, hubs, strict=True):
            own, centre = shingles(text, width), shingles_again(hub, width)
            new, lost = np.setdiff1d(own, centre, assume_unique=True), np.setdiff1d(centre, own, assume_unique=True)
            n, c, d = len(own), len(centre), len(new) + len(lost)
            apart = total * d > rest * (n + c)
            half = d - (total * d + rest * (c - n)) // (2 * total)
            first = d + 1 + (rest * (n + c) - total * d) // (2 * total) if apart else half
            rows.append((n, d, apart, half, max(first, half), np.concatenate([new, lost]).view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "d", "apart", "half", "first", "own"])
    return differing


def compared_by_hubs(buckets: DataFrame, links: DataFrame | None, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of bucket members in different components that differ from the bucket's hub in the same shingles.

    The hub is the member with most links.  Copies that each have changes of their own never meet,
    however many of them there are.
    """
    ranked = buckets.withColumn("degree", F.lit(0))
    if links is not None:
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
        ranked = buckets.join(degrees, "node", "left").fillna(0, ["degree"])
    hubs = ranked.groupBy("key").agg(F.min(F.struct((-F.col("degree")).alias("order"), "node", "component")).alias("_h")) \
        .select("key", F.col("_h.node").alias("hub"), F.col("_h.component").alias("hub_component"))
    members = buckets.join(hubs, "key").select("node", "component", "hub", "hub_component").distinct()
    rows = members.join(texts.select(F.col("doc_id").alias("node"), "text"), "node") \
        .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("_hub")), "hub") \
        .withColumn("_d", differences(width, percent)("text", "_hub")).select(*members.columns, "_d.*") \
        .checkpoint()
    # The rarest differences come first.  Those that only one text has meet no other, but take their places.
    parts = rows.select("node", "hub", F.explode("own").alias("shingle"))
    several = parts.groupBy("hub", "shingle").agg(F.count("*").alias("times")).filter("times > 1")
    ordered = parts.join(several, ["hub", "shingle"]).groupBy("node", "hub") \
        .agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("own"))
    parts = rows.drop("own").join(ordered, ["node", "hub"]) \
        .select("*", F.posexplode("own").alias("place", "_s")).withColumn("at", F.col("place") + F.col("d") - F.size("own")) \
        .filter("at < first").select("node", "component", "hub", "n", "d", "apart", "half", "at", "_s.shingle").checkpoint()
    one, other = parts.filter("at < half").alias("x"), parts.filter("apart").alias("y")
    once = F.expr("not x.apart or y.at < y.half and x.node < y.node")
    enough = F.expr(f"{2 * (100 + percent)} * least(x.d - x.at, y.d - y.at) >= "
                    f"{100 + percent} * (x.d + y.d) - {100 - percent} * (x.n + y.n)")
    met = one.join(other, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle"))
                   & (F.col("x.component") != F.col("y.component")) & once & enough)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")) \
        .unionByName(rows.filter("component != hub_component and not apart").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))


def unsettled(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Buckets whose members are in more than one component, with the members' components."""
    named = buckets.drop("component").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    several = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low != high").select("key")
    return named.join(several, "key").checkpoint()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``width``-word shingles share ``percent`` % or more of their
    union; ``component_id`` is the smallest doc_id that links lead to, and that document is kept.
    A text without words is linked with nothing.  A row without doc_id is kept and has no
    component.  Rows that repeat a doc_id share its fate.
    """
    docs = docs.select("doc_id", "text")
    sets = docs.withColumn("_m", measure(width)("text")).select("doc_id", "_m.*").withColumn(
        "set_id", F.when(F.col("doc_id").isNotNull(), F.col("set_id"))).checkpoint()
    classes = sets.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "keys")).alias("_c")) \
        .select("set_id", F.col("_c.doc_id").alias("node"), "_c.n_shingles", "_c.sketch", "_c.keys")
    filed = classes.select("node", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    buckets = filed.join(shared, "key").join(classes.select("node", "n_shingles", "sketch"), "node") \
        .withColumn("component", F.col("node")).checkpoint()

    texts = docs.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi") \
        .groupBy("doc_id").agg(F.min("text").alias("text")).checkpoint()
    linked = confirm(width, percent)
    links = tested = None
    left, remaining, seed = buckets, None, 0
    while True:
        size = left.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key") \
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")) \
            .agg(F.sum("n"), F.sum(F.col("n") * F.col("n") - F.col("within")) / 2).first()
        if not size[0]:
            break
        last = size[1] <= size[0] or seed > 1 and 2 * size[1] >= remaining
        # First the smallest member, mostly the same one in all buckets of a group; then a random one.
        order = F.xxhash64("node", F.lit(seed)) if seed else F.col("node")
        if last:
            members = left.groupBy("key").agg(F.count("*").alias("n"))
            pairs = compared_with_all(left.join(members.filter(F.col("n") <= FEW).select("key"), "key"), percent)
            crowded = left.join(members.filter(F.col("n") > FEW).select("key"), "key")
            pairs = pairs.unionByName(compared_by_hubs(crowded, links, texts, width, percent))
        else:
            pairs = compared_with_one(left, order, percent)
        pairs = pairs.distinct()
        pairs = pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")
        pairs = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("_b")), "b") \
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("_a")), "a") \
            .select("a", "b", linked("_a", "_b").alias("linked")).checkpoint()
        found = pairs.filter("linked").select("a", "b")
        links = found if links is None else links.unionByName(found)
        tested = pairs.select("a", "b") if tested is None else tested.unionByName(pairs.select("a", "b"))
        if last:
            break
        left, remaining, seed = unsettled(left, within_two_links(links)), size[1], seed + 1
    joined = sets.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    if links is not None:
        joined = joined.join(connected_components(links), "node", "left").withColumn("node", F.coalesce("component", "node"))
    return sets.join(joined.select("set_id", F.col("node").alias("component_id")), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one of each is kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)

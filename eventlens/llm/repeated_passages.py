"""Remove passages that occur more than once in a corpus, to the byte.

A window is a string of ``width`` bytes.  Each window has an anchor: the short string
inside it with the least hash.  Equal windows have equal anchors at equal places, so
comparing the surroundings of equal anchors finds every repeat.

Most surroundings are whole copies of each other, which a digest tells.  The others are
put together in shards, and their suffixes sorted in two stages: those smaller than their
successor directly, the rest by a scan of the buckets of first bytes.  Neighbours in that
order with a common prefix of a window's length are repeats.

Where very many different surroundings share an anchor, they are first divided by what their
windows have in common beyond it: windows with the anchor at about the same place share a core
nearly as long as themselves, so only surroundings with equal cores are compared.  If there are
still too many, which takes as many texts that differ only around the same core, the windows are
counted by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.storage import input_key, new_run_id, read_run, shared_root, write_run

MULTIPLIER, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
#: Bits of an anchor's rank that hold its place, which bounds the bytes ranked at once.
PLACE_BITS = 22
#: Bytes of surroundings sorted together, and how many of one anchor may be.
SHARD, CROWD = 300_000, 300
#: No UTF-8 text has this byte, so no repeat crosses it.
EDGE = b"\xff"


def powers(base: int, n: int) -> np.ndarray:
    result = np.full(n, base, np.uint64)
    result[0] = 1
    return np.multiply.accumulate(result)


def anchors(data: bytes, width: int, short: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, first window, last window) for each run of windows of ``data`` with the same anchor."""
    step = (1 << PLACE_BITS) - width
    for offset in range(0, max(len(data) - width + 1, 0), step):
        part = np.frombuffer(data, np.uint8, min(step + width - 1, len(data) - offset), offset).astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * powers(MULTIPLIER, len(part)))])
        hashes = (sums[short:] - sums[:-short]) * powers(INVERSE, len(part) - short + 1)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(MULTIPLIER)
        place = np.arange(len(hashes), dtype=np.uint64)
        ranks = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place
        span = width - short + 1  # short strings in a window; the least of each span by running minima of blocks
        padded = np.concatenate([ranks, np.full(-len(ranks) % span, np.iinfo(np.uint64).max)]).reshape(-1, span)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - width + 1
        least = np.minimum(back[:n], ahead[span - 1:span - 1 + n]) & np.uint64((1 << PLACE_BITS) - 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:] - 1, n - 1)
        for place, start, end in zip(least[first].tolist(), first.tolist(), last.tolist(), strict=True):
            yield offset + place, offset + start, offset + end


#: Where a run of windows is: the text, and its first and last window.
PLACE = ["doc_id", "text_id", "first", "last"]


def anchored(width: int, short: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text_id, text in zip(batch.doc_id, batch.text_id, batch.text, strict=True):
                data = text.encode()
                for at, start, end in anchors(data, width, short):
                    found.append((xxhash.xxh3_64_intdigest(data[at:at + short]) - (1 << 63),
                                  xxhash.xxh3_64_intdigest(data[start:end + width], seed=at - start) - (1 << 63),
                                  doc, text_id, start, end))
            yield pd.DataFrame(found, columns=["anchor", "kind", *PLACE])
    return rows


def sort_suffixes(data: bytes, width: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of the suffixes of ``data`` in order of their first ``width`` bytes at least.

    If only some are ``wanted``, a few more come with them: those that their places follow from.
    """
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    n = len(codes)
    differs = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))
    end = differs[np.searchsorted(differs, np.arange(n))]  # last of the run of equal bytes
    smaller = (end < n - 1) & (codes[np.minimum(end + 1, n - 1)] > codes)
    wanted = np.ones(n, bool) if wanted is None else wanted.copy()
    ahead = np.flatnonzero(wanted[:-1] & ~smaller[:-1]) + 1
    while len(ahead := ahead[~wanted[ahead]]):
        wanted[ahead] = True
        ahead = ahead[~smaller[ahead] & (ahead < n - 1)] + 1
    direct = np.array(sorted(np.flatnonzero(smaller & wanted).tolist(), key=lambda i: data[i:i + width]), np.int64)
    direct_of = np.split(direct, np.searchsorted(codes[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if wanted[-1]:
        induced[codes[-1]].append(np.array([n - 1]))  # the last suffix is larger than the empty one
    result = []

    def scan(rows: np.ndarray) -> None:
        """Put the suffixes one byte before ``rows`` in line in their buckets, unless they are sorted already."""
        result.append(rows)
        before = rows[rows > 0] - 1
        before = before[~smaller[before] & wanted[before]]
        before = before[np.argsort(codes[before], kind="stable")]
        for own in np.split(before, np.flatnonzero(np.diff(codes[before])) + 1):
            if len(own):
                induced[codes[own[0]]].append(own)

    for code in range(256):
        for rows in induced[code]:  # grows while it is scanned, by runs of the same byte
            scan(rows)
        scan(direct_of[code])
    return np.concatenate(result)


def repeats(parts: list[bytes], width: int) -> list[list[int]]:
    """Starts of the windows of each part that occur elsewhere in the parts."""
    data = EDGE.join(parts)
    first = np.cumsum([0] + [len(p) + 1 for p in parts])
    wanted = np.zeros(len(data), bool)
    for start, part in zip(first.tolist(), parts, strict=False):
        wanted[start:start + len(part) - width + 1] = True
    order = sort_suffixes(data, width, wanted).tolist()
    found = set()
    for one, other in zip(order, order[1:], strict=False):
        if data[one:one + width] == data[other:other + width]:
            found |= {one, other}
    result: list[list[int]] = [[] for _ in parts]
    for start in sorted(found):
        part = int(np.searchsorted(first, start, "right")) - 1
        if start + width <= first[part + 1] - 1:
            result[part].append(start - int(first[part]))
    return result


def runs(starts: list[int], offset: int, width: int) -> list[tuple[int, int]]:
    """Bytes covered by windows at the given starts, as merged spans."""
    result: list[list[int]] = []
    for start in starts:
        if result and offset + start <= result[-1][1]:
            result[-1][1] = offset + start + width
        else:
            result.append([offset + start, offset + start + width])
    return [tuple(r) for r in result]


SPANS = "doc_id long, text_id long, start long, end long"


def sorted_shards(width: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def spans() -> pd.DataFrame:
            found = repeats([r.around for r in held], width) if held else []
            return pd.DataFrame([(r.doc_id, r.text_id, *run) for r, starts in zip(held, found, strict=True) if not r.gone
                                 for run in runs(starts, r.first, width)], columns=["doc_id", "text_id", "start", "end"])
        for batch in batches:
            for row in batch.itertuples():
                if size >= SHARD and row.anchor != held[-1].anchor:
                    yield spans()
                    held, size = [], 0
                held.append(row)
                size += len(row.around)
        yield spans()
    return rows


def divided(width: int, short: int):
    """Surroundings cut into shares of windows that have their anchor at about the same place, named by their core."""
    step = (width - short) // 6 + 1

    def shares(around: bytes) -> Iterator[tuple[int, int, int, bytes]]:
        at = next(anchors(around, width, short))[0]
        last = len(around) - width
        for ahead in range((at - min(at, last)) // step * step, at + 1, step):  # least number of bytes before the anchor
            start, end = max(at - ahead - step + 1, 0), min(at - ahead, last)
            core = around[at - ahead:at - ahead - step + 1 + width]
            own = around[start:end + width]
            yield (xxhash.xxh3_64_intdigest(core, seed=ahead) - (1 << 63), xxhash.xxh3_64_intdigest(own, seed=at - start) - (1 << 63),
                   start, own)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(core, kind, r.doc_id, r.text_id, r.first + start, own) for r in batch.itertuples()
                                for core, kind, start, own in shares(r.around)],
                               columns=["anchor", "kind", "doc_id", "text_id", "first", "around"])
    return rows


def windows(width: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(r.doc_id, r.text_id, r.first + i, *(int(x) - (1 << 63) for x in divmod(
                xxhash.xxh3_128_intdigest(r.around[i:i + width]), 1 << 64)),
                r.gone) for r in batch.itertuples() for i in range(len(r.around) - width + 1)],
                columns=["doc_id", "text_id", "start", "high", "low", "gone"])
    return rows


def repeated_spans(docs: DataFrame, width: int = 400, short: int = 32) -> DataFrame:
    """Byte spans (doc_id, text_id, start, end) covered by windows that start anywhere else, too.

    ``docs`` has doc_id, text_id and text without nulls.  Spans of a text may overlap.
    """
    spark = docs.sparkSession
    found = read_run(spark, write_run(
        docs.mapInPandas(anchored(width, short), "anchor long, kind long, doc_id long, text_id long, first int, last int"),
        f"{shared_root(spark)}/anchors/{input_key(new_run_id())}", rebalance=False))
    # Anchor and kind are 128 bits together.  One place stands for each kind of surroundings, any one will do.
    kinds = found.groupBy("anchor", "kind").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in PLACE])
    crowds = found.groupBy("anchor").agg(F.count("*").alias("total"), F.min("kind").alias("low"), F.max("kind").alias("high")) \
        .filter("total > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ"))
    kinds = kinds.join(crowds, "anchor").checkpoint()
    whole = found.join(kinds.filter("n > 1").select("anchor", "kind"), ["anchor", "kind"]) \
        .select("doc_id", "text_id", F.col("first").cast("long").alias("start"), (F.col("last") + width).cast("long").alias("end"))

    # One of each kind of surroundings is compared with the other kinds of its anchor.  Kinds that occur
    # several times are gone already, but what they share with others goes there, too.
    differing = kinds.filter("differ").select("anchor", (F.col("n") > 1).alias("gone"), *PLACE)
    sizes = differing.groupBy("anchor").agg(F.count("*").alias("kinds"))
    around = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + width)
    parts = docs.join(differing.join(sizes, "anchor"), ["doc_id", "text_id"]) \
        .select("anchor", "kinds", "gone", "doc_id", "text_id", "first", around.alias("around"))
    shares = parts.filter(F.col("kinds") > CROWD).mapInPandas(
        divided(width, short), "anchor long, kind long, doc_id long, text_id long, first int, around binary").repartition("anchor")
    alike = Window.partitionBy("anchor", "kind")
    shares = shares.withColumns({"n": F.count("*").over(alike), "copy": F.row_number().over(alike.orderBy("doc_id", "text_id", "first"))}) \
        .withColumn("kinds", F.count(F.when(F.col("copy") == 1, 1)).over(Window.partitionBy("anchor")))
    copied = shares.filter("n > 1").select("doc_id", "text_id", F.col("first").cast("long").alias("start"),
                                           (F.col("first") + F.length("around")).cast("long").alias("end"))
    rest = shares.filter("copy = 1 and kinds > 1").withColumn("gone", F.col("n") > 1).select(*parts.columns)
    few = parts.filter(F.col("kinds") <= CROWD).unionByName(rest.filter(F.col("kinds") <= CROWD)) \
        .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(sorted_shards(width), SPANS)
    each = rest.filter(F.col("kinds") > CROWD).mapInPandas(
        windows(width), "doc_id long, text_id long, start long, high long, low long, gone boolean")
    several = each.groupBy("high", "low").agg(F.count("*").alias("n")).filter("n > 1").select("high", "low")
    many = each.filter("not gone").join(several, ["high", "low"]).select("doc_id", "text_id", "start", (F.col("start") + width).alias("end"))
    return whole.unionByName(copied).unionByName(few).unionByName(many)


def cut(data: bytes, spans: list) -> tuple[bytes, int, int]:
    """The rest without the spans, the bytes removed, and the number of maximal runs."""
    kept, at, n = [], 0, 0
    last = -1
    for start, end in spans:
        if start > last:
            n += 1
            kept.append(data[at:start])
        last = at = max(last, end)
    kept.append(data[max(at, 0):])
    rest = b"".join(kept)
    return rest, len(data) - len(rest), n


def remove_repeats(docs: DataFrame, width: int = 400, short: int = 32) -> DataFrame:
    """doc_id, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row of ``docs``.

    A byte goes if it lies in a string of ``width`` bytes that starts anywhere else in the corpus.
    A null text is an empty one.  Rows that repeat a text lose all of it that is long enough.  A row
    without doc_id takes part like any other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = texts.select(F.coalesce("doc_id", F.lit(-1 << 62)).alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    spans = repeated_spans(named, width, short).distinct().groupBy("doc_id", "text_id") \
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def removed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            data = text.encode()
            rest, gone, n = cut(data, [(s["start"], s["end"]) for s in own] if own is not None else [])
            rows.append((rest, len(data), gone, n))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return named.join(spans, ["doc_id", "text_id"], "left").withColumn("_r", removed("text", "spans")) \
        .select(F.when(F.col("doc_id") != F.lit(-1 << 62), F.col("doc_id")).alias("doc_id"), "_r.*")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur elsewhere."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Find and remove benchmark passages in training documents, with an index of each shard of texts.

A shard's words become numbers: one for each word of the phrases, and one for all others,
of which a run counts once.  The suffixes are sorted, and the words before them in that
order (the Burrows-Wheeler transform) are kept as a wavelet tree of bits with counts.
Phrases are then looked up from their last word to their first, all at once, each as a
range of suffixes, and the ranges' positions follow from those kept for every few words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

#: Lower-cases A-Z, and makes a space of each ASCII character that is no letter or digit.
FOLD = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in bytes(range(256)).lower())
FOLDED_WORD = re.compile(rb"[^ ]+")
RUNS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))
FOUND = StructType().add("n_words", LongType()).add("runs", RUNS).add("items", ArrayType(StringType()))
#: Bytes of text in a shard, bytes of benchmark text searched for at once, and distance of kept positions.
SHARD, BLOCK, KEPT = 2_000_000, 8_000_000, 16


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class WaveletTree:
    """Counts of any number before any position of a sequence, by one row of bits for each binary digit."""

    def __init__(self, sequence: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            ones = (sequence >> digit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones, dtype=np.int32)])
            self.levels.append((digit, zeros))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def rank(self, number: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``number`` occurs before ``position``."""
        start = np.zeros_like(position)
        for digit, zeros in self.levels:
            one = (number >> digit & 1).astype(bool)
            start, position = (np.where(one, zeros[-1] + at - zeros[at], zeros[at]) for at in (start, position))
        return position - start


def sorted_suffixes(sequence: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the compared length for those that are still equal."""
    n = len(sequence)
    order = np.argsort(sequence, kind="stable")
    rank = np.searchsorted(sequence[order], sequence)  # position of the first equal suffix
    width, open_ = 1, np.arange(n)
    while True:
        size = np.bincount(rank[open_], minlength=n)
        open_ = open_[size[rank[open_]] > 1]
        if not len(open_):
            break
        after = np.where(open_ + width < n, rank[np.minimum(open_ + width, n - 1)], -1)
        key = rank[open_] * (n + 1) + after + 1
        by_key = np.argsort(key, kind="stable")
        key, open_ = key[by_key], open_[by_key]
        group = key // (n + 1)
        index = np.arange(len(key))
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        first, base = (np.maximum.accumulate(np.where(new, index, 0)) for new in (new_key, new_group))
        rank[open_] = group + first - base
        width *= 2
    order[rank] = np.arange(n)
    return order


class ShardIndex:
    """A searchable index of a sequence of small numbers."""

    def __init__(self, sequence: np.ndarray, highest: int):
        sequence = np.append(sequence + 1, 0)  # only the end is 0, so every suffix has its own place
        suffixes = sorted_suffixes(sequence)
        self.before = sequence[suffixes - 1]
        self.tree = WaveletTree(self.before, int(highest + 1).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=highest + 2))])
        self.kept = np.where(suffixes % KEPT == 0, suffixes, -1)

    def back(self, number: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that has ``number`` before the suffix of ``row``."""
        return self.first[number] + self.tree.rank(number, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as phrase number and start; ``phrases`` are rows filled from the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for step in range(1, phrases.shape[1] + 1):
            active = np.flatnonzero((lengths >= step) & (high > low))
            number = phrases[active, -step] + 1
            low[active], high[active] = self.back(number, low[active]), self.back(number, high[active])
        phrase = np.repeat(np.arange(len(phrases)), high - low)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[phrase]
        start, open_ = np.zeros(len(row), np.int64), np.arange(len(row))
        for walked in range(KEPT):
            known = self.kept[row[open_]]
            done = known >= 0
            start[open_[done]] = known[done] + walked
            open_ = open_[~done]
            row[open_] = self.back(self.before[row[open_]], row[open_])
        return phrase, start


class Phrases:
    """Windows of ``width`` words of each item; an item of fewer words, but not none, is one window."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.items: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            own = words(text)
            for i in range(max(len(own) - width, 0) + 1 if own else 0):
                self.items.setdefault(tuple(own[i:i + width]), set()).add(item)
        self.number = {word: i for i, word in enumerate(sorted({w for phrase in self.items for w in phrase}), 1)}
        self.lengths = np.array([len(phrase) for phrase in self.items], np.int64)
        self.rows = np.zeros((len(self.items), width), np.int64)
        for row, phrase in zip(self.rows, self.items, strict=True):
            row[width - len(phrase):] = [self.number[word] for word in phrase]
        self.owners = list(self.items.values())

    def find(self, texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int]]], list[set[str]]]:
        """For each text, the merged runs of words inside occurrences, and the items that occur."""
        counts = np.array([len(own) + 1 for own in texts])  # a text ends with a word that no phrase has
        numbers = np.zeros(counts.sum(), np.int64)
        number, at = self.number.get, 0
        for own in texts:
            numbers[at:at + len(own)] = [number(word, 0) for word in own]
            at += len(own) + 1
        places = np.flatnonzero((numbers > 0) | (np.roll(numbers, 1) > 0))
        runs, items = [[] for _ in texts], [set() for _ in texts]
        if not len(self.rows) or not len(places):
            return runs, items
        phrase, start = ShardIndex(numbers[places], len(self.number)).search(self.rows, self.lengths)
        start = places[start]
        first = np.cumsum(counts) - counts
        text = np.searchsorted(first, start, "right") - 1
        for t, p in np.unique(np.column_stack([text, phrase]), axis=0):
            items[t] |= self.owners[p]
        change = np.bincount(start, minlength=len(numbers) + 1) - np.bincount(start + self.lengths[phrase],
                                                                             minlength=len(numbers) + 1)
        hit = np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)
        begins, ends = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
        for begin, end in zip(begins, ends, strict=True):
            t = int(np.searchsorted(first, begin, "right")) - 1
            runs[t].append((int(begin - first[t]), int(end - first[t])))
        return runs, items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    result: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of a bounded size, so that a benchmark of any size can be sent to tasks."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null").toLocalIterator():
        block.append((row.item_id or "", row.text))
        size += len(row.text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with ``passages``: n_words, ``runs`` of words in benchmark windows, and ``items`` that occur.

    ``benchmark`` has item_id and text; each block of it is one pass over the texts.  Null texts and
    items have no words.  Repeated items and rows count like any other.
    """
    spark = docs.sparkSession

    def searched(block: list[tuple[str, str]]):
        shared = spark.sparkContext.broadcast(block)

        @F.pandas_udf(FOUND)
        def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            phrases = Phrases(shared.value, width)

            def found(texts: list[list[bytes]], earlier: pd.DataFrame) -> pd.DataFrame:
                runs, items = phrases.find(texts)
                runs = [merged(own + [(r["start"], r["end"]) for r in old])
                        for own, old in zip(runs, earlier["runs"], strict=True)]
                return pd.DataFrame({
                    "n_words": list(map(len, texts)), "runs": [[{"start": s, "end": e} for s, e in own] for own in runs],
                    "items": [sorted(own | set(old)) for own, old in zip(items, earlier["items"], strict=True)]})

            for texts, earlier in batches:
                shard = np.cumsum(texts.fillna("").str.len().to_numpy(np.int64)) // SHARD
                parts = [found([words(t) for t in texts[shard == s]], earlier[shard == s]) for s in np.unique(shard)]
                yield pd.concat(parts) if parts else found([], earlier)
        return search

    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(RUNS).alias("runs"),
                       F.array().cast("array<string>").alias("items"))
    docs = docs.withColumn("passages", nothing)
    for block in [*blocks(benchmark)] or [[]]:
        docs = docs.withColumn("passages", searched(block)("text", "passages"))
    return docs


@F.pandas_udf(StringType())
def without_runs(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The text without the given runs of words; null where there are none."""
    def cut(text: str | None, own: list) -> str | None:
        if not len(own):
            return None
        data = text.encode()
        spans = [m.span() for m in FOLDED_WORD.finditer(data.translate(FOLD))]
        parts, at = [], 0
        for run in own:
            parts.append(data[at:spans[run["start"]][0]])
            at = spans[run["end"] - 1][1]
        return b"".join([*parts, data[at:]]).decode()
    return pd.Series([cut(text, own) for text, own in zip(texts, runs, strict=True)], dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``, and ``n_chars``, if there is one, right for the new text."""
    found = find_passages(docs, benchmark, width)
    new = max(found.columns, key=len) + "_"  # longer than any name in use
    changed = {"text": F.coalesce(new, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length(new).cast("long"), "n_chars")
    return found.withColumn(new, without_runs("text", "passages.runs")).withColumns(changed).drop(new, "passages")


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of the benchmark, and the items they come from."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark"))
    hit = F.aggregate("passages.runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return find_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "passages.n_words", hit.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

"""Group spelling variants: words that are one character away from a far more frequent word.

Words are cut into grams of variable length.  Where a short gram is frequent, the next character
is added, so that no list of words with a common gram gets long.  One edit spoils only the grams
that cover its place.  The largest number that cover any place of a word is its bound: if as many
of its grams are left out, and one more is taken, that one survives the edit.  So of two words that
are one edit apart, the rarest ``bound + 1`` grams of each have one in common.

Grams are compared with their place and the length of the word.  Pairs that meet are then checked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters of the shortest grams.
SHORT = 3
#: A gram is frequent if it makes up more than one in so many of its length, which bounds their number.
FREQUENT = 20_000


def letter_runs(docs: DataFrame, at_least: int = 7) -> DataFrame:
    """doc_id and ``word`` for each run of Latin letters in the whole texts, with only A-Z in lower case.

    Runs of fewer than ``at_least`` characters are left out.  A null text has none.
    """
    runs = F.filter(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)), lambda w: F.length(w) >= at_least)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, UPPER.lower()))


def counted_grams(longest: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for word in batch["word"]:
                for size in range(SHORT, longest + 1):
                    counts.update(word[i:i + size] for i in range(len(word) - size + 1))
            yield pd.DataFrame(counts.items(), columns=["gram", "n"])
    return rows


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The frequent grams of ``SHORT`` to ``longest`` characters, at most ``FREQUENT`` of each length."""
    grams = words.select("word").mapInPandas(counted_grams(longest), "gram string, n long") \
        .groupBy("gram").agg(F.sum("n").alias("n")).withColumn("size", F.length("gram")).checkpoint()
    least = {r["size"]: r["n"] / FREQUENT for r in grams.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    frequent = [grams.filter((F.col("size") == size) & (F.col("n") > n)) for size, n in least.items()]
    return {r["gram"]: r["n"] for part in frequent for r in part.collect()}


def cut(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str, int]]:
    """(frequency, gram, place) for each place of a word that has room for a gram; those that aren't frequent count as 0."""
    grams = []
    for at in range(len(word) - SHORT + 1):
        end = at + SHORT
        while end < min(at + longest, len(word)) and word[at:end] in frequent:
            end += 1
        grams.append((frequent.get(word[at:end], 0), word[at:end], at))
    return grams


def spoilt(grams: list[tuple[int, str, int]]) -> int:
    """How many grams one edit can change at most."""
    cover = [0] * (len(grams) + SHORT)
    for _, gram, at in grams:
        for place in range(at, at + len(gram)):
            cover[place] += 1
    return max(cover)


def rare_grams(frequent: dict[str, int], longest: int):
    @F.pandas_udf("array<struct<gram string, at int>>")
    def chosen(words: pd.Series) -> pd.Series:
        result = []
        for word in words:
            grams = cut(word, frequent, longest)
            result.append([{"gram": gram, "at": at} for _, gram, at in sorted(grams)[:spoilt(grams) + 1]])
        return pd.Series(result)
    return chosen


def near_words(words: DataFrame, at_least: int) -> DataFrame:
    """Pairs of ``words`` (distinct, with their ``n``) that differ by one edit: each once as word, n, near and near_n."""
    # With this limit, every edit leaves either the first gram of a word or the last one as it is.
    longest = at_least - SHORT
    chosen = rare_grams(frequent_grams(words, longest), longest)
    filed = words.select("word", "n", F.length("word").alias("size"), F.explode(chosen("word")).alias("_g")) \
        .select("word", "n", "size", "_g.gram", "_g.at").checkpoint()
    # The other word has the same length, or lacks a character behind the gram or before it.
    sought = F.explode(F.array(*[F.struct((F.col("at") - moved).alias("at"), (F.col("size") - shorter).alias("size"))
                                 for moved, shorter in ((0, 0), (0, 1), (1, 1))])).alias("_s")
    others = filed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"), "gram", sought) \
        .select("near", "near_n", "near_size", "gram", "_s.*")
    met = filed.join(others, ["gram", "at", "size"]).filter((F.col("near_size") > F.col("size")) | (F.col("near") > F.col("word")))
    return met.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()


def spelling_variants(words: DataFrame, at_least: int = 7, times: int = 10) -> DataFrame:
    """One row for each distinct word of ``at_least`` characters that occurs twice or more; ``words`` has one for each use.

    ``form`` is the most frequent word one edit away (of equally frequent ones the smallest), if it occurs ``times``
    times as often (``form_n``), else null.  ``root`` is where the forms of forms lead to.  ``n`` counts a word's uses,
    ``n_near`` the words one edit away.  Null words are left out.
    """
    if at_least < 2 * SHORT + 1:
        raise ValueError(f"words need at least {2 * SHORT + 1} characters")
    counts = words.filter(F.length("word") >= at_least).groupBy("word").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    pairs = near_words(counts, at_least).checkpoint()
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("_b")) \
        .select("word", "n_near", F.col("_b.near").alias("form"), (-F.col("_b.n")).alias("form_n"))
    known = F.col("form_n") >= times * F.col("n")
    result = counts.join(best, "word", "left").select(
        "word", F.when(known, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("form_n")).alias("form_n")).checkpoint()

    # Each form is so much more frequent that few steps lead to the last; each round doubles those taken.
    roots = result.filter("form is not null").select("word", F.col("form").alias("root"))
    most, steps = result.agg(F.max("n")).first()[0] or 0, 1
    while times ** steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")).checkpoint()
        steps *= 2
    return result.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

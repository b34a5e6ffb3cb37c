"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For each sample, every word draws
two gamma variates and a uniform one from its own hash.  They round the word's weight down to a
random grid and turn the result into a bid, and the word with the least bid is the sample.  Two texts
pick the same word at the same grid point with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over that of the larger.  So the share of equal
samples in two fingerprints estimates it, with a standard error of at most ``0.5 / sqrt(samples)``.

The least bid of a set with the total weight ``w`` has an exponential distribution with the mean ``1 / w``.
Most words of a long text bid far more than that, which shows before any logarithm is taken.

All of it is built-in expressions, which Spark compiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
SPACE = " \t\n\x0b\f\r"
LOW = (1 << 32) - 1
#: Hexadecimal digits that a fingerprint keeps of each sample.
DIGITS = 8
#: Samples taken by one row.  The code for many more is a method too long for the JVM to compile.
TOGETHER = 16
#: The least bid is below so many times its mean, but for one sample in 10 ** 13.
REACH = 30.0


def uniform(hashed: Column, place: int, bits: int) -> Column:
    """A number between 0 and 1, both excluded, from ``bits`` bits of a hash."""
    return (F.shiftrightunsigned(hashed, place * bits).bitwiseAND((1 << bits) - 1).cast("double") + 0.5) * F.lit(0.5 ** bits)


def bid(sample: Column) -> Column:
    """Logarithm of the bid of ``_term`` with the weight ``exp(_log)``, or null if it is sure to be above the least one.

    It depends on the term and its grid point only, so equal bids are equal samples.
    """
    one, other = F.xxhash64("_term", sample), F.xxhash64(sample, "_term")
    fall, rest = uniform(one, 0, 21) * uniform(one, 1, 21), uniform(other, 0, 32) * uniform(other, 1, 32)
    step, height = -F.ln(fall), -F.ln(rest)
    shift = uniform(one, 2, 21)
    # The bid is at least height * fall / weight, and -ln(x) at least 2 * (1 - x) / (1 + x).
    return F.when((1.0 - rest) * 2.0 * fall <= F.col("_reach") * (rest + 1.0),
                  F.ln(height) - step * (F.floor(F.col("_log") / step + shift) - shift + 1.0))


def weighted_fingerprints(terms: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint of each weighted set of ``terms``: ``_term`` (long), ``_weight`` above 0, and columns that name the set.

    Each term stands once in a set.  A column ``_total`` with the set's total weight, or less, saves most of the time
    that large sets take.
    """
    keys = [c for c in terms.columns if c not in ("_term", "_weight", "_total")]
    reach = F.col("_weight") * REACH / F.col("_total") if "_total" in terms.columns else F.lit(2.0)  # 2: every bid counts
    parts = F.explode(F.array(*[F.lit(first) for first in range(0, samples, TOGETHER)])).alias("_first")
    picks = terms.select(*keys, "_term", F.ln("_weight").alias("_log"), reach.alias("_reach"), parts).groupBy(*keys, "_first") \
        .agg(*[F.min(bid(F.col("_first") + i)).alias(f"_{i}") for i in range(TOGETHER)])
    digits = F.concat(*[F.lpad(F.lower(F.hex(F.xxhash64(f"_{i}").bitwiseAND(LOW))), DIGITS, "0") for i in range(TOGETHER)])
    return picks.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_first", digits.alias("digits")))).alias("_all")) \
        .select(*keys, F.left(F.array_join("_all.digits", ""), F.lit(samples * DIGITS)).alias("fingerprint"))


def fingerprints(texts: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint of every text of ``texts``, which has ``text`` and columns that together name each row.

    Words are counted by row.  If the rows are partitioned by one of the naming columns, as they
    are after a join on it, nothing is shuffled for that; else the words' counts are.  Equal texts
    have equal fingerprints.  Null and blank texts count as the empty text, which has a fingerprint
    of its own.  Rows that share a name are taken together, as one text.
    """
    keys = [c for c in texts.columns if c not in ("text", "fingerprint")]
    words = F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), f"[{SPACE}]+")
    return weighted_fingerprints(texts.select(*keys, words.alias("_words"))
                                 .select(*keys, F.size("_words").alias("_n"), F.explode("_words").alias("_word"))
                                 .groupBy(*keys, F.xxhash64("_word").alias("_term"))
                                 .agg(F.count("*").alias("_weight"), F.max("_n").alias("_total")), samples)


def likeness(one: Column | str, other: Column | str, samples: int = SAMPLES) -> Column:
    """Estimated similarity of two texts: the share of samples in which their fingerprints agree."""
    same = [(F.substring(one, 1 + DIGITS * i, DIGITS) == F.substring(other, 1 + DIGITS * i, DIGITS)).cast("int")
            for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))

"""Score the quality of documents with a linear-chain conditional random field over their lines.

Each line is good or bad, judged by its own features, those of the lines beside it, and
the labels beside it.  The probabilities of the lines, weighted by length, make the score
of the document.  Only documents carry labels, so a labelled document teaches its label
for each of its lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Members of the classes of bytes; any other byte is in class 0.
CLASS_MEMBERS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c",
                 bytes(range(128, 256)), b"|", b"!?", b".,;:'\"-()")
CLASSES = 1 + len(CLASS_MEMBERS)
BYTE_CLASS = np.zeros(256, np.uint8)
for _class, _members in enumerate(CLASS_MEMBERS, 1):
    BYTE_CLASS[list(_members)] = _class
#: Features of one line by itself, and with those of the lines beside it.
OWN = CLASSES + 7
FEATURES = 3 * OWN + 3
#: Bytes of text whose lines are measured at once, which bounds memory beside one long text.
CHUNK = 1_000_000


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, lengths of the lines, and the number of lines of each text.

    Shares of byte classes and of marks that follow themselves, length, length of words, share of
    distinct words, and whether the line is empty, short or repeats an earlier one; then the same of
    the previous and the next line, whether there are such lines, and a constant.  An empty text is
    one empty line.
    """
    lines = [text.split(b"\n") for text in texts]
    counts = np.array([len(x) for x in lines])
    flat = [line for own in lines for line in own]
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    data = np.frombuffer(b"".join(flat), np.uint8)
    classes, owner = BYTE_CLASS[data], np.repeat(np.arange(len(flat)), lengths)
    cells = owner * CLASSES + classes
    doubled = np.flatnonzero((data[1:] == data[:-1]) & ((classes[1:] == 0) | (classes[1:] > 5))) + 1
    shares = np.bincount(cells, minlength=len(flat) * CLASSES).reshape(-1, CLASSES) / np.maximum(lengths, 1)[:, None]
    words = shares[:, 4] * lengths + 1
    distinct = np.fromiter((len(set(w)) / len(w) if (w := line.split()) else 1 for line in flat), float, len(flat))
    again = np.zeros(len(flat))
    at = 0
    for own in lines:
        if len(set(own)) < len(own):
            seen = set()
            for i, line in enumerate(own):
                again[at + i] = bool(line) and line in seen
                seen.add(line)
        at += len(own)
    own = np.column_stack([shares, np.bincount(owner[doubled], minlength=len(flat)) / np.maximum(lengths, 1),
                           np.log1p(lengths), np.minimum(lengths / words, 30), distinct, lengths == 0, words < 4, again])
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    has_before, has_after = np.ones(len(flat)), np.ones(len(flat))
    has_before[first] = has_after[first + counts - 1] = 0
    return np.column_stack([own, before * has_before[:, None], after * has_after[:, None], has_before, has_after,
                            np.ones(len(flat))]), lengths, counts


class LineField:
    """Weight of each feature for a good line, and potentials of two labels in a row (bad 0, good 1)."""

    def __init__(self):
        self.weights = np.zeros(FEATURES)
        self.pair = np.zeros((2, 2))

    def marginals(self, scores: np.ndarray, mask: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Forward-backward over the rows of ``scores`` (log odds of good lines, padded where ``mask`` is 0).

        Returns the probability that each line is good, and if asked the expected number of each pair of labels.
        """
        n, steps = scores.shape
        node = np.stack([np.zeros_like(scores), scores], axis=-1)
        ahead, back = np.zeros((steps, n, 2)), np.zeros((steps, n, 2))
        ahead[0] = node[:, 0]
        for t in range(1, steps):
            came = np.logaddexp(ahead[t - 1, :, :1] + self.pair[0], ahead[t - 1, :, 1:] + self.pair[1])
            ahead[t] = np.where(mask[:, t, None], came - came.max(1, keepdims=True) + node[:, t], ahead[t - 1])
        for t in range(steps - 2, -1, -1):
            after = back[t + 1] + node[:, t + 1]
            goes = np.logaddexp(after[:, :1] + self.pair[:, 0], after[:, 1:] + self.pair[:, 1])
            back[t] = np.where(mask[:, t + 1, None], goes - goes.max(1, keepdims=True), 0)
        both = ahead + back
        good = 1 / (1 + np.exp(np.clip(both[:, :, 0] - both[:, :, 1], -500, 500)))
        if not pairs:
            return good.T, None
        joint = ahead[:-1, :, :, None] + self.pair + (back[1:] + node.transpose(1, 0, 2)[1:])[:, :, None, :]
        joint = np.exp(joint - joint.max((2, 3), keepdims=True))
        joint *= (mask.T[1:] / joint.sum((2, 3)))[:, :, None, None]
        return good.T, joint.sum((0, 1))

    def fit(self, pieces: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.5,
            decay: float = 1e-4) -> LineField:
        """Raise the likelihood of the labelled pieces (lines x features) by gradient steps."""
        if not pieces:
            return self
        sizes = np.array([len(piece) for piece in pieces])
        mask = np.arange(sizes.max()) < sizes[:, None]
        lines = np.concatenate(pieces).astype(float)
        centre, spread = lines.mean(0), lines.std(0)
        centre[-1], spread[spread < 1e-6] = 0, 1  # the last feature is the constant
        lines = (lines - centre) / spread
        truth = np.repeat(labels, sizes)
        seen = np.diag([(sizes[labels == 0] - 1).sum(), (sizes[labels == 1] - 1).sum()])
        moments = np.zeros(FEATURES), np.zeros((2, 2))
        odds = np.zeros(mask.shape)
        for _ in range(steps):
            odds[mask] = lines @ self.weights
            good, joint = self.marginals(odds, mask, pairs=True)
            for own, gradient, moment in ((self.weights, (truth - good[mask]) @ lines, moments[0]),
                                          (self.pair, seen - joint, moments[1])):
                slope = gradient / len(lines) - decay * own
                moment += slope ** 2
                own += rate * slope / (np.sqrt(moment) + 1e-8)
        self.weights /= spread
        self.weights[-1] -= centre @ self.weights
        return self

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted share of good lines of each text."""
        features, lengths, counts = line_features(texts)
        odds, result, at = features @ self.weights, np.zeros(len(texts)), 0
        order = np.argsort(counts, kind="stable")
        first = np.cumsum(counts) - counts
        while at < len(order):  # texts with about as many lines go together
            most = max(16, 2 * counts[order[at]])
            group = order[at:np.searchsorted(counts[order], most, "right")][:max(1, 2_000_000 // most)]
            at += len(group)
            steps = np.arange(counts[group].max())
            mask = steps < counts[group][:, None]
            index = np.where(mask, first[group][:, None] + steps, 0)
            good, _ = self.marginals(np.where(mask, odds[index], 0), mask)
            weight = np.where(mask, lengths[index] + 1, 0)
            result[group] = (good * weight).sum(1) / weight.sum(1)
        return result


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, piece_lines: int = 24) -> LineField:
    """Fit the field on ``sample`` labelled documents (doc_id, quality), as even by label as they come.

    Up to half of the sample are bad documents.  A document with more than ``piece_lines`` lines
    gives one run of so many lines from its middle.  Only line features reach the driver, so their
    number is bounded.  Without labelled documents every score is a half.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id") \
        .agg(F.max("quality").cast("int").alias("quality"))
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = known.filter("quality = 0").orderBy(*order).limit(sample // 2) \
        .unionByName(known.filter("quality = 1").orderBy(*order).limit(sample // 2))

    def measured(batches):
        for batch in batches:
            for text, quality in zip(batch.text, batch.quality, strict=True):
                lines = (text or "").encode().split(b"\n")
                start = max(0, (len(lines) - piece_lines) // 2)
                features = line_features([b"\n".join(lines[start:start + piece_lines])])[0]
                yield pd.DataFrame({"quality": [quality], "lines": [features.astype(np.float32).tobytes()]})

    # The sample's size is a parameter, so it can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]) \
        .select("text", "quality").mapInPandas(measured, "quality int, lines binary").collect()
    pieces, truth = [], []
    for row in rows:
        pieces.append(np.frombuffer(row.lines, np.float32).reshape(-1, FEATURES))
        truth.append(row.quality)
    return LineField().fit(pieces, np.array(truth))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with ``score``, from 0 (bad) to 1 (good); a null text is scored as an empty one."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        result, part, size = [], [], 0
        for text in texts:
            part.append((text or "").encode())
            size += len(part[-1])
            if size >= CHUNK:
                result.append(field.scores(part))
                part, size = [], 0
        return pd.Series(np.concatenate([*result, field.scores(part)] if part else result or [np.zeros(0)]))
    return docs.withColumn("score", score("text"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of them, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    return score_quality(docs, train(docs, labels)) \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

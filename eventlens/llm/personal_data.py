"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the well-formed cases.  A skip-chain conditional random field adds
what they miss: each word with a digit or an ``@`` is a node with features of its shape
and of the word before it; neighbouring nodes share a potential, and so do words that
repeat each other, in full or in their last digits, at any distance in the document.
Loopy message passing then lets a phone number that is complete in one place label the
same number where its prefix is missing.  All other words surely are no personal data,
so they need no node.

The field learns from the patterns' own finds in a sample of documents.  It maximises
the likelihood of each label given its neighbours' labels, with features left out at
random so that it comes to rely on the neighbours too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, StringType, StructType

#: Kinds in the order in which they are listed; a node's label is 0 for none, or 1 + the kind.
KINDS = ("email", "ip", "card", "phone")
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
                  .add("added", BooleanType()))

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
BEFORE = re.compile(r"([^\W\d_]+)\W*$")

#: Feature numbers below this stand for a word's shape, those above for the word before it.
SHAPES, FEATURES, LABELS = 64, 256, 1 + len(KINDS)
#: Last digits that make two numbers similar.
SIMILAR_DIGITS = 7
#: Rounds of message passing, the probability from which a label is reported, and how much similar words agree.
ROUNDS, SURE, ALIKE = 8, 0.9, 4.0


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def checked(word: str) -> bool:
    return passes_luhn("".join(c for c in word if c in "0123456789"))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their ``@``: back over the local part, on over the domain, so that long runs cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def patterned(text: str) -> list[tuple[int, int, int]]:
    """Well-formed cases as (kind number, start, end); matches that fail a kind's check are dropped."""
    if not MARKED.search(text):
        return []
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3
                                                               for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


class Nodes:
    """The nodes of one text: spans, features, labels by the patterns, and edges to neighbours and to similar words."""

    def __init__(self, text: str, known: list[tuple[int, int, int]]):
        words = [m.span() for m in WORD.finditer(text)] if MARKED.search(text) else []
        self.spans = [strip(text, *span) for span in words]
        self.labels = np.zeros(len(words), np.int8)
        starts = np.array([start for start, _ in words], np.int64)
        for kind, start, end in sorted(known, key=lambda k: -k[0]):
            first = max(0, int(np.searchsorted(starts, start, "right")) - 1)
            self.labels[first:np.searchsorted(starts, end)] = 1 + kind
        self.features = [features(text, *span) for span in self.spans]
        self.near = [(i - 1, i) for i in range(1, len(words)) if words[i][0] - words[i - 1][1] == 1]
        self.alike = []
        last: dict[str, int] = {}
        for i, (start, end) in enumerate(self.spans):
            word = text[start:end].lower()
            digits = "".join(filter(str.isdigit, word))
            keys = {word} | ({digits[-SIMILAR_DIGITS:]} if len(digits) >= SIMILAR_DIGITS else set())
            self.alike += [(j, i) for j in sorted({last[k] for k in keys if k in last}) if (j, i) not in self.near[-1:]]
            last.update(dict.fromkeys(keys, i))


def strip(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without quotes, brackets and punctuation around it."""
    word = text[start:end]
    left = len(word) - len(word.lstrip("\"'([{<,;:."))
    return start + left, max(start + left, start + len(word.rstrip("\"')]}>,;:.!?")))


def features(text: str, start: int, end: int) -> list[int]:
    """Eight feature numbers of a word: seven of its shape, and one of the word before it."""
    word = text[start:end]
    digits = sum(map(str.isdecimal, word))
    letters = sum(map(str.isalpha, word))
    before = BEFORE.search(text, max(0, start - 40), start)
    code = sum(ord(c) * (i + 1) for i, c in enumerate(before[1].lower()[:12])) if before else 0
    return [min(digits, 20), 21 + min(word.count("."), 4), 26 + min(word.count("-"), 4),
            31 + ("@" in word) + 2 * (letters > 0), 35 + word.startswith("+") + 2 * ("(" in word),
            39 + min(letters, 20) // 4, 45 + ("=" in word) + 2 * ("/" in word) + 4 * (13 <= digits <= 19 and letters == 0 and checked(word)), SHAPES + code % (FEATURES - SHAPES)]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class Field:
    """Potentials of labels: by feature, between neighbouring words, and between similar ones.

    Similar words favour the same label by ``ALIKE`` from the start, as few documents of a
    sample repeat an entity; learning moves this potential where they do.
    """

    def __init__(self):
        self.weights = np.zeros((FEATURES, LABELS))
        self.near = np.zeros((LABELS, LABELS))
        self.alike = ALIKE * np.eye(LABELS)

    def fit(self, features: np.ndarray, labels: np.ndarray, near: np.ndarray, alike: np.ndarray,
            steps: int = 300, rate: float = 0.5, left_out: float = 0.5, decay: float = 1e-4) -> Field:
        """Pseudo-likelihood by gradient steps; ``near`` and ``alike`` are arrays of node pairs."""
        rng, n = np.random.default_rng(5), len(labels)
        if not n:
            return self
        truth = np.eye(LABELS)[labels]
        around = []
        for pairs in (near, alike):
            seen = np.zeros((n, LABELS))
            np.add.at(seen, pairs[:, 0], truth[pairs[:, 1]])
            np.add.at(seen, pairs[:, 1], truth[pairs[:, 0]])
            around.append(seen)
        moments = [np.zeros_like(p) for p in (self.weights, self.near, self.alike)]
        for _ in range(steps):
            kept = rng.random(features.shape) > left_out
            scores = (self.weights[features] * kept[:, :, None]).sum(1) + around[0] @ self.near + around[1] @ self.alike
            wrong = (truth - softmax(scores)) / n
            by_feature = np.zeros_like(self.weights)
            np.add.at(by_feature, features[kept], np.repeat(wrong, kept.sum(1), axis=0))
            pairwise = [(g + g.T) / 2 for g in (around[0].T @ wrong, around[1].T @ wrong)]
            for own, gradient, moment in zip((self.weights, self.near, self.alike), (by_feature, *pairwise), moments,
                                             strict=True):
                moment += gradient ** 2
                own += rate * gradient / (np.sqrt(moment) + 1e-8) - decay * own
        return self

    def marginals(self, features: np.ndarray, near: np.ndarray, alike: np.ndarray) -> np.ndarray:
        """Label probabilities of each node after some rounds of loopy message passing."""
        scores = self.weights[features].sum(1)
        pairs = np.concatenate([near, alike])
        potential = np.exp(np.concatenate([np.broadcast_to(p, (len(e), LABELS, LABELS))
                                           for p, e in ((self.near, near), (self.alike, alike))]))
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        potential, back = np.concatenate([potential, potential]), np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS):
            belief = scores.copy()
            np.add.at(belief, target, messages)
            sent = softmax(belief[source] - messages[back])
            messages = np.log(np.einsum("el,elm->em", sent, potential))
            messages -= messages.max(axis=1, keepdims=True)
        belief = scores.copy()
        np.add.at(belief, target, messages)
        return softmax(belief)


def joined(nodes: list[Nodes]) -> tuple[np.ndarray, ...]:
    """Features, labels and both kinds of edges of several texts, numbered through."""
    base = np.cumsum([0] + [len(n.spans) for n in nodes])
    pairs = [np.array([(i + b, j + b) for n, b in zip(nodes, base, strict=False) for i, j in getattr(n, kind)],
                      np.int64).reshape(-1, 2) for kind in ("near", "alike")]
    return (np.array([f for n in nodes for f in n.features], np.int64).reshape(-1, 8),
            np.concatenate([n.labels for n in nodes] or [np.zeros(0, np.int8)]), *pairs)


def train(docs: DataFrame, sample: int = 2000, longest: int = 20_000) -> Field:
    """Fit the field on up to ``sample`` texts of up to ``longest`` characters that hold a digit or an ``@``.

    Only the nodes' features and edges reach the driver.  Without such texts every
    feature's potential is 0, and the field adds nothing.
    """
    marked = docs.select("text", F.xxhash64("text").alias("order")).filter(F.length("text") <= longest) \
        .filter(F.col("text").rlike("[0-9@]"))
    # Only hashes are sorted to find the sample; copies of a text count once.
    last = marked.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    chosen = marked.filter(F.col("order") <= F.lit(last).cast("long")).groupBy("order").agg(F.min("text").alias("text"))

    @F.pandas_udf(BinaryType())
    def prepared(texts: pd.Series) -> pd.Series:
        def packed(text: str) -> bytes:
            n = Nodes(text, patterned(text))
            body = np.concatenate([np.ravel(np.array(x, np.int32)) for x in (n.features, n.labels, n.near, n.alike)])
            return np.concatenate([[len(n.spans), len(n.near)], body]).astype(np.int32).tobytes()
        return texts.map(packed)

    parts, base = [], 0
    for row in chosen.select(prepared("text").alias("nodes")).collect():
        data = np.frombuffer(row.nodes, np.int32).astype(np.int64)
        n, near = data[:2]
        features, labels, edges = np.split(data[2:], [8 * n, 9 * n])
        edges = edges.reshape(-1, 2) + base
        parts.append((features.reshape(-1, 8), labels, edges[:near], edges[near:]))
        base += n
    return Field().fit(*map(np.concatenate, zip(*parts, strict=True))) if parts else Field()


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``personal_data``: kind, start, end (exclusive, in code points) and whether the field added it.

    Sorted by kind as listed, then start.  The patterns' finds always stay; the field adds
    words that no pattern covers and whose label is sure.  Null and empty texts have an empty list.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found = [patterned(text or "") for text in texts]
        nodes = [Nodes(text or "", known) for text, known in zip(texts, found, strict=True)]
        features, _, near, alike = joined(nodes)
        sure = field.marginals(features, near, alike) if len(features) else np.zeros((0, LABELS))
        result, at = [], 0
        for known, own in zip(found, nodes, strict=True):
            chances = sure[at:at + len(own.spans)]
            at += len(own.spans)
            added = [(int(chances[i].argmax()) - 1, *own.spans[i]) for i in np.flatnonzero(chances[:, 1:].max(1) >= SURE)
                     if own.labels[i] == 0] if len(chances) else []
            result.append([{"kind": KINDS[kind], "start": start, "end": end, "added": new} for kind, start, end, new
                           in sorted([(*k, False) for k in known] + [(*a, True) for a in added])])
        return pd.Series(result, dtype=object)

    return docs.withColumn("personal_data", spans("text"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def counted(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def run_personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' finds, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs)).drop("text") \
        .withColumn("patterned", F.filter("personal_data", lambda s: ~s["added"]))
    return found.select("doc_id", *[counted(F.col("patterned"), kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(F.col("patterned")), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"),
                        (F.size("personal_data") - F.size("patterned")).cast("long").alias("n_added"))

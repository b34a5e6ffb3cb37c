"""Count the word pieces of texts without building them.

Words are cut greedily: the longest vocabulary entry first, then the longest one of what
is left.  A trie of the vocabulary with failure links does this in one pass over a word.
When the walk can't go on at a node, its link leads to the node of what remains after the
pieces that are certain by then, and their number, computed beforehand, is added.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

#: How the vocabulary's tokenizer splits a text into words; a space belongs to the word after it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Different words whose counts a task remembers at once.
REMEMBERED = 500_000
COUNTS = StructType().add("n_words", LongType()).add("n_tokens", LongType())


class PieceCounter(dict):
    """Number of pieces by word; a missing word is counted on first use."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        self.child: dict[int, int] = {}
        entries = set()
        for entry in vocabulary:
            node = 0
            for byte in entry:
                node = self.child.setdefault(node << 8 | byte, len(self.child) + 1)
            entries.add(node)
        entries.discard(0)
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        self.link = [-1] * (len(self.child) + 1)
        self.popped = [0] * (len(self.child) + 1)
        level = [0]
        while level:
            ahead = []
            for parent in level:
                for byte, node in below.get(parent, ()):
                    ahead.append(node)
                    if node in entries:
                        self.link[node], self.popped[node] = 0, 1
                    elif parent:
                        self.link[node], self.popped[node] = self.step(self.link[parent], byte, self.popped[parent])
            level = ahead

    def step(self, node: int, byte: int, popped: int) -> tuple[int, int]:
        """Follow links from ``node`` until one can go on with ``byte``; -1 where the rest can't be cut."""
        while node >= 0:
            if (further := self.child.get(node << 8 | byte)) is not None:
                return further, popped
            popped, node = popped + self.popped[node], self.link[node]
        return -1, 0

    def __missing__(self, word: str) -> int:
        """Count by one walk; a word that can't be cut whole counts as one unknown piece."""
        node, pieces = 0, 0
        for byte in word.encode():
            node, pieces = self.step(node, byte, pieces)
            if node < 0:
                break
        while node > 0:
            pieces, node = pieces + self.popped[node], self.link[node]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = pieces if node == 0 else 1
        return count


def read_vocabulary(path: str) -> list[bytes]:
    """Entries of a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of the whole ``text``; both are 0 for null and empty texts.

    The vocabulary, a fixed list however many documents there are, goes to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(COUNTS)
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = PieceCounter(shared.value)
        for texts in batches:
            words = [WORDS.findall(text or "") for text in texts]
            yield pd.DataFrame({"n_words": list(map(len, words)),
                                "n_tokens": [sum(map(pieces.__getitem__, own)) for own in words]}, dtype="int64")

    return docs.withColumn("_counts", counts("text")) \
        .withColumns({"n_words": F.col("_counts.n_words"), "n_tokens": F.col("_counts.n_tokens")}).drop("_counts")


def run_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document; ``vocabulary`` is a rank file, by default one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(path)).drop("text")

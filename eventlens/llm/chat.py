"""Format conversations for training, with a loss mask that covers just the assistant's texts.

A conversation is rendered whole, and the character span of each turn's text is noted.
The rendered string is encoded once, with the characters that each token covers.  Turn
spans and token spans are both sorted, so a binary search finds the tokens of each turn.

``<|im_start|>role<|im_sep|>text<|im_end|>`` marks a turn.  A control string inside a role
or text, of this format or another, gets a backslash after its first character, and one
that already has some gets one more, so that reading back can take it away again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, IntegerType, LongType, StringType, StructType
from tokenizers import AddedToken, Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Beginnings of control strings that a text may not contain as they are.
RESERVED = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
PLAIN = re.compile("|".join(re.escape(r[0]) + r"\\*" + re.escape(r[1:]) for r in RESERVED))
ESCAPED = re.compile("|".join(re.escape(r[0]) + r"\\+" + re.escape(r[1:]) for r in RESERVED))
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL)

FORMATTED = StructType().add("formatted", StringType()).add("token_ids", ArrayType(IntegerType())) \
    .add("token_starts", ArrayType(IntegerType())).add("token_ends", ArrayType(IntegerType())) \
    .add("loss_mask", ArrayType(ByteType()))
READ_BACK = StructType().add("n_turns", LongType()).add("turns", StringType()).add("loss_text", StringType())


def escape(text: str) -> str:
    return PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the sorted spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """1 for each token that covers characters of a span; tokens and spans are sorted."""
    result = np.zeros(len(starts), np.int8)
    first = np.searchsorted(ends, [start for start, _ in spans], "right")
    last = np.searchsorted(starts, [end for _, end in spans], "left")
    for one, other in zip(first.tolist(), last.tolist(), strict=True):
        result[one:other] = 1
    return result


def masked_pieces(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The stretches of ``text`` under the mask; tokens that share a character cover it once."""
    kept = np.flatnonzero(loss)
    if not len(kept):
        return []
    starts, reach = starts[kept], np.maximum.accumulate(ends[kept])
    new = np.flatnonzero(starts[1:] > reach[:-1])
    return [text[start:end] for start, end in zip(starts[np.append(0, new + 1)].tolist(), reach[np.append(new, -1)].tolist(),
                                                  strict=True)]


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that keeps the marks of turns as single tokens, so no token crosses the edge of a text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (START, SEPARATOR, END)])
    return tokenizer


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """One row for each conv_id: the formatted string, its tokens with their spans, and the loss mask.

    ``turns`` has conv_id, turn, role and text.  Turns stand in order of ``turn``, nulls first, equal
    ones by role and text; repeated rows stay repeated.  A null role or text is an empty one, and
    a null conv_id is a conversation of its own.  ``definition`` is a tokenizer's JSON text.  A
    conversation becomes one string, so its own rows do have to meet in one task.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf(FORMATTED)
    def formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(shared.value)
        for conversations in batches:
            rows = []
            for conversation in conversations:
                text, spans = render([(t["role"], t["text"]) for t in conversation])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                offsets = encoded.offsets
                starts, ends = np.fromiter(chain.from_iterable(offsets), np.int32, 2 * len(offsets)).reshape(-1, 2).T.copy()
                rows.append((text, np.array(encoded.ids, np.int32), starts, ends, mask(starts, ends, spans)))
            yield pd.DataFrame(rows, columns=FORMATTED.names)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *text))).alias("_turns")) \
        .select("conv_id", formatted("_turns").alias("_all")).select("conv_id", "_all.*")


@F.pandas_udf(READ_BACK)
def read_back(formatted: pd.Series, starts: pd.Series, ends: pd.Series, masks: pd.Series) -> pd.DataFrame:
    """Turns (role and text, a line break after each) and the text under the loss mask, both unescaped."""
    rows = []
    for text, first, last, loss in zip(formatted, starts, ends, masks, strict=True):
        turns = [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]
        rows.append((len(turns), "".join(f"{role}\n{body}\n" for role, body in turns), "".join(map(unescape, masked_pieces(text, first, last, loss)))))
    return pd.DataFrame(rows, columns=READ_BACK.names)


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from the formatted conversations."""
    return formatted.withColumn("_read", read_back("formatted", "token_starts", "token_ends", "loss_mask")) \
        .select("conv_id", "_read.n_turns", F.sha2("_read.turns", 256).alias("turns_sha256"),
                F.length("_read.loss_text").cast("long").alias("loss_chars"),
                F.sha2("_read.loss_text", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"),
                F.size("token_ids").cast("long").alias("n_tokens"))


def summarise_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations and read them back; ``tokenizer`` is a JSON file, by default one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return summarise_formatted(format_conversations(turns, file.read()))

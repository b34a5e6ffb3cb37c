"""Find license notices: blocks of text that hold most words of a known notice.

All words of the notices are ordered by how rare they are in the whole corpus.  A block that holds
``percent`` % of a notice's distinct words must hold one of its few rarest, so only blocks around
those are looked at.  Of these, blocks with too few words of any notice are dropped by their
length, and those whose rare words come too late in the order by position.  The rest is compared in full.

The blocks of a notice are twice as long as it is and overlap by half, so each stretch of its
length lies in one.  Phrases are found in the same way, as notices that must be there in full, and
then their words must stand in a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from eventlens.llm.contamination import words

#: Phrases that name a license or reserve rights, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Sentences by which public licenses are declared, with their labels.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
}

_SPAN = StructType().add("label", StringType()).add("start", LongType()).add("end", LongType())
FOUND = StructType().add("n_words", LongType()).add("phrases", ArrayType(_SPAN)) \
    .add("notices", ArrayType(StructType(_SPAN.fields + StructType().add("share", DoubleType()).fields)))


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    exact: bool
    #: Distinct words, the rarest first, and how many of them a block must hold.
    ordered: tuple[bytes, ...]
    needed: int


class Notices:
    """Notices and phrases, filed under their rarest words."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], percent: int, frequency: dict[bytes, int]):
        self.rank = {w: i for i, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
        self.filed: dict[bytes, list[tuple[int, Template]]] = {}
        for texts, exact in ((phrases, True), (notices, False)):
            for text, label in texts.items():
                own = tuple(words(text))
                ordered = tuple(sorted(set(own), key=self.rank.__getitem__))
                needed = len(ordered) if exact else -(-len(ordered) * percent // 100)
                for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
                    self.filed.setdefault(word, []).append((place, Template(label, own, exact, ordered, needed)))

    def blocks(self, text: list[bytes]) -> Iterator[tuple[Template, int, int]]:
        """Each notice with the blocks (start, number of its distinct words) of ``text`` that hold enough of it."""
        if self.filed.keys().isdisjoint(text):
            return
        seen = set()
        for at in [i for i, word in enumerate(text) if word in self.filed]:
            for place, template in self.filed[text[at]]:
                size = len(template.words)
                for block in (at // size - 1, at // size):
                    if block < 0 or (template, block) in seen:
                        continue
                    seen.add((template, block))
                    known = {w for w in text[block * size:(block + 2) * size] if w in self.rank}
                    if len(known) < template.needed:
                        continue
                    # They share at most ``place`` words before this one in the order, and no more from it on than either has.
                    later = sum(self.rank[w] >= self.rank[text[at]] for w in known)
                    if place + min(len(template.ordered) - place, later) < template.needed:
                        continue
                    shared = len(known.intersection(template.ordered))
                    if shared >= template.needed:
                        yield template, block * size, shared

    def find(self, text: list[bytes]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
        """Places of phrases (label, start, end), and blocks with most of a notice (with the share of it)."""
        phrases, notices = set(), []
        for template, start, shared in self.blocks(text):
            size = len(template.words)
            if template.exact:
                phrases |= {(template.label, i, i + size) for i in range(start, start + size + 1)
                            if tuple(text[i:i + size]) == template.words}
            else:
                notices.append((template.label, start, min(start + 2 * size, len(text)), shared / len(template.ordered)))
        return sorted(phrases, key=lambda p: p[1:]), sorted(notices, key=lambda n: n[1:])


def word_frequency(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of the ``wanted`` words occurs in the whole texts of ``docs``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(filter(wanted.__contains__, words(text)))
        yield pd.DataFrame(counts.items(), columns=["word", "n"])
    rows = docs.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(wanted, 0) | {bytes(r["word"]): r["n"] for r in rows}


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  percent: int = 80) -> DataFrame:
    """``docs`` with a column ``licenses``: the number of words, places of phrases, and blocks that hold a notice.

    Both carry a label, and a start and end in words of the text; a block also has the ``share`` of the notice's
    distinct words that it holds, ``percent`` % or more.  A null text has no words.  A column ``licenses`` of
    ``docs`` is replaced.
    """
    wanted = {w for text in (*phrases, *notices) for w in words(text)}
    known = Notices(phrases, notices, percent, word_frequency(docs, wanted))

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = words(text)
            places, blocks = known.find(own)
            rows.append((len(own), [dict(zip(("label", "start", "end"), p, strict=True)) for p in places],
                         [dict(zip(("label", "start", "end", "share"), b, strict=True)) for b in blocks]))
        return pd.DataFrame(rows, columns=FOUND.names)
    return docs.withColumn("licenses", found("text"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document mentions or declares, and the surest sign of one as ``score``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    places, blocks = F.col("licenses.phrases"), F.col("licenses.notices")
    labels = [F.transform(c, lambda x: x["label"]) for c in (places, blocks)]
    joined = [F.concat_ws(",", F.array_sort(F.array_distinct(c))) for c in (labels[0], F.concat(*labels))]
    share = F.array_max(F.transform(blocks, lambda x: x["share"]))
    return find_licenses(docs).select(
        "doc_id", "licenses.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(places, lambda x: x["start"])).alias("last_word"),
        joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0))).alias("score"))

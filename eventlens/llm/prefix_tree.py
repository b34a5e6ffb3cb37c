"""Merge conversations into a tree of shared beginnings, and measure every node of it.

A turn becomes two numbers, so a conversation is a row of numbers.  The rows are dealt over
tasks by range.  Each task pads its rows to matrices, sorts them, and finds where a row first
differs from the one before: from there on its turns start new nodes.  Sums over the rows
between two starts then measure all nodes of a depth at once.

What a row adds to a node depends only on the rows beside it, so the parts of a node that
spans several tasks add up.  Only nodes at the edges of a task have such parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

#: Turns that are sorted together, and columns of one padded matrix.
SHARD, WIDTH = 500_000, 64
#: conv_ids in one piece of text while the members of a node come from several tasks.
PIECE = 500
#: Nodes at the edges of tasks that are sent to all tasks; beyond that they are joined by key.
SENT = 100_000
#: Numbers that stand for a turn.
CODES = 2
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", *MEASURES, "ends_sha256"]
PARTS = "shard long, open boolean, origin long, depth long, conv_id long, parent_conv_id long, parent_origin long, " \
        + "".join(f"{m} long, " for m in MEASURES) + "ends_sha256 string, ends array<string>"


def paths(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: ``path`` holds its turns as numbers, ``sizes`` the UTF-8 bytes of their texts.

    ``turns`` has conv_id, turn, role and text.  Turns stand in order of ``turn``, nulls first, and equal ones
    in a fixed order.  A null role or text is an empty one.  Rows without conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    codes = [F.shiftrightunsigned(F.xxhash64(F.lit(i), role, text), 1).alias(f"code{i}") for i in range(CODES)]
    rows = F.sort_array(F.collect_list(F.struct("turn", *codes, F.octet_length(text).cast("long").alias("size"))))
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(rows.alias("_turns")).select(
        "conv_id", F.flatten(F.transform("_turns", lambda t: F.array(*[t[f"code{i}"] for i in range(CODES)]))).alias("path"),
        F.transform("_turns", lambda t: t["size"]).alias("sizes"))


def sorted_rows(codes: np.ndarray, first: np.ndarray, length: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of ``codes`` (equal ones by id), and how many codes each shares with the one before it."""
    columns = np.arange(WIDTH)

    def padded(rows: np.ndarray, band: int) -> np.ndarray:
        inside = band + columns < length[rows, None]
        return np.where(inside, codes[np.where(inside, first[rows, None] + band + columns, 0)], -1)

    order = np.argsort(ids, kind="stable")
    bands = range(0, int(length.max()), WIDTH)
    for band in reversed(bands):  # the sort is stable, so the last columns come first
        ended, longer = order[length[order] <= band], order[length[order] > band]
        order = np.concatenate([ended, longer[np.lexsort(padded(longer, band).T[::-1])]])
    shared = np.zeros(len(order), np.int64)
    alike = np.arange(1, len(order))
    for band in bands:
        changed = np.logical_or.accumulate(padded(order[alike], band) != padded(order[alike - 1], band), axis=1)
        shared[alike] += (~changed).sum(axis=1)
        alike = alike[~changed[:, -1] & (length[order[alike]] > band + WIDTH)]
    return order, np.minimum(shared, length[order])


def common(one: str, other: str) -> Column:
    """How many turns two paths have in common before they differ."""
    differs = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.floor(F.when(differs == 0, F.size(one)).otherwise(differs - 1) / CODES)


def measured(edges: list[Row]):
    """Nodes of each task.  ``edges`` has, for each one with rows, the turns that its first row shares with its last
    row (``inside``) and with the last row of the task before (``joint``)."""
    shards, joints = np.array([e.shard for e in edges]), np.array([e.joint for e in edges] + [-1])
    through = np.minimum(joints[:-1], [e.inside for e in edges])

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pd.concat(batches)
        own = int(np.searchsorted(shards, rows["shard"].iloc[0]))
        length = rows["sizes"].map(len).to_numpy(np.int64)
        first = np.cumsum(length) - length
        codes = np.concatenate([*rows["path"], np.zeros(1, np.int64)]).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(np.concatenate([*rows["sizes"], np.zeros(0)])).astype(np.int64)])
        ids = rows["conv_id"].to_numpy(np.int64)

        order, shared = sorted_rows(codes, first * CODES, length * CODES, ids)
        shared //= CODES
        first, length, ids = first[order], length[order], ids[order]
        shared[0] = joints[own]
        following = np.append(shared[1:], joints[own + 1])
        # A node that the first row continues began in the last task before that it does not run through.
        least = np.minimum.accumulate(through[:own][::-1])
        above, above_origin = np.zeros(len(ids), np.int64), np.full(len(ids), -1)

        alive = np.arange(len(ids))
        for depth in range(int(length.max()) + 1):
            alive = alive[length[alive] >= depth]
            starts = shared[alive] < depth
            starts[0] = True
            at = np.flatnonzero(starts)
            heads, sizes = alive[at], np.diff(np.append(at, len(alive)))
            origin = np.full(len(at), own)
            goes_on = np.zeros(len(at), bool)
            if heads[0] == 0 and shared[0] >= depth:
                goes_on[0], origin[0] = True, own - 1 - int(np.argmax(least < depth))
            if alive[-1] == len(ids) - 1 and following[-1] >= depth:
                goes_on[-1] = True
            low = max(depth - 1, 0)
            saved = before[first[alive] + np.maximum(shared[alive], low)] - before[first[alive] + low]
            smallest = np.minimum.reduceat(ids[alive], at)
            ending = np.add.reduceat((length[alive] == depth).astype(np.int64), at)
            members = [ids[head:head + n] for head, n in zip(heads, ending, strict=True)]  # the shortest rows come first
            texts = [",".join(map(str, m.tolist())) if len(m) and not more else "" for m, more in zip(members, goes_on, strict=True)]
            yield pd.DataFrame({
                "shard": own, "open": goes_on, "origin": origin, "depth": depth, "conv_id": smallest,
                "parent_conv_id": pd.array(above[heads], "Int64") if depth else pd.array([None] * len(at), "Int64"),
                "parent_origin": above_origin[heads], "n_convs": sizes,
                "n_children": np.add.reduceat(((shared[alive] <= depth) & (length[alive] > depth)).astype(np.int64), at),
                "n_leaves": np.add.reduceat((following[alive] < length[alive]).astype(np.int64), at),
                "saved_tokens": np.add.reduceat(saved, at),
                "ends_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else NO_MEMBERS for t in texts],
                "ends": [[",".join(map(str, m[i:i + PIECE].tolist())) for i in range(0, len(m), PIECE)] if more else None
                         for m, more in zip(members, goes_on, strict=True)]})
            above[alive] = np.repeat(smallest, sizes)
            above_origin[alive] = np.repeat(np.where(goes_on, origin, -1), sizes)
    return nodes


def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined pieces of each node, which come in order; only one digest is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for origin, depth, piece in zip(batch["origin"], batch["depth"], batch["piece"], strict=True):
            if node == (origin, depth):
                digest.update(b"," + piece.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (origin, depth), hashlib.sha256(piece.encode())
        yield pd.DataFrame(done, columns=["origin", "depth", "ends_sha256"])
    yield pd.DataFrame([(*node, digest.hexdigest())] if node else [], columns=["origin", "depth", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (as ``paths`` returns them, one row for each conv_id).

    A node is named by ``depth`` and ``conv_id``, the smallest of its members, which are the conversations that
    start with it; the root, at depth 0, has all.  ``saved_tokens`` sums, over its subtree, the bytes of text that
    members need not repeat.  ``ends_sha256`` digests the conv_ids that have no further turn, in ascending order.
    Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    rows = conversations.select("conv_id", "path", "sizes").checkpoint()
    turns = rows.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, 1 + turns // SHARD)
    # Equal conversations are dealt by conv_id, so any number of them spreads over tasks.
    dealt = rows.repartitionByRange(shards, "path", "conv_id").checkpoint().withColumn("shard", F.spark_partition_id())

    # All that is gathered of each task is how many turns its first row shares with its last, and with the one before.
    ends = F.struct("path", "conv_id")
    edges = dealt.groupBy("shard").agg(F.min(ends).alias("first"), F.max(ends).alias("last")) \
        .withColumn("before", F.lag("last").over(Window.orderBy("shard"))).select(
            "shard", common("first.path", "last.path").alias("inside"),
            F.when(F.col("before").isNull(), -1).otherwise(common("first.path", "before.path")).alias("joint")) \
        .orderBy("shard").collect()
    parts = dealt.mapInPandas(measured(edges), PARTS).checkpoint()

    at_edges = parts.filter("open")
    pieces = at_edges.select("origin", "depth", "shard", F.posexplode("ends").alias("place", "piece")) \
        .repartition("origin", "depth").sortWithinPartitions("origin", "depth", "shard", "place")
    ended = pieces.select("origin", "depth", "piece").mapInPandas(digests, "origin long, depth long, ends_sha256 string")
    joined = at_edges.groupBy("origin", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_origin").alias("parent_origin"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(m).alias(m) for m in MEASURES]) \
        .join(ended, ["origin", "depth"], "left").fillna(NO_MEMBERS, ["ends_sha256"]).checkpoint()

    parents = joined.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("_parent"))
    if sum(e.joint + 1 for e in edges) <= SENT:
        parents = F.broadcast(parents)
    nodes = parts.filter("not open").select("parent_origin", *COLUMNS).unionByName(joined.select("parent_origin", *COLUMNS))
    return nodes.join(parents, ["parent_origin", "depth"], "left") \
        .withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")).select(*COLUMNS)

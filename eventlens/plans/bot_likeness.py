"""Find accounts that act like bots but do not say so.

Declared bots show what bots do: which share of their events are pushes, pull requests, reviews and
so on.  A logistic regression learns to tell them from all other accounts by that alone.  The name
is no input, nor is how busy an account is, which would only point at busy people.  Undeclared bots
among the others are few enough to do little harm in training, and no account is scored by a model
that was trained on it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_bot
from eventlens.operators.dedup import one_per_id
from eventlens.sources.archive import read_raw_events

KINDS = ["PushEvent", "PullRequestEvent", "PullRequestReviewEvent", "PullRequestReviewCommentEvent", "IssuesEvent",
         "IssueCommentEvent", "WatchEvent", "ForkEvent", "CreateEvent", "DeleteEvent", "ReleaseEvent"]
#: Each account is scored by a model that was trained on the other parts.
PARTS = 2


def account_behaviour(raw: DataFrame) -> DataFrame:
    """One row per account: ``events``, whether it ``is_bot`` by name, and the share of each of ``KINDS`` in its events."""
    events = one_per_id(raw.where("actor.login is not null").select("id", F.col("actor.login").alias("username"), "type"))
    n = F.count(F.lit(1))
    return events.groupBy("username").agg(n.alias("events"), *[(F.count_if(F.col("type") == kind) / n).alias(kind) for kind in KINDS]) \
        .withColumn("is_bot", is_bot("username"))


def bot_likeness(accounts: DataFrame) -> DataFrame:
    """``username``, ``events``, ``is_bot`` and ``score`` (0 to 1) of every account (as ``account_behaviour`` returns them).

    In training an account weighs the root of its events, as few events say little, and bots weigh as much as all
    others, so 0.5 is the border between them.  Where the accounts to learn from are all of one sort, nothing can be
    learned, and the score is null.
    """
    rows = VectorAssembler(inputCols=KINDS, outputCol="features").transform(accounts).select(
        "username", "events", "is_bot", "features", F.pmod(F.xxhash64("username"), F.lit(PARTS)).alias("part"),
        F.sqrt("events").alias("evidence")).checkpoint()
    evidence = {(r["part"], r["is_bot"]): r["total"] for r in rows.groupBy("part", "is_bot").agg(F.sum("evidence").alias("total")).collect()}
    scored = []
    for part in range(PARTS):
        own, rest = rows.where(F.col("part") == part), rows.where(F.col("part") != part)
        bots, others = (sum(n for (p, b), n in evidence.items() if p != part and b == kind) for kind in (True, False))
        if bots and others:
            weight = F.col("evidence") * F.when(F.col("is_bot"), others / bots).otherwise(1.0)
            labelled = rest.withColumn("label", F.col("is_bot").cast("double")).withColumn("weight", weight)
            model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(labelled)
            own = model.transform(own).withColumn("score", vector_to_array("probability")[1])
        else:
            own = own.withColumn("score", F.lit(None).cast("double"))
        scored.append(own.select("username", "events", "is_bot", "score"))
    result = scored[0]
    for other in scored[1:]:
        result = result.unionByName(other)
    return result


def run_undeclared_bot_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """All accounts in the archive of ``folder`` that are no declared bots, with how much they act like one."""
    return bot_likeness(account_behaviour(read_raw_events(spark, folder))).where(~F.col("is_bot")).drop("is_bot")

"""Repositories that people star together.

The search starts from the watch list: a user who starred a watched repository brings all their
other stars as candidates.  So the work grows with the stars, times the short list of watched
repositories that a user starred, and never with the square of a user's stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.topk import top_k_per_group
from eventlens.sources.archive import read_raw_events
from eventlens.sources.watch_list import read_watch_list

TOP_RELATED = 10
#: Tasks over which the stars of one user are spread.
SPREAD = 16


def stargazers(raw: DataFrame) -> DataFrame:
    """Who starred what: each ``repo_name`` and ``user`` once."""
    return raw.where((F.col("type") == "WatchEvent") & F.col("repo.name").isNotNull() & F.col("actor.login").isNotNull()) \
        .select(F.col("repo.name").alias("repo_name"), F.col("actor.login").alias("user")).distinct()


def related_repos(stars: DataFrame, watch: DataFrame, k: int = TOP_RELATED) -> DataFrame:
    """For each watched repository the ``k`` others that share most stargazers with it.

    ``similarity`` is the shared part of all who starred either.  Ties go to the higher similarity, then by name.
    A watched repository without stars has no rows.
    """
    stars = stars.withColumn("part", F.pmod(F.xxhash64("repo_name"), F.lit(SPREAD)))
    fans = stars.join(watch.select("repo_name").distinct(), "repo_name", "left_semi") \
        .groupBy("user").agg(F.collect_list("repo_name").alias("watched")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    shared = stars.join(fans, ["user", "part"]) \
        .select(F.explode("watched").alias("watched_repo"), F.col("repo_name").alias("related_repo")) \
        .groupBy("watched_repo", "related_repo").agg(F.count(F.lit(1)).alias("shared_stargazers"))
    totals = stars.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n"))
    own = totals.select(F.col("repo_name").alias("watched_repo"), F.col("n").alias("own"))
    others = totals.select(F.col("repo_name").alias("related_repo"), F.col("n").alias("others"))
    either = F.col("own") + F.col("others") - F.col("shared_stargazers")
    scored = shared.where("watched_repo <> related_repo").join(others, "related_repo").join(own, "watched_repo") \
        .withColumn("similarity", F.col("shared_stargazers") / either)
    order = [F.desc("shared_stargazers"), F.desc("similarity"), F.asc("related_repo")]
    return top_k_per_group(scored, ["watched_repo"], order, k) \
        .select(F.col("watched_repo").alias("repo_name"), "rank", "related_repo", "shared_stargazers", "similarity")


def run_related_repos_by_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Related repositories of the watch list of ``folder`` (see ``related_repos``)."""
    return related_repos(stargazers(read_raw_events(spark, folder)), read_watch_list(spark, folder))


# Reference SQL (DuckDB) over the tables raw_events and watch_list.
RELATED_REPOS_SQL = """
WITH stars AS (SELECT DISTINCT repo.name AS repo, actor.login AS who FROM raw_events
  WHERE type = 'WatchEvent' AND repo.name IS NOT NULL AND actor.login IS NOT NULL),
shared AS (SELECT a.repo, b.repo AS other, count(*) AS n FROM stars a JOIN stars b ON a.who = b.who AND a.repo <> b.repo
  WHERE a.repo IN (SELECT repo_name FROM watch_list) GROUP BY a.repo, b.repo),
scored AS (SELECT *, n / (SELECT count(DISTINCT who) FROM stars s WHERE s.repo IN (shared.repo, shared.other)) AS similarity
  FROM shared)
SELECT * FROM (
  SELECT repo AS repo_name, CAST(row_number() OVER (PARTITION BY repo ORDER BY n DESC, similarity DESC, other COLLATE "binary")
    AS INTEGER) AS rank, other AS related_repo, n AS shared_stargazers, similarity FROM scored)
WHERE rank <= 10
"""

"""Closing times of pull requests and issues.

Every closed event of a pull request or issue carries its opening and closing
time.  Per (repository, number) the stored times are those of the latest
closed event by event time and then numeric id, each field from the latest
event in which it is set.  Each value travels with its own ordering column
(``<value>__order``) so stored results and new partial results merge again
with the same aggregation: an upsert is ``merge_latest(stored ∪ new)``.

Durations (closing minus opening, non-negative) feed two histograms over all
repositories, per-repository means placed in those histograms, and per-label
statistics of issues.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.functions.text import period_text
from eventlens.functions.time import parse_utc, seconds_between
from eventlens.operators.dedup import numeric_id
from eventlens.operators.histogram import (Edges, duration_bounds, fixed_histogram, log_histogram,
                                           log_seconds)
from eventlens.operators.topk import rank_within_group
from eventlens.operators.upsert import latest_non_null
from eventlens.sources.archive import read_raw_events

TIMES = ["opening_time", "closing_time"]
PR_KEYS = ["repo_name", "pull_request_number"]
ISSUE_KEYS = ["repo_name", "issue_number"]
LABEL_KEYS = ["repo_name", "label", "issue_number"]


def event_order(created_at_text: Column | str = "created_at", id_col: Column | str = "id") -> Column:
    """The order of events for last-write-wins: event time, then id as a number."""
    return F.struct(parse_utc(created_at_text).alias("ts"), numeric_id(id_col).alias("nid"))


def _with_orders(df: DataFrame, order: Column, values: list[str]) -> DataFrame:
    return df.select("*", *[order.alias(f"{v}__order") for v in values])


def merge_latest(df: DataFrame, keys: list[str], values: list[str] = TIMES) -> DataFrame:
    """One row per key; each value from its latest row where it is set.

    Input and output carry ``<value>__order``; the merge is associative and
    idempotent, so it merges stored tables, batch partials and duplicates alike.
    """
    aggs = []
    for v in values:
        aggs += [latest_non_null(v, f"{v}__order").alias(v),
                 F.max(F.when(F.col(v).isNotNull(), F.col(f"{v}__order"))).alias(f"{v}__order")]
    return df.groupBy(*keys).agg(*aggs)


def closed_pull_request_times(raw: DataFrame) -> DataFrame:
    """Times of every closed PullRequestEvent with their per-value orders (not merged)."""
    pr = F.col("payload.pull_request")
    closed = raw.where((F.col("type") == "PullRequestEvent") & (F.col("payload.action") == "closed"))
    return _with_orders(closed.select(
        F.col("repo.name").alias("repo_name"), pr["number"].alias("pull_request_number"),
        parse_utc(pr["created_at"]).alias("opening_time"),
        parse_utc(pr["closed_at"]).alias("closing_time"),
        "created_at", "id"), event_order(), TIMES).drop("created_at", "id")


def closed_issue_times(raw: DataFrame, with_labels: bool = False) -> DataFrame:
    """Times of every closed IssuesEvent with their per-value orders (not merged)."""
    issue = F.col("payload.issue")
    closed = raw.where((F.col("type") == "IssuesEvent") & (F.col("payload.action") == "closed"))
    cols = [F.col("repo.name").alias("repo_name"), issue["number"].alias("issue_number"),
            parse_utc(issue["created_at"]).alias("opening_time"),
            parse_utc(issue["closed_at"]).alias("closing_time"), "created_at", "id"]
    if with_labels:
        names = F.array_distinct(F.transform(issue["labels"], lambda label: label["name"]))
        cols.append(names.alias("_labels"))
    return _with_orders(closed.select(*cols), event_order(), TIMES).drop("created_at", "id")


def pull_request_closing_times(raw: DataFrame) -> DataFrame:
    return merge_latest(closed_pull_request_times(raw), PR_KEYS)


def issue_closing_times(raw: DataFrame) -> DataFrame:
    return merge_latest(closed_issue_times(raw), ISSUE_KEYS)


def issue_closing_times_by_label(raw: DataFrame) -> DataFrame:
    """One row per (repository, label, issue): each distinct label of a closing event.

    ``explode`` (not ``explode_outer``): an issue closed without labels gives no row.
    """
    rows = closed_issue_times(raw, with_labels=True).select(
        "repo_name", F.explode("_labels").alias("label"), "issue_number", *TIMES,
        *[f"{v}__order" for v in TIMES])
    return merge_latest(rows, LABEL_KEYS)


def public(df: DataFrame) -> DataFrame:
    """Drop the ordering columns kept for later merges."""
    return df.drop(*[c for c in df.columns if c.endswith("__order")])


def durations(times: DataFrame, group: list[str] = ()) -> DataFrame:
    """``seconds`` = closing minus opening of rows with both times set, negative ones dropped."""
    secs = seconds_between("opening_time", "closing_time")
    return times.where(F.col("opening_time").isNotNull() & F.col("closing_time").isNotNull()) \
        .select(*group, secs.alias("seconds")).where(F.col("seconds") >= 0)


def closing_summary(durs: DataFrame, fixed: Edges, fixed_table: DataFrame, log: Edges | None,
                    count_name: str) -> DataFrame:
    """Per repository: count and mean of durations, the mean as text, its bins in both histograms."""
    per_repo = durs.groupBy("repo_name").agg(F.count(F.lit(1)).alias(count_name),
                                             F.avg("seconds").alias("mean_seconds"))
    labels = F.broadcast(fixed_table.select(F.col("bin").alias("_bin"), F.col("label").alias("bin_label")))
    log_bin = log.bin_of(log_seconds(F.col("mean_seconds"))) if log is not None else F.lit(None)
    return (per_repo.withColumn("_bin", fixed.bin_of(F.col("mean_seconds")))
            .join(labels, "_bin", "left")
            .select("repo_name", count_name, "mean_seconds",
                    period_text(F.col("mean_seconds")).alias("mean_text"), "bin_label",
                    log_bin.cast("int").alias("log_bin")))


def closing_markers(log_table: DataFrame, bin_a: int | None, bin_b: int | None) -> DataFrame:
    """Log histogram rows with the largest frequency marked at the bins of two repositories."""
    top = F.max("frequency").over(Window.partitionBy(F.lit(1)))
    mark = lambda b: (F.when(F.col("bin") == F.lit(b), top).otherwise(F.lit(0)) if b is not None
                      else F.lit(0)).cast("long")
    return log_table.select("bin", "center_seconds", "frequency",
                            mark(bin_a).alias("marker_a"), mark(bin_b).alias("marker_b"))


def label_closing_time_stats(by_label: DataFrame) -> DataFrame:
    """Per repository and label: issues, rounded mean closing time and its text, ranked by count."""
    secs = seconds_between("opening_time", "closing_time")
    valid = F.when(F.col("opening_time").isNotNull() & F.col("closing_time").isNotNull() & (secs >= 0),
                   secs)
    agg = by_label.groupBy("repo_name", "label").agg(
        F.count(F.lit(1)).alias("issues"), F.bround(F.avg(valid), 0).alias("mean_seconds"))
    ranked = rank_within_group(agg, ["repo_name"], [F.desc("issues"), F.asc("label")])
    return ranked.select("repo_name", "rank", "label", "issues", "mean_seconds",
                         period_text(F.col("mean_seconds"), zero_text="").alias("mean_text"))


def repo_label_overall_stats(by_label: DataFrame) -> DataFrame:
    """Per repository: mean (rounded half to even) and population std of label-row durations."""
    return durations(by_label, ["repo_name"]).groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.bround(F.avg("seconds"), 0).alias("mean_seconds"),
        F.stddev_pop("seconds").alias("std_seconds"))


def histogram_record(name: str, table: DataFrame, log_form: bool) -> DataFrame:
    """One row ``histogram_name, bin_centers, bin_edges, abs_frequencies`` of a histogram table."""
    rows = F.array_sort(F.collect_list(F.struct("bin", "lower_edge", "upper_edge", "center", "frequency")))
    agg = table.agg(rows.alias("r"))
    r = F.col("r")
    edges = F.when(F.size(r) == 0, F.array().cast("array<double>")).otherwise(
        F.concat(F.transform(r, lambda x: x["lower_edge"]), F.array(F.element_at(r, -1)["upper_edge"])))
    return agg.select(F.lit(name).alias("histogram_name"),
                      F.transform(r, lambda x: x["center"]).alias("bin_centers"),
                      edges.alias("bin_edges"),
                      F.transform(r, lambda x: x["frequency"].cast("double")).alias("abs_frequencies"))


# ---------------------------------------------------------------- jobs over a table folder
#
# The three closing-time jobs bring the stored tables up to date with the archive.  Histograms, summaries and
# label statistics read these tables, and only build one that is missing.

def _stored(spark: SparkSession, folder: str, name: str, build: Callable[[DataFrame], DataFrame], keys: list[str],
            update: bool, out_root: str | None) -> DataFrame:
    """The stored table ``name`` of the archive in ``folder``.

    To ``update`` it, or where there is none yet, the archive is read and merged into it with ``merge_latest``, so
    stored values are replaced only by later non-null ones.  The merged state is written as a new run.
    """
    path = storage.table_path(spark, name, folder, out_root)
    stored = storage.latest_run(spark, path)
    if stored is not None and not update:
        return stored
    new = build(read_raw_events(spark, folder))
    return storage.save_and_reload(new if stored is None else merge_latest(stored.unionByName(new), keys), path)


def stored_pull_request_times(spark: SparkSession, folder: str, update: bool = False, out_root: str | None = None) -> DataFrame:
    return _stored(spark, folder, "pull_request_closing_times", pull_request_closing_times, PR_KEYS, update, out_root)


def stored_issue_times(spark: SparkSession, folder: str, update: bool = False, out_root: str | None = None) -> DataFrame:
    return _stored(spark, folder, "issue_closing_times", issue_closing_times, ISSUE_KEYS, update, out_root)


def stored_label_times(spark: SparkSession, folder: str, update: bool = False, out_root: str | None = None) -> DataFrame:
    return _stored(spark, folder, "issue_closing_times_by_label", issue_closing_times_by_label, LABEL_KEYS, update, out_root)


def run_pull_request_closing_times(spark: SparkSession, folder: str) -> DataFrame:
    return public(stored_pull_request_times(spark, folder, update=True)).select(*PR_KEYS, *TIMES)


def run_issue_closing_times(spark: SparkSession, folder: str) -> DataFrame:
    return public(stored_issue_times(spark, folder, update=True)).select(*ISSUE_KEYS, *TIMES)


def run_issue_closing_times_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return public(stored_label_times(spark, folder, update=True)).select(*LABEL_KEYS, *TIMES)


def _times(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    if kind == "pull_request":
        return stored_pull_request_times(spark, folder)
    if kind == "issue":
        return stored_issue_times(spark, folder)
    raise ValueError(f"kind must be pull_request or issue, not {kind!r}")


def run_pr_closing_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return fixed_histogram(durations(_times(spark, folder, "pull_request")))[1]


def run_issue_closing_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return fixed_histogram(durations(_times(spark, folder, "issue")))[1]


def run_pr_closing_time_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return log_histogram(durations(_times(spark, folder, "pull_request")))[1]


def run_issue_closing_time_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return log_histogram(durations(_times(spark, folder, "issue")))[1]


def _summary(spark: SparkSession, folder: str, kind: str, count_name: str) -> DataFrame:
    durs = durations(_times(spark, folder, kind), ["repo_name"])
    bounds = duration_bounds(durs)
    fixed, fixed_table = fixed_histogram(durs, max_value=bounds["hi"])
    log, _ = log_histogram(durs, bounds=bounds)
    return closing_summary(durs, fixed, fixed_table, log, count_name)


def run_repo_pr_closing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder, "pull_request", "closed_prs")


def run_repo_issue_closing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder, "issue", "closed_issues")


def compare_repos_closing_markers(spark: SparkSession, folder: str, repo_a: str, repo_b: str,
                                  kind: str = "pull_request") -> DataFrame:
    """The log histogram of ``kind`` with the bins of two repositories' mean closing times marked."""
    durs = durations(_times(spark, folder, kind), ["repo_name"])
    log, log_table = log_histogram(durs)
    if log is None:
        return closing_markers(log_table, None, None)
    means = durs.where(F.col("repo_name").isin(repo_a, repo_b)).groupBy("repo_name") \
        .agg(F.avg("seconds").alias("mean_seconds")) \
        .select("repo_name", log.bin_of(log_seconds(F.col("mean_seconds"))).alias("log_bin")).collect()
    bins = {row["repo_name"]: row["log_bin"] for row in means}
    return closing_markers(log_table, bins.get(repo_a), bins.get(repo_b))


def _busiest_markers(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Markers for the two repositories with the most closed items of ``kind`` (ties by name)."""
    durs = durations(_times(spark, folder, kind), ["repo_name"])
    busiest = durs.groupBy("repo_name").count().orderBy(F.desc("count"), F.asc("repo_name")).limit(2) \
        .collect()
    names = [row["repo_name"] for row in busiest] + [None, None]
    return compare_repos_closing_markers(spark, folder, names[0], names[1], kind)


def run_compare_repos_closing_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Markers for the two repositories with the most closed pull requests (ties by name)."""
    return _busiest_markers(spark, folder, "pull_request")


def run_compare_repos_issue_closing_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Markers for the two repositories with the most closed issues (ties by name)."""
    return _busiest_markers(spark, folder, "issue")


def run_label_closing_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    return label_closing_time_stats(public(stored_label_times(spark, folder)))


def run_repo_label_overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    return repo_label_overall_stats(public(stored_label_times(spark, folder)))


def stored_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """The four closing-time histograms as one table of named records (recomputed)."""
    prs = durations(_times(spark, folder, "pull_request"))
    issues = durations(_times(spark, folder, "issue"))
    pr_bounds, issue_bounds = duration_bounds(prs), duration_bounds(issues)
    records = [
        histogram_record("pull_requests_bar", fixed_histogram(prs, max_value=pr_bounds["hi"])[1], False),
        histogram_record("issues_bar", fixed_histogram(issues, max_value=issue_bounds["hi"])[1], False),
        histogram_record("pull_requests_log", log_histogram(prs, bounds=pr_bounds)[1], True),
        histogram_record("issues_log", log_histogram(issues, bounds=issue_bounds)[1], True),
    ]
    out = records[0]
    for r in records[1:]:
        out = out.unionByName(r)
    return out


def run_stored_histograms(spark: SparkSession, folder: str, out_root: str | None = None,
                          refresh: bool = True) -> DataFrame:
    """Write the histogram table (recomputed by default); ``refresh=False`` reads the stored one."""
    path = storage.table_path(spark, "histograms", folder, out_root)
    if not refresh:
        stored = storage.latest_run(spark, path)
        if stored is not None:
            return stored
    return storage.save_and_reload(stored_histograms(spark, folder).coalesce(1), path)
